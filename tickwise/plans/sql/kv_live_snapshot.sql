-- Keys live in the result cache at 2026-03-02 00:00:00 UTC: the write with the
-- largest write_id at or before that instant, while it has not expired.
WITH current_write AS (
  SELECT key,
         arg_max(struct_pack(value := value, written_at := written_at, ttl := ttl_seconds), write_id) AS w
  FROM cache_writes
  WHERE written_at <= TIMESTAMPTZ '2026-03-02 00:00:00+00'
  GROUP BY key
)
SELECT key, w.value AS value, w.written_at AS written_at,
       CASE WHEN w.ttl IS NOT NULL THEN w.written_at + to_seconds(w.ttl) END AS expires_at
FROM current_write
WHERE w.ttl IS NULL OR TIMESTAMPTZ '2026-03-02 00:00:00+00' < w.written_at + to_seconds(w.ttl)
