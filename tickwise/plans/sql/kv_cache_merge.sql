-- Final value, write time, expiry and write count of every key after applying the whole log.
WITH last_write AS (
  SELECT key,
         arg_max(struct_pack(value := value, written_at := written_at, ttl := ttl_seconds), write_id) AS w,
         count(*) AS writes
  FROM cache_writes
  GROUP BY key
)
SELECT key, w.value AS value, w.written_at AS written_at,
       CASE WHEN w.ttl IS NOT NULL THEN w.written_at + to_seconds(w.ttl) END AS expires_at,
       writes
FROM last_write
