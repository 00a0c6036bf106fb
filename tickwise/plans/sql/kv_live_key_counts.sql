-- Number of live cache keys at every whole minute from 21:00 to 03:00 UTC, zeros included.
WITH minutes AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-01 21:00:00+00', TIMESTAMPTZ '2026-03-02 03:00:00+00',
                                INTERVAL 1 MINUTE)) AS as_of
), current_write AS (
  SELECT m.as_of, w.key,
         arg_max(struct_pack(written_at := w.written_at, ttl := w.ttl_seconds), w.write_id) AS c
  FROM minutes m JOIN cache_writes w ON w.written_at <= m.as_of
  GROUP BY m.as_of, w.key
)
SELECT m.as_of,
       count(cw.key) FILTER (WHERE cw.c.ttl IS NULL OR m.as_of < cw.c.written_at + to_seconds(cw.c.ttl)) AS live_keys
FROM minutes m LEFT JOIN current_write cw ON cw.as_of = m.as_of
GROUP BY m.as_of
