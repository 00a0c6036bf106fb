-- Markets listed, delisted or renamed between consecutive good catalog snapshots.
WITH good AS (
  SELECT snapshot_id, fetched_at, body FROM catalog_snapshots
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
), elements AS (
  SELECT snapshot_id, fetched_at, unnest(json_extract(body, '$[*]')) AS e,
         unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos
  FROM good
), kept AS (
  SELECT snapshot_id, fetched_at, CAST(pos AS INTEGER) AS pos, json_extract_string(e, '$.market') AS market,
         json_extract_string(e, '$.korean_name') AS korean_name,
         json_extract_string(e, '$.english_name') AS english_name
  FROM elements
  WHERE json_type(e, '$.market') = 'VARCHAR' AND starts_with(json_extract_string(e, '$.market'), 'KRW')
), markets AS (
  SELECT snapshot_id, any_value(fetched_at) AS fetched_at, market,
         arg_min(struct_pack(pos := pos, k := korean_name, e := english_name), pos) AS w
  FROM kept GROUP BY snapshot_id, market
)
, seq AS (
  SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY fetched_at, snapshot_id) AS prev_snapshot_id FROM good
), pairs AS (SELECT * FROM seq WHERE prev_snapshot_id IS NOT NULL),
later AS (SELECT p.snapshot_id, p.prev_snapshot_id, m.market, m.w.k AS k, m.w.e AS e
          FROM pairs p JOIN markets m ON m.snapshot_id = p.snapshot_id),
earlier AS (SELECT p.snapshot_id, p.prev_snapshot_id, m.market, m.w.k AS k, m.w.e AS e
            FROM pairs p JOIN markets m ON m.snapshot_id = p.prev_snapshot_id)
SELECT coalesce(l.snapshot_id, r.snapshot_id) AS snapshot_id,
       coalesce(l.prev_snapshot_id, r.prev_snapshot_id) AS prev_snapshot_id,
       coalesce(l.market, r.market) AS market,
       CASE WHEN r.market IS NULL THEN 'listed' WHEN l.market IS NULL THEN 'delisted' ELSE 'renamed' END AS change
FROM later l FULL JOIN earlier r
  ON l.snapshot_id = r.snapshot_id AND l.market = r.market
WHERE l.market IS NULL OR r.market IS NULL OR l.k IS DISTINCT FROM r.k OR l.e IS DISTINCT FROM r.e
