-- KRW-quoted markets of each good catalog snapshot; the first listing of a market wins.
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
SELECT snapshot_id, w.pos AS pos, market, w.k AS korean_name, w.e AS english_name FROM markets
