-- Codes a session requested that the catalog in force at its opening lacks, and the reverse.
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
, in_force AS (
  SELECT s.session_id,
         (SELECT g.snapshot_id FROM good g WHERE g.fetched_at <= s.opened_at
          ORDER BY g.fetched_at DESC, g.snapshot_id DESC LIMIT 1) AS snapshot_id
  FROM feed_sessions s
), catalog_codes AS (
  SELECT DISTINCT f.session_id, m.market AS code FROM in_force f JOIN markets m ON m.snapshot_id = f.snapshot_id
), requested AS (
  SELECT DISTINCT session_id, unnest(json_extract_string(request, '$[1].codes[*]')) AS code FROM feed_sessions
)
SELECT coalesce(r.session_id, c.session_id) AS session_id, coalesce(r.code, c.code) AS code,
       CASE WHEN c.code IS NULL THEN 'requested_only' ELSE 'catalog_only' END AS side
FROM requested r FULL JOIN catalog_codes c ON r.session_id = c.session_id AND r.code = c.code
WHERE r.code IS NULL OR c.code IS NULL
