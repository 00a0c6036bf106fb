-- Topic records with identical topic, partition, key and value at two or more offsets.
WITH records AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM tick_records)
SELECT topic, "partition", min("offset") AS first_offset, count(*) AS copies, decode(key) AS code,
       min(epoch_us("timestamp") // 1000) AS first_arrival_ms, max(epoch_us("timestamp") // 1000) AS last_arrival_ms
FROM records
GROUP BY topic, "partition", key, value
HAVING count(*) >= 2
