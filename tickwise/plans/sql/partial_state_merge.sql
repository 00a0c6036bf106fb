-- Window means from flushed partials: add counts and sums (sums exactly, as decimals of each
-- double's shortest text), divide once, then round the double's exact value half-up to three
-- places (Dekker's exact product for the error of p).
WITH one_each AS (
  SELECT DISTINCT partial_id, code, start_ts, end_ts, n, price_sum FROM window_partials
), totals AS (
  SELECT code, start_ts, end_ts, sum(n) AS n,
         CAST(sum(CAST(CAST(price_sum AS VARCHAR) AS DECIMAL(38, 18))) AS DOUBLE) / sum(n) AS x
  FROM one_each GROUP BY code, start_ts, end_ts HAVING sum(n) > 0
), parts AS (
  SELECT *, abs(x) AS a, a * 1000 AS p, a * 134217729 AS c, c - (c - a) AS hi,
         (hi * 1000 - p) + (a - hi) * 1000 AS err, p - floor(p) AS frac,
         floor(p) + CASE WHEN frac > 0.5 OR (frac = 0.5 AND err >= 0) OR (frac = 0 AND err >= 0.5) THEN 1
                         WHEN frac = 0 AND err < -0.5 THEN -1 ELSE 0 END AS units
  FROM totals
)
SELECT code, start_ts, end_ts, CAST(n AS BIGINT) AS n,
       CASE WHEN isnan(x) OR isinf(x) OR a >= 9007199254740.992 THEN x
            WHEN units = 0 THEN 0.0
            ELSE sign(x) * units / 1000.0 END AS avg_price
FROM parts
