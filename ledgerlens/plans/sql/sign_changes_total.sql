-- Sign flips of the whole table in pos order.
WITH d AS (SELECT DISTINCT pos, value FROM series_points),
nz AS (SELECT pos, sign(value) AS s FROM d WHERE value IS NOT NULL AND value <> 0),
f AS (SELECT s, lag(s) OVER (ORDER BY pos) AS p FROM nz)
SELECT CAST(coalesce(count_if(p IS NOT NULL AND p <> s), 0) AS BIGINT) AS sign_changes FROM f
