-- Each series' longest same-sign run (zeros and nulls skipped), earliest run on ties.
WITH d AS (SELECT DISTINCT series_id, pos, value FROM series_points),
nz AS (SELECT series_id, pos, value, sign(value) AS s FROM d WHERE value IS NOT NULL AND value <> 0),
f AS (SELECT *, CASE WHEN lag(s) OVER (PARTITION BY series_id ORDER BY pos) <> s THEN 1 ELSE 0 END AS flip FROM nz),
r AS (SELECT *, 1 + sum(flip) OVER (PARTITION BY series_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no FROM f),
g AS (SELECT series_id, CAST(run_no AS BIGINT) AS run_no, CAST(max(s) AS INTEGER) AS sign,
             min(pos) AS start_pos, max(pos) AS end_pos, count(*) AS n_values, CAST(sum(value) AS BIGINT) AS total
      FROM r GROUP BY series_id, run_no),
k AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY n_values DESC, run_no) AS rk FROM g)
SELECT series_id, run_no, sign, start_pos, end_pos, n_values, total FROM k WHERE rk = 1
