-- Per-series counts by value class, sign flips and position range.
WITH d AS (SELECT DISTINCT series_id, pos, value FROM series_points),
nz AS (SELECT series_id, pos, sign(value) AS s FROM d WHERE value IS NOT NULL AND value <> 0),
f AS (SELECT series_id, s, lag(s) OVER (PARTITION BY series_id ORDER BY pos) AS p FROM nz),
x AS (SELECT series_id, count(*) AS n FROM f WHERE p IS NOT NULL AND p <> s GROUP BY series_id)
SELECT d.series_id, count(*) AS n_positions,
       count(*) FILTER (WHERE value IS NULL) AS n_null, count(*) FILTER (WHERE value = 0) AS n_zero,
       count(*) FILTER (WHERE value > 0) AS n_positive, count(*) FILTER (WHERE value < 0) AS n_negative,
       CAST(coalesce(any_value(x.n), 0) AS BIGINT) AS sign_changes, min(pos) AS first_pos, max(pos) AS last_pos
FROM d LEFT JOIN x USING (series_id) GROUP BY d.series_id
