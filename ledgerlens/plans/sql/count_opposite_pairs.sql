-- Raw neighbours of opposite sign per series.
WITH d AS (SELECT DISTINCT series_id, pos, value FROM series_points),
f AS (SELECT series_id, sign(coalesce(value, 0)) AS s,
             lag(sign(coalesce(value, 0))) OVER (PARTITION BY series_id ORDER BY pos) AS p FROM d)
SELECT series_id, CAST(coalesce(count_if(p * s < 0), 0) AS BIGINT) AS opposite_pairs FROM f GROUP BY series_id
