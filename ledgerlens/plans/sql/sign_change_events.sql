-- Each sign flip with the positions and values on both sides.
WITH d AS (SELECT DISTINCT series_id, pos, value FROM series_points),
nz AS (SELECT series_id, pos, value FROM d WHERE value IS NOT NULL AND value <> 0),
f AS (SELECT series_id, pos, value,
             lag(pos) OVER (PARTITION BY series_id ORDER BY pos) AS prev_pos,
             lag(value) OVER (PARTITION BY series_id ORDER BY pos) AS prev_value FROM nz)
SELECT series_id, prev_pos, prev_value, pos, value FROM f
WHERE prev_pos IS NOT NULL AND sign(prev_value) <> sign(value)
