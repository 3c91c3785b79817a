-- Each position with the next position of its series.
WITH d AS (SELECT DISTINCT series_id, pos, value FROM series_points),
f AS (SELECT series_id, pos, value,
             lead(pos) OVER (PARTITION BY series_id ORDER BY pos) AS next_pos,
             lead(value) OVER (PARTITION BY series_id ORDER BY pos) AS next_value FROM d)
SELECT * FROM f WHERE next_pos IS NOT NULL
