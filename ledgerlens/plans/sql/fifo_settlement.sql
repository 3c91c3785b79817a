-- Pairs of movements of one account whose stretches of unit numbers overlap.
WITH p AS (SELECT DISTINCT series_id, pos, CAST(value AS BIGINT) AS v FROM series_points WHERE value <> 0),
n AS (SELECT *, sum(abs(v)) OVER (PARTITION BY series_id, v > 0 ORDER BY pos) AS last FROM p)
SELECT i.series_id, i.pos AS in_pos, o.pos AS out_pos,
       CAST(least(i.last, o.last) - greatest(i.last - i.v, o.last + o.v) AS BIGINT) AS amount
FROM n i JOIN n o ON i.series_id = o.series_id AND i.v > 0 AND o.v < 0 AND i.last - i.v < o.last AND o.last + o.v < i.last
