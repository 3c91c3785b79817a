-- Sign flips inside each stored list; a null list gives null.
WITH e AS (SELECT list_id, unnest(vals) AS v, generate_subscripts(vals, 1) AS i FROM series_lists),
nz AS (SELECT list_id, i, sign(v) AS s FROM e WHERE v IS NOT NULL AND v <> 0),
f AS (SELECT list_id, s, lag(s) OVER (PARTITION BY list_id ORDER BY i) AS p FROM nz),
c AS (SELECT list_id, count_if(p IS NOT NULL AND p <> s) AS n FROM f GROUP BY list_id)
SELECT l.list_id, CAST(CASE WHEN l.vals IS NULL THEN NULL ELSE coalesce(c.n, 0) END AS INTEGER) AS sign_changes
FROM series_lists l LEFT JOIN c USING (list_id)
