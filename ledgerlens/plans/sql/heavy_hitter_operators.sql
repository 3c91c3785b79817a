-- Operators with at least one percent of calls with a known operator (exact shares).
WITH o AS (SELECT oper_id, count(*) AS n FROM calls WHERE oper_id IS NOT NULL GROUP BY oper_id)
SELECT oper_id, n / (SELECT sum(n) FROM o) AS share FROM o
WHERE n / (SELECT sum(n) FROM o) >= 0.01
