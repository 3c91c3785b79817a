-- Calls per call date and operator; a null operator is its own group.
SELECT call_date AS date, oper_id, count(*) AS count
FROM calls WHERE call_date IS NOT NULL GROUP BY call_date, oper_id
