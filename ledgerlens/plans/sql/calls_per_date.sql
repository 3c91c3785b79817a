-- Calls per non-null call date.
SELECT call_date AS date, count(*) AS count
FROM calls WHERE call_date IS NOT NULL GROUP BY call_date
