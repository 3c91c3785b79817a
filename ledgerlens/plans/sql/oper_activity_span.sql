-- First and last call date, active days and calls per operator.
SELECT oper_id, min(call_date) AS first_date, max(call_date) AS last_date,
       count(DISTINCT call_date) AS active_days, count(*) AS calls
FROM calls WHERE oper_id IS NOT NULL AND call_date IS NOT NULL GROUP BY oper_id
