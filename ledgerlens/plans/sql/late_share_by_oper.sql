-- Calls, late calls (two or more days) and their share per operator.
SELECT oper_id, count(*) AS calls,
       count(*) FILTER (WHERE CAST(received_at AS DATE) - call_date >= 2) AS late_calls,
       (count(*) FILTER (WHERE CAST(received_at AS DATE) - call_date >= 2)) / count(*) AS late_share
FROM calls WHERE call_date IS NOT NULL AND oper_id IS NOT NULL GROUP BY oper_id
