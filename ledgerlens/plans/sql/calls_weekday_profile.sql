-- Calls per operator on each weekday (Monday to Sunday) and in total.
SELECT oper_id,
       count(*) FILTER (WHERE dayofweek(call_date) = 1) AS mon,
       count(*) FILTER (WHERE dayofweek(call_date) = 2) AS tue,
       count(*) FILTER (WHERE dayofweek(call_date) = 3) AS wed,
       count(*) FILTER (WHERE dayofweek(call_date) = 4) AS thu,
       count(*) FILTER (WHERE dayofweek(call_date) = 5) AS fri,
       count(*) FILTER (WHERE dayofweek(call_date) = 6) AS sat,
       count(*) FILTER (WHERE dayofweek(call_date) = 0) AS sun,
       count(*) AS calls
FROM calls WHERE call_date IS NOT NULL AND oper_id IS NOT NULL GROUP BY oper_id
