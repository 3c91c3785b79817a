-- Calls per operator-day and over the seven calendar days ending that day.
WITH d AS (
    SELECT oper_id, call_date AS date, count(*) AS calls FROM calls
    WHERE call_date IS NOT NULL AND oper_id IS NOT NULL GROUP BY oper_id, call_date)
SELECT a.oper_id, a.date, a.calls,
       (SELECT CAST(sum(b.calls) AS BIGINT) FROM d b
        WHERE b.oper_id = a.oper_id AND b.date BETWEEN a.date - 6 AND a.date) AS calls_7d
FROM d a
