-- Operator-days more than three scaled MADs from the operator's median daily count.
WITH d AS (
    SELECT oper_id, call_date AS date, count(*) AS calls FROM calls
    WHERE call_date IS NOT NULL AND oper_id IS NOT NULL GROUP BY oper_id, call_date),
m AS (SELECT oper_id, median(calls) AS median FROM d GROUP BY oper_id),
a AS (SELECT oper_id, median(abs(calls - median)) AS mad FROM d JOIN m USING (oper_id) GROUP BY oper_id)
SELECT d.oper_id, d.date, d.calls, CAST(m.median AS DOUBLE) AS median, CAST(a.mad AS DOUBLE) AS mad
FROM d JOIN m USING (oper_id) JOIN a USING (oper_id)
WHERE a.mad > 0 AND abs(d.calls - m.median) > 3 * 1.4826 * a.mad
