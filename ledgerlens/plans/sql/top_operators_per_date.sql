-- The three busiest operators of each date, ties to the smaller id.
WITH d AS (
    SELECT call_date AS date, oper_id, count(*) AS calls FROM calls
    WHERE call_date IS NOT NULL AND oper_id IS NOT NULL GROUP BY call_date, oper_id),
r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY calls DESC, oper_id) AS rn FROM d)
SELECT date, CAST(rn AS INTEGER) AS rank, oper_id, calls FROM r WHERE rn <= 3
