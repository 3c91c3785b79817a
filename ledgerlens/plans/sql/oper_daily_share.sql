-- Each operator's share of the day's calls.
WITH d AS (
    SELECT call_date AS date, oper_id, count(*) AS calls FROM calls
    WHERE call_date IS NOT NULL AND oper_id IS NOT NULL GROUP BY call_date, oper_id)
SELECT date, oper_id, calls,
       CAST(sum(calls) OVER (PARTITION BY date) AS BIGINT) AS day_calls,
       calls / sum(calls) OVER (PARTITION BY date) AS share
FROM d
