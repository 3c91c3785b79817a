-- Every distinct pending date with times listed and its call count.
WITH p AS (
    SELECT call_date AS date, count(*) AS times_listed
    FROM pending_dates WHERE call_date IS NOT NULL GROUP BY call_date),
c AS (SELECT call_date AS date, count(*) AS calls FROM calls GROUP BY call_date)
SELECT p.date, p.times_listed, CAST(coalesce(c.calls, 0) AS BIGINT) AS calls,
       coalesce(c.calls, 0) > 0 AS has_calls
FROM p LEFT JOIN c USING (date)
