-- Calls per pending date, a date listed several times counting once.
SELECT call_date AS date, count(*) AS count, '01.02.2024 09:05:07' AS stat_date_time
FROM calls WHERE call_date IN (SELECT call_date FROM pending_dates WHERE call_date IS NOT NULL)
GROUP BY call_date ORDER BY date DESC
