-- Calls per date with the default run time as text.
SELECT call_date AS date, count(*) AS count, '01.02.2024 09:05:07' AS stat_date_time
FROM calls WHERE call_date IS NOT NULL GROUP BY call_date
