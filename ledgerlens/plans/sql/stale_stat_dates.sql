-- Pending dates with calls received after 2023-04-20 00:00:00.
SELECT call_date AS date, count(*) AS late_rows, max(received_at) AS last_received
FROM calls
WHERE received_at > TIMESTAMP '2023-04-20 00:00:00'
  AND call_date IN (SELECT call_date FROM pending_dates WHERE call_date IS NOT NULL)
GROUP BY call_date
