-- Calls received two or more calendar days after the call date.
SELECT call_date, call_id, oper_id, received_at,
       CAST(CAST(received_at AS DATE) - call_date AS INTEGER) AS days_late
FROM calls
WHERE call_date IS NOT NULL AND CAST(received_at AS DATE) - call_date >= 2
