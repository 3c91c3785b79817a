-- References of answered calls without a record, and of records without a call.
WITH x AS (SELECT upper(trim(call_id, E' \t\n\r\x0b\x0c')) AS call_id, oper_id, started_at FROM exchange_log),
c AS (SELECT upper(trim(call_id, E' \t\n\r\x0b\x0c')) AS call_id, received_at FROM calls)
SELECT call_id, 'no_record' AS problem, count(*) AS n_rows, min(started_at) AS first_at
FROM x WHERE call_id <> '' AND call_id NOT IN (SELECT call_id FROM c WHERE call_id IS NOT NULL)
GROUP BY call_id HAVING count(oper_id) > 0
UNION ALL
SELECT call_id, 'no_call', count(*), min(received_at)
FROM c WHERE call_id <> '' AND call_id NOT IN (SELECT call_id FROM x WHERE call_id IS NOT NULL)
GROUP BY call_id
