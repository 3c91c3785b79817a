-- Calls per operator and hour of day; repeated rows count once.
SELECT oper_id, CAST(hour(started_at) AS INTEGER) AS hour, count(*) AS calls
FROM (SELECT DISTINCT * FROM exchange_log) WHERE oper_id IS NOT NULL GROUP BY ALL
