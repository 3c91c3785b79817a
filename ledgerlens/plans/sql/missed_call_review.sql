-- Operators whose shift covers a missed call, and those of them without a call at that moment.
WITH missed AS (SELECT row_number() OVER () AS n, call_id, started_at FROM (SELECT DISTINCT * FROM exchange_log WHERE oper_id IS NULL)),
duty AS (SELECT DISTINCT n, oper_id, started_at FROM missed JOIN shifts ON shift_start <= started_at AND started_at < shift_end AND oper_id IS NOT NULL),
busy AS (SELECT DISTINCT n, d.oper_id FROM duty d JOIN exchange_log c
         ON c.oper_id = d.oper_id AND c.started_at <= d.started_at AND c.started_at + to_seconds(c.talk_s) > d.started_at)
SELECT call_id, missed.started_at, count(d.oper_id) AS on_duty, count(d.oper_id) - count(b.oper_id) AS free
FROM missed LEFT JOIN duty d USING (n) LEFT JOIN busy b ON b.n = d.n AND b.oper_id = d.oper_id
GROUP BY n, call_id, missed.started_at
