-- Calls in progress at each call's start, counted pair by pair; each day's greatest count and its first moment.
WITH t AS (SELECT DISTINCT *, started_at + to_seconds(talk_s) AS ended_at FROM exchange_log WHERE talk_s > 0),
m AS (SELECT DISTINCT started_at AS moment FROM t),
n AS (SELECT m.moment, count(*) AS calls FROM m JOIN t ON t.started_at <= m.moment AND t.ended_at > m.moment GROUP BY m.moment)
SELECT CAST(moment AS DATE) AS date, max(calls) AS peak, arg_max(moment, (calls, -epoch_us(moment))) AS peak_at
FROM n GROUP BY 1
