-- Operators on duty, calls and talk time of each team's shifts.
WITH s AS (SELECT DISTINCT * FROM shifts WHERE oper_id IS NOT NULL AND shift_end > shift_start),
c AS (SELECT DISTINCT * FROM exchange_log)
SELECT team, shift_start, shift_end, count(DISTINCT s.oper_id) AS opers, count(c.started_at) AS calls,
       CAST(coalesce(sum(talk_s), 0) AS BIGINT) AS talk_s
FROM s LEFT JOIN c ON c.oper_id = s.oper_id AND started_at >= shift_start AND started_at < shift_end
GROUP BY ALL
