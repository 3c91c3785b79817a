-- Seconds on duty and in calls, from the state between each two neighbouring starts, ends or Mondays of an operator.
WITH duty AS (SELECT DISTINCT oper_id, shift_start AS a, shift_end AS b FROM shifts WHERE oper_id IS NOT NULL AND shift_end > shift_start),
talk AS (SELECT DISTINCT oper_id, started_at AS a, started_at + to_seconds(talk_s) AS b FROM exchange_log WHERE oper_id IS NOT NULL AND talk_s > 0),
mondays AS (SELECT oper_id, unnest(generate_series(date_trunc('week', min(a)), max(b), INTERVAL 7 DAY)) AS t
            FROM (FROM duty UNION ALL FROM talk) GROUP BY oper_id),
moments AS (SELECT oper_id, a AS t, 0 AS d, 0 AS c FROM duty WHERE false
            UNION ALL SELECT oper_id, a, 1, 0 FROM duty UNION ALL SELECT oper_id, b, -1, 0 FROM duty
            UNION ALL SELECT oper_id, a, 0, 1 FROM talk UNION ALL SELECT oper_id, b, 0, -1 FROM talk
            UNION ALL SELECT oper_id, t, 0, 0 FROM mondays),
states AS (SELECT oper_id, t, sum(sum(d)) OVER w > 0 AS d, sum(sum(c)) OVER w > 0 AS c, epoch(lead(t) OVER w) - epoch(t) AS s
           FROM moments GROUP BY oper_id, t WINDOW w AS (PARTITION BY oper_id ORDER BY t))
SELECT oper_id, CAST(date_trunc('week', t) AS DATE) AS week, CAST(sum(CASE WHEN d THEN s ELSE 0 END) AS DOUBLE) AS duty_s,
       CAST(sum(CASE WHEN d AND c THEN s ELSE 0 END) AS DOUBLE) AS duty_talk_s, CAST(sum(CASE WHEN c AND NOT d THEN s ELSE 0 END) AS DOUBLE) AS extra_s
FROM states WHERE d OR c GROUP BY ALL
