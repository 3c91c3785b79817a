-- Operators on duty counted anew at the start of each hour and at each moment when a shift ends, against the Erlang C need.
WITH d AS (SELECT DISTINCT * FROM exchange_log),
days AS (SELECT isodow(started_at) AS weekday, count(DISTINCT CAST(started_at AS DATE)) AS days FROM d GROUP BY 1),
h AS (SELECT isodow(started_at) AS weekday, hour(started_at) AS hour, count(*) AS calls,
             avg(talk_s) FILTER (talk_s > 0) AS m FROM d GROUP BY 1, 2),
g AS (SELECT weekday, hour, calls / days AS c, m, calls / days * m / 3600 AS a
      FROM h JOIN days USING (weekday) WHERE m IS NOT NULL),
k AS (SELECT *, unnest(range(CAST(floor(a) AS BIGINT) + 1, CAST(floor(a) AS BIGINT) + 60)) AS n FROM g),
p AS (SELECT *, exp(n * ln(a) - lgamma(n + 1)) * n / (n - a) AS q,
             list_sum([exp(i * ln(a) - lgamma(i + 1)) FOR i IN range(0, n)]) AS s FROM k),
needed AS (SELECT weekday, hour, min(n) AS needed FROM p WHERE 1 - q / (q + s) * exp(-(n - a) * 20 / m) >= 0.8 GROUP BY ALL),
duty AS (SELECT DISTINCT oper_id, shift_start, shift_end FROM shifts WHERE oper_id IS NOT NULL AND shift_end > shift_start),
hours AS (SELECT DISTINCT date_trunc('day', shift_start) + to_hours(h) AS t FROM duty, range(24) r(h)),
moments AS (SELECT t FROM hours UNION SELECT shift_end FROM duty WHERE date_trunc('hour', shift_end) IN (FROM hours)),
present AS (SELECT t, count(DISTINCT oper_id) AS n FROM moments LEFT JOIN duty ON shift_start <= t AND t < shift_end GROUP BY t)
SELECT CAST(t AS DATE) AS date, CAST(needed.hour AS INTEGER) AS hour, needed, min(present.n) AS on_duty, min(present.n - needed) AS gap
FROM present JOIN needed ON isodow(t) = weekday AND hour(t) = needed.hour GROUP BY ALL
