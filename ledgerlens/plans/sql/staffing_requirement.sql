-- The Erlang C formula written out as a sum, tried for each number of operators above the load.
WITH d AS (SELECT DISTINCT * FROM exchange_log),
days AS (SELECT isodow(started_at) AS weekday, count(DISTINCT CAST(started_at AS DATE)) AS days FROM d GROUP BY 1),
h AS (SELECT isodow(started_at) AS weekday, hour(started_at) AS hour, count(*) AS calls,
             avg(talk_s) FILTER (talk_s > 0) AS m FROM d GROUP BY 1, 2),
g AS (SELECT weekday, hour, calls / days AS c, m, calls / days * m / 3600 AS a
      FROM h JOIN days USING (weekday) WHERE m IS NOT NULL),
k AS (SELECT *, unnest(range(CAST(floor(a) AS BIGINT) + 1, CAST(floor(a) AS BIGINT) + 60)) AS n FROM g),
p AS (SELECT *, exp(n * ln(a) - lgamma(n + 1)) * n / (n - a) AS q,
             list_sum([exp(i * ln(a) - lgamma(i + 1)) FOR i IN range(0, n)]) AS s FROM k)
SELECT CAST(weekday AS INTEGER) AS weekday, CAST(hour AS INTEGER) AS hour, c AS calls_per_hour, m AS mean_talk_s,
       min(n) AS operators
FROM p WHERE 1 - q / (q + s) * exp(-(n - a) * 20 / m) >= 0.8 GROUP BY ALL
