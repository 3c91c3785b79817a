-- Stretches of positions with a running balance below zero, per account.
WITH p AS (SELECT DISTINCT ON (pos) * FROM series_points),
b AS (SELECT series_id, pos, coalesce(sum(CAST(value AS BIGINT)) OVER (PARTITION BY series_id ORDER BY pos), 0) AS balance,
             pos = max(pos) OVER (PARTITION BY series_id) AS is_last FROM p),
n AS (SELECT *, lag(balance, 1, 0) OVER (PARTITION BY series_id ORDER BY pos) AS before FROM b),
r AS (SELECT *, sum(CASE WHEN balance < 0 AND before >= 0 THEN 1 ELSE 0 END)
                OVER (PARTITION BY series_id ORDER BY pos) AS period_no FROM n)
SELECT series_id, CAST(period_no AS BIGINT) AS period_no, min(pos) AS start_pos, max(pos) AS end_pos,
       count(*) AS n_positions, CAST(min(balance) AS BIGINT) AS lowest, bool_or(is_last) AS is_open
FROM r WHERE balance < 0 GROUP BY series_id, period_no
