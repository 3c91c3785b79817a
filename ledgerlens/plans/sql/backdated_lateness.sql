-- Earliest date, latest earlier date and days late per backdated id.
WITH ids AS (
    SELECT entry_id, min(entry_date) AS first_date FROM insert_log
    WHERE entry_id IS NOT NULL AND entry_date IS NOT NULL GROUP BY entry_id),
p AS (
    SELECT i.entry_id, i.first_date,
           (SELECT max(b.entry_date) FROM insert_log b
            WHERE b.entry_id < i.entry_id AND b.entry_date IS NOT NULL) AS prior_max
    FROM ids i)
SELECT entry_id, first_date, prior_max, CAST(prior_max - first_date AS INTEGER) AS days_late
FROM p WHERE first_date < prior_max
