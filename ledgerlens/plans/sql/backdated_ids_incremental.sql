-- Backdated ids with the round that audits them (round 1 up to the lower median id).
WITH k AS (
    SELECT quantile_disc(entry_id, 0.5) AS cut
    FROM (SELECT DISTINCT entry_id FROM insert_log WHERE entry_id IS NOT NULL)),
ids AS (
    SELECT DISTINCT a.entry_id FROM insert_log a
    WHERE a.entry_id IS NOT NULL AND a.entry_date IS NOT NULL
      AND EXISTS (SELECT 1 FROM insert_log b WHERE b.entry_id < a.entry_id AND b.entry_date > a.entry_date))
SELECT entry_id, CAST(CASE WHEN entry_id <= (SELECT cut FROM k) THEN 1 ELSE 2 END AS INTEGER) AS round
FROM ids ORDER BY entry_id
