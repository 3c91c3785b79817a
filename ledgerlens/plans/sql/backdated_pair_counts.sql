-- Rows with a smaller id and a date after the id's earliest date, per backdated id.
WITH a AS (
    SELECT entry_id, min(entry_date) AS d FROM insert_log
    WHERE entry_id IS NOT NULL AND entry_date IS NOT NULL GROUP BY entry_id)
SELECT a.entry_id, count(*) AS violations
FROM a JOIN insert_log b ON b.entry_id < a.entry_id AND b.entry_date > a.d
GROUP BY a.entry_id
