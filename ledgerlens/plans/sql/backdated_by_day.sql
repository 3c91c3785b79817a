-- Rows and backdated rows per business date.
WITH f AS (
    SELECT a.entry_date,
           EXISTS (SELECT 1 FROM insert_log b
                   WHERE b.entry_id < a.entry_id AND b.entry_date > a.entry_date) AS flagged
    FROM insert_log a WHERE a.entry_id IS NOT NULL AND a.entry_date IS NOT NULL)
SELECT entry_date, count(*) AS n_rows, CAST(count_if(flagged) AS BIGINT) AS n_backdated
FROM f GROUP BY entry_date
