-- Backdated ids after reading spreadsheet cells as typed ids and dates.
WITH c AS (
    SELECT book, row_no,
           regexp_replace(id_text, '^[ \t\n\r\x0b\x0c]+|[ \t\n\r\x0b\x0c]+$', '', 'g') AS i,
           regexp_replace(ts_text, '^[ \t\n\r\x0b\x0c]+|[ \t\n\r\x0b\x0c]+$', '', 'g') AS t
    FROM log_sheet),
p AS (
    SELECT book, row_no,
           CASE WHEN regexp_full_match(i, '[0-9]+(\.0)?')
                THEN TRY_CAST(regexp_extract(i, '^([0-9]+)', 1) AS BIGINT) END AS entry_id,
           CASE WHEN regexp_full_match(t, '[0-9]{4}\.[0-9]{2}\.[0-9]{2}') THEN CAST(try_strptime(t, '%Y.%m.%d') AS DATE)
                WHEN regexp_full_match(t, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN CAST(try_strptime(t, '%d.%m.%Y') AS DATE)
                WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(t, '[0-9]{1,6}') THEN DATE '1899-12-30' + CAST(t AS INTEGER) END AS entry_date
    FROM c)
SELECT DISTINCT a.entry_id
FROM p a
WHERE a.entry_id IS NOT NULL AND a.entry_date IS NOT NULL
  AND EXISTS (SELECT 1 FROM p b WHERE b.entry_id < a.entry_id AND b.entry_date > a.entry_date)
ORDER BY a.entry_id
