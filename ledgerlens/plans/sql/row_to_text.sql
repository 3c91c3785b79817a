-- Each row's fields joined without separator, null as the word null.
SELECT coalesce(CAST(entry_id AS VARCHAR), 'null') || coalesce(strftime(entry_date, '%Y-%m-%d'), 'null') AS row_text
FROM insert_log
