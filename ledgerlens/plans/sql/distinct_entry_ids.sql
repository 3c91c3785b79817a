-- Each entry id once.
SELECT DISTINCT entry_id FROM insert_log
