-- The log's columns renamed.
SELECT entry_id AS id, entry_date AS ts FROM insert_log
