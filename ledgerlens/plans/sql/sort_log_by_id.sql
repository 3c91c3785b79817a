-- The log by id then date, nulls first.
SELECT entry_id, entry_date FROM insert_log ORDER BY entry_id NULLS FIRST, entry_date NULLS FIRST
