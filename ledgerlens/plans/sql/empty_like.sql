-- No rows, the columns of calls.
SELECT * FROM calls LIMIT 0
