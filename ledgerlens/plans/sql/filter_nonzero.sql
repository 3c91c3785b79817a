-- Rows with a non-null, non-zero value.
SELECT * FROM series_points WHERE value IS NOT NULL AND value <> 0
