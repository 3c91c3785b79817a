-- Row numbers in pos order and batches of four.
SELECT pos, row_number() OVER (ORDER BY pos) AS row_no,
       (row_number() OVER (ORDER BY pos) - 1) // 4 AS batch_no
FROM work_queue
