-- Call references on two or more rows, ignoring case and surrounding white space.
WITH k AS (
    SELECT upper(regexp_replace(call_id, '^[ \t\n\r\x0b\x0c]+|[ \t\n\r\x0b\x0c]+$', '', 'g')) AS key, *
    FROM calls WHERE call_id IS NOT NULL)
SELECT key AS call_id, count(*) AS n_rows,
       count(DISTINCT struct_pack(call_date, call_id, audio_file, oper_id, received_at)) AS n_distinct,
       count(DISTINCT oper_id) AS n_opers
FROM k GROUP BY key HAVING count(*) >= 2
