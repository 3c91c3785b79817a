-- Latest version per normalised call reference.
WITH k AS (
    SELECT upper(regexp_replace(call_id, '^[ \t\n\r\x0b\x0c]+|[ \t\n\r\x0b\x0c]+$', '', 'g')) AS key, *
    FROM calls WHERE call_id IS NOT NULL),
r AS (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY received_at DESC NULLS LAST,
        oper_id DESC NULLS LAST, audio_file DESC NULLS LAST, call_date DESC NULLS LAST) AS rn
    FROM k WHERE key <> '')
SELECT key AS call_id, call_date, audio_file, oper_id, received_at FROM r WHERE rn = 1
