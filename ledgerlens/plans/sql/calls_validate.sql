-- Calls passing the date, operator and reference checks, each distinct row once.
SELECT DISTINCT call_date, call_id, audio_file, oper_id, received_at
FROM calls
WHERE call_date IS NOT NULL AND oper_id IS NOT NULL AND call_id IS NOT NULL
  AND regexp_replace(call_id, '^[ \t\n\r\x0b\x0c]+|[ \t\n\r\x0b\x0c]+$', '', 'g') <> ''
