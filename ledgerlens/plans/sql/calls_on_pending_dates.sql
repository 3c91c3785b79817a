-- Each call once per pending row of its date.
SELECT c.call_date, c.call_id, c.audio_file, c.oper_id, c.received_at
FROM calls c JOIN pending_dates p ON c.call_date = p.call_date
