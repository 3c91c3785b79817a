-- All calls, newest date first, then operator descending.
SELECT * FROM calls ORDER BY call_date DESC NULLS LAST, oper_id DESC NULLS LAST
