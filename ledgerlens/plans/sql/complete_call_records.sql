-- Incomplete call records with the calls of the exchange's log that agree with them.
WITH r AS (SELECT DISTINCT *, nullif(upper(regexp_replace(call_id, '^\s+|\s+$', '', 'g')), '') AS ref FROM calls),
bad AS (SELECT row_number() OVER () AS n, * FROM r WHERE ref IS NULL OR call_date IS NULL OR oper_id IS NULL),
c AS (SELECT nullif(upper(regexp_replace(call_id, '^\s+|\s+$', '', 'g')), '') AS ref, CAST(started_at AS DATE) AS day, oper_id AS oper, min(started_at) AS start
      FROM exchange_log GROUP BY ALL HAVING ref IS NOT NULL AND oper IS NOT NULL),
free AS (SELECT * FROM c WHERE ref NOT IN (SELECT ref FROM r WHERE ref IS NOT NULL)),
fits AS (SELECT n, c.* FROM bad JOIN c ON c.ref = bad.ref AND c.start <= received_at AND day = coalesce(call_date, day) AND oper = coalesce(oper_id, oper)
         UNION ALL SELECT n, f.* FROM bad JOIN free f ON bad.ref IS NULL AND f.start <= received_at AND day = coalesce(call_date, day) AND oper = coalesce(oper_id, oper)),
found AS (SELECT n, count(*) AS k, min(ref) AS ref, min(day) AS day, min(oper) AS oper FROM fits GROUP BY n)
SELECT CASE WHEN k = 1 THEN day ELSE call_date END AS call_date, CASE WHEN k = 1 THEN f.ref ELSE call_id END AS call_id, audio_file,
       CASE WHEN k = 1 THEN oper ELSE CAST(oper_id AS BIGINT) END AS oper_id, received_at,
       CASE WHEN k = 1 THEN 'completed' WHEN k > 1 THEN 'ambiguous' ELSE 'unknown' END AS status
FROM bad LEFT JOIN found f USING (n)
