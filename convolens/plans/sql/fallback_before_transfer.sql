-- Sessions where a fallback came before some hand-over to an agent.
WITH {turns}, o AS (
  SELECT *, row_number() OVER (PARTITION BY run_date, sessionid ORDER BY "timestamp", entry_id) AS pos FROM st
), g AS (
  SELECT run_date, sessionid, min("timestamp") AS first_ts,
    min(pos) FILTER (WHERE intent_name = 'FallbackIntent') AS first_fb,
    max(pos) FILTER (WHERE intent_name = 'asesorEnLinea') AS last_tr,
    min(pos) FILTER (WHERE intent_name = 'asesorEnLinea') AS first_tr
  FROM o GROUP BY ALL
)
SELECT g.run_date, g.sessionid,
  (SELECT count(*) FROM o WHERE o.run_date = g.run_date AND o.sessionid = g.sessionid
     AND o.intent_name = 'FallbackIntent' AND o.pos < g.first_tr) AS fallbacks_before,
  CAST(date_sub('second', g.first_ts, (SELECT o."timestamp" FROM o WHERE o.run_date = g.run_date
     AND o.sessionid = g.sessionid AND o.pos = g.first_tr)) AS BIGINT) AS seconds_to_transfer
FROM g WHERE first_fb < last_tr
