-- Status and restored year and month of every reporting-table row.
WITH r AS (
  SELECT "timestamp", sessionid, prestamoend, "year" AS y,
    coalesce(regexp_full_match("timestamp", '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?'), false) AS ok
  FROM session_reports
)
SELECT "timestamp", sessionid,
  CASE WHEN NOT ok THEN 'broken' WHEN prestamoend = '0' AND y = '' THEN 'shifted' ELSE 'ok' END AS status,
  CASE WHEN ok THEN CAST(CAST(substr("timestamp", 1, 4) AS INTEGER) AS VARCHAR) END AS "year",
  CASE WHEN ok THEN CAST(CAST(substr("timestamp", 6, 2) AS INTEGER) AS VARCHAR) END AS "month"
FROM r
