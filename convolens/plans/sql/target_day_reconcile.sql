-- One day's computed sessions beside the reporting table's copies of them.
WITH r AS (SELECT sessionid FROM ({by_day}) WHERE run_date = {run_date}),
t AS (SELECT sessionid, count(*) AS n FROM session_reports
      WHERE starts_with("timestamp", CAST({run_date} AS VARCHAR)) GROUP BY sessionid)
SELECT coalesce(r.sessionid, t.sessionid) AS sessionid, r.sessionid IS NOT NULL AS in_report,
  coalesce(t.n, 0) AS target_copies
FROM r FULL OUTER JOIN t ON r.sessionid IS NOT DISTINCT FROM t.sessionid
