-- The reporting table after upserting one day's report keyed by (sessionid, day).
WITH p AS ({projection})
SELECT * FROM session_reports s
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.sessionid = s.sessionid AND substr(s."timestamp", 1, 10) = CAST({run_date} AS VARCHAR))
UNION ALL SELECT * FROM p
