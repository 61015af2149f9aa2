WITH {turns}
SELECT run_date, count(*) AS entries, count(sessionid) AS turns, count(DISTINCT sessionid) AS sessions,
       max(receiveTimestamp) FILTER (WHERE sessionid IS NOT NULL) AS last_received
FROM turns GROUP BY run_date
