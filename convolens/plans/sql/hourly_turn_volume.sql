-- Turns and sessions per hour.
WITH {turns}
SELECT run_date, CAST(hour("timestamp") AS INTEGER) AS hour, count(*) AS turns, count(DISTINCT sessionid) AS sessions
FROM st GROUP BY ALL
