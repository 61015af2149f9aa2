-- Turns and sessions per day, bot and input mode.
WITH {turns}
SELECT run_date, botName, inputMode, count(*) AS turns, count(DISTINCT sessionid) AS sessions FROM st GROUP BY ALL
