-- Sessions without any intent on the day.
WITH {turns}
SELECT run_date, sessionid, count(*) AS turns FROM st GROUP BY ALL HAVING count(intent_value) = 0
