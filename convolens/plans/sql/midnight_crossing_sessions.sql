-- Session ids on two or more days.
WITH {turns}
SELECT sessionid, min(run_date) AS first_day, max(run_date) AS last_day,
       CAST(count(DISTINCT run_date) AS INTEGER) AS days, count(*) AS turns
FROM st GROUP BY sessionid HAVING count(DISTINCT run_date) >= 2
