-- Sessions per day and reason.
SELECT run_date, motivoinicial, count(*) AS sessions FROM ({by_day}) GROUP BY ALL
