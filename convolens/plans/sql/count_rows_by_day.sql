-- Entries, insert ids and sessions per day.
WITH {turns}
SELECT run_date, count(*) AS entries, count(DISTINCT insert_id) AS distinct_insert_ids,
       count(DISTINCT sessionid) AS sessions
FROM turns GROUP BY ALL
