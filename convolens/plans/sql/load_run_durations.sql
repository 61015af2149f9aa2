-- Per run_date: runs, finished runs and their durations.
WITH r AS (
  SELECT run_date, finished_at IS NOT NULL AS done, rows_extracted,
    CASE WHEN finished_at IS NOT NULL THEN date_sub('second', started_at, finished_at) END AS secs
  FROM load_runs
)
SELECT run_date, count(*) AS runs, count(*) FILTER (WHERE done) AS finished_runs,
  avg(secs) AS avg_seconds, max(secs) AS max_seconds,
  avg(CASE WHEN done AND secs > 0 THEN rows_extracted / secs END) AS avg_rows_per_second
FROM r GROUP BY run_date
