-- Rows and sessions per day of the reporting table.
SELECT CASE WHEN regexp_full_match(substr("timestamp", 1, 10), '\d{{4}}-\d{{2}}-\d{{2}}')
            THEN TRY_CAST(substr("timestamp", 1, 10) AS DATE) END AS day,
       count(*) AS rows, count(DISTINCT sessionid) AS sessions
FROM session_reports GROUP BY ALL
