-- Sessions of a day lasting an hour or more.
WITH {turns}, b AS (
  SELECT run_date, sessionid, date_sub('second', min("timestamp"), max("timestamp")) AS secs, count(*) AS turns
  FROM st GROUP BY ALL
)
SELECT run_date, sessionid, CAST(secs AS BIGINT) AS duration_seconds,
       printf('%02d:%02d:%02d', secs // 3600, (secs % 3600) // 60, secs % 60) AS duracion, turns
FROM b WHERE secs >= 3600
