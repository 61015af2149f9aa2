-- Bounds of every session on every day.
WITH {turns}, b AS (
  SELECT run_date, sessionid, min("timestamp") AS session_start, max("timestamp") AS session_end
  FROM st GROUP BY ALL
), d AS (SELECT *, date_sub('second', session_start, session_end) AS secs FROM b)
SELECT run_date, sessionid, session_start, session_end, CAST(secs AS BIGINT) AS duration_seconds,
       printf('%02d:%02d:%02d', secs // 3600, (secs % 3600) // 60, secs % 60) AS duracion,
       strftime(session_end, '%H:%M:%S') AS horafinal,
       CAST(year(session_start) AS INTEGER) AS "year", CAST(month(session_start) AS INTEGER) AS "month"
FROM d
