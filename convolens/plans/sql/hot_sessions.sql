-- The ten busiest sessions of each day.
WITH {turns}, per AS (
  SELECT run_date, sessionid, count(*) AS turns FROM st GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY turns DESC, sessionid) AS rank,
         turns / sum(turns) OVER (PARTITION BY run_date) AS share
  FROM per
)
SELECT run_date, CAST(rank AS INTEGER) AS rank, sessionid, turns, CAST(share AS DOUBLE) AS share FROM r WHERE rank <= 10
