-- Each channel's share of a day's session rows and agent transfers.
WITH r AS (SELECT run_date, canal, count(*) AS sessions, count(*) FILTER (transferenciaasesor = 'Si') AS transfers FROM ({by_day}) GROUP BY ALL)
SELECT run_date, canal, sessions, transfers,
  sessions / (SELECT sum(sessions) FROM r AS d WHERE d.run_date = r.run_date) AS session_share,
  transfers / nullif((SELECT sum(transfers) FROM r AS d WHERE d.run_date = r.run_date), 0) AS transfer_share
FROM r
