-- Traffic per day and channel.
SELECT run_date, canal, count(*) AS sessions, sum(n_turns) AS turns, avg(secs) AS avg_duration_seconds,
  count(*) FILTER (WHERE transferenciaasesor = 'Si') AS transfers,
  count(*) FILTER (WHERE fallbackmessage = 'Yes') AS fallbacks
FROM ({by_day}) GROUP BY ALL
