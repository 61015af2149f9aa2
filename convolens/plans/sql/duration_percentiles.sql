-- Nearest-rank duration percentiles per channel.
WITH s AS (
  SELECT canal, secs, row_number() OVER (PARTITION BY canal ORDER BY secs) AS rn, count(*) OVER (PARTITION BY canal) AS n
  FROM ({by_day})
)
SELECT canal, max(n) AS sessions,
  min(secs) FILTER (WHERE rn * 100 >= n * 50) AS p50_seconds,
  min(secs) FILTER (WHERE rn * 100 >= n * 90) AS p90_seconds,
  min(secs) FILTER (WHERE rn * 100 >= n * 99) AS p99_seconds,
  max(secs) AS max_seconds
FROM s GROUP BY canal
