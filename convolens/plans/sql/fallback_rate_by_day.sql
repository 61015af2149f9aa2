-- Fallback share per day.
SELECT run_date, count(*) AS sessions, count(*) FILTER (WHERE motivoinicial = 'FallbackIntent') AS fallbacks,
       count(*) FILTER (WHERE motivoinicial = 'FallbackIntent') / count(*) AS fallback_rate
FROM ({by_day}) GROUP BY ALL
