-- Fallback share per revision and day.
WITH {turns}
SELECT run_date, revision_name, count(*) AS turns,
       count(*) FILTER (WHERE intent_name = 'FallbackIntent') AS fallback_turns,
       count(*) FILTER (WHERE intent_name = 'FallbackIntent') / count(*) AS fallback_rate
FROM turns WHERE has_payload GROUP BY ALL
