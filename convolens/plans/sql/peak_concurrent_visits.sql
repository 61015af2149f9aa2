WITH visits AS ({visits}), hours AS (
  SELECT unnest(generate_series(date_trunc('hour', min(visit_start)), date_trunc('hour', max(visit_end)), INTERVAL 1 HOUR)) AS hour
  FROM visits
), instants AS (
  SELECT hour, hour AS instant FROM hours
  UNION SELECT date_trunc('hour', visit_start), visit_start FROM visits
), counted AS (
  SELECT i.hour, i.instant, count(v.visit_start) AS n
  FROM instants i LEFT JOIN visits v ON i.instant BETWEEN v.visit_start AND v.visit_end
  GROUP BY ALL
)
SELECT hour, max(n) AS peak_visits, arg_max(instant, (n, -epoch_us(instant))) AS peak_at FROM counted GROUP BY hour
