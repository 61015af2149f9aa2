-- Per day, sessions with a phone and those whose phone had a session in the previous seven days.
WITH s AS (SELECT run_date, nullif(telefono, '') AS telefono FROM ({by_day})),
d AS (SELECT DISTINCT run_date, telefono FROM s)
SELECT s.run_date, count(s.telefono) AS with_phone,
  count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM d WHERE d.telefono = s.telefono AND d.run_date < s.run_date AND d.run_date >= s.run_date - 7)) AS repeats
FROM s GROUP BY s.run_date
