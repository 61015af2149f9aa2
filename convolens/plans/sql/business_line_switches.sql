-- Sessions whose business line changes.
WITH {turns}
SELECT run_date, sessionid, CAST(count(DISTINCT configuration_name) AS INTEGER) AS lines,
  arg_min(configuration_name, ("timestamp", entry_id)) FILTER (WHERE configuration_name IS NOT NULL) AS first_line,
  arg_max(configuration_name, ("timestamp", entry_id)) FILTER (WHERE configuration_name IS NOT NULL) AS last_line
FROM st GROUP BY ALL HAVING count(DISTINCT configuration_name) >= 2
