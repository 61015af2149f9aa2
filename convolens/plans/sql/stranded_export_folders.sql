-- Unsuccessful runs, their export objects and whether they can be reloaded.
SELECT r.run_id, r.run_date, r.state, r.failed_step,
  (SELECT count(*) FROM export_files f WHERE f.run_id = r.run_id) AS files,
  coalesce(r.failed_step = 'insert', false) AND NOT EXISTS (
    SELECT 1 FROM load_runs o WHERE o.run_date = r.run_date AND o.state = 'SUCCEEDED') AS recoverable
FROM load_runs r WHERE r.state IS DISTINCT FROM 'SUCCEEDED'
