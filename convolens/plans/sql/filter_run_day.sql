-- Entries of one calendar day.
WITH {turns}
SELECT entry_id, "timestamp", sessionid FROM turns WHERE run_date = {run_date}
