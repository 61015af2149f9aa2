-- One day's session report: the daily report of that day, without run_date.
SELECT * EXCLUDE (run_date, n_turns, secs) FROM ({by_day}) WHERE run_date = {run_date}
