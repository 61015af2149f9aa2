-- One day's report as a run at the closing midnight of that day saw it: only entries received before.
SELECT * EXCLUDE (run_date, n_turns, secs) FROM ({by_day_as_of}) WHERE run_date = {run_date}
