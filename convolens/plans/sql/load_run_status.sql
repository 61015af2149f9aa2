-- Ledger summary per day.
WITH l AS (
  SELECT run_date, count(*) AS runs,
    arg_max(struct_pack(r := run_id, s := state, f := failed_step), started_at) AS last,
    coalesce(bool_or(state = 'SUCCEEDED' OR failed_step = 'drop'), false) AS loaded,
    count(*) FILTER (WHERE state = 'SUCCEEDED' OR failed_step = 'drop') AS loads
  FROM load_runs GROUP BY run_date
)
SELECT run_date, runs, last.r AS last_run_id, last.s AS last_state, last.f AS last_failed_step, loaded, loads FROM l
