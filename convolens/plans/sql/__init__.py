"""Reference SQL (DuckDB dialect) stating what some jobs return, used as test oracles.

Each file computes one job's result by brute force, with plain windows over
whole sessions, over the raw tables registered as views under their table
names.  `{turns}` expands to the shared flat-turn CTEs (turns.sql), `{by_day}`
to the daily report of every day (`{by_day_on_time}`: from entries received
before their day ended; `{by_day_as_of}`: from entries received before the
run date's closing midnight), `{span}`, `{journeys}` and `{visits}` to the report, the
journeys and the visits over the whole log, and `{run_date}` to a SQL date expression.
"""

from __future__ import annotations

from importlib import resources

# The jobs' default run date: the latest day with session turns that later
# turns follow (the last day itself when there is only one).
DEFAULT_RUN_DAY = (
    "(WITH days AS (SELECT DISTINCT CAST(\"timestamp\" AS DATE) AS d FROM log_entries "
    "WHERE jsonPayload.session_attributes.sessionid IS NOT NULL) "
    "SELECT coalesce(max(d) FILTER (WHERE d < (SELECT max(d) FROM days)), max(d)) FROM days)"
)


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def day_literal(day: object) -> str:
    """A DuckDB date literal for a run_date placeholder."""
    return f"DATE '{day}'"


def load_sql(name: str, run_date: str = DEFAULT_RUN_DAY) -> str:
    """The oracle SQL of job `name`; run_date is a SQL date expression."""
    turns = _read("turns").strip()
    by_day = _read("session_report_by_day").format(turns=turns)
    on_time_turns = turns.replace(
        "FROM log_entries", "FROM log_entries WHERE receiveTimestamp < CAST(CAST(\"timestamp\" AS DATE) + 1 AS TIMESTAMP)"
    )
    by_day_on_time = _read("session_report_by_day").format(turns=on_time_turns)
    as_of_turns = turns.replace(
        "FROM log_entries", f"FROM log_entries WHERE receiveTimestamp < CAST({run_date} + 1 AS TIMESTAMP)"
    )
    by_day_as_of = _read("session_report_by_day").format(turns=as_of_turns)
    projection = _read("load_projection").format(by_day=by_day, run_date=run_date)
    return _read(name).format(
        turns=turns,
        by_day=by_day,
        by_day_on_time=by_day_on_time,
        by_day_as_of=by_day_as_of,
        projection=projection,
        span=_read("session_report_span").format(turns=turns),
        journeys=_read("customer_journeys").format(turns=turns),
        visits=_read("session_visits").format(turns=turns),
        run_date=run_date,
    )


def available() -> list[str]:
    """Names of the jobs that have an oracle."""
    names = [p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != "turns")


# Jobs whose result must equal another job's, and so share its SQL.
SAME_RESULT_AS = {
    "export_report_csv": "session_report",
    "daily_load": "load_projection",
    "daily_load_keep_timings": "load_projection_with_timings",
    "daily_load_replace_day": "load_projection",
    "streaming_session_report": "session_report_by_day",
    "streaming_hourly_volume": "hourly_turn_volume",
}


def oracle_for(job: str) -> str:
    """The SQL stating job `job`'s result."""
    return load_sql(SAME_RESULT_AS.get(job, job))


def jobs_with_oracle() -> list[str]:
    own = [n for n in available() if n != "load_projection_with_timings"]
    return sorted(own + list(SAME_RESULT_AS))
