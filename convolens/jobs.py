"""Ready-to-run jobs over a folder of tables.

Each job takes a SparkSession and `tables`, a folder holding one Parquet
dataset per table (`log_entries.parquet`, `session_reports.parquet`, ...),
and returns a DataFrame.  Jobs with a `run_date` default to the latest
complete day of the log: the last day with session turns that later turns
follow (a daily run processes a day once it is over).  Jobs that write
(loads, exports, streams) work on copies under a new folder inside the
session's shared checkpoint folder and never modify `tables`.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convolens.plans import active_sessions as span_plans
from convolens.plans import approx as approx_plans
from convolens.plans import customers
from convolens.plans import exports as export_plans
from convolens.plans import ingest as ingest_plans
from convolens.plans import journeys as journey_plans
from convolens.plans import load as load_plans
from convolens.plans import masking
from convolens.plans import paths as path_plans
from convolens.plans import quality, rebuild, target_audit, traffic
from convolens.plans import report as report_plans
from convolens.plans import steps
from convolens.plans import visits as visit_plans
from convolens.schema import REPORT_SCHEMA
from convolens.session import scratch_folder, use_utc
from convolens.sources.csv_io import export_run, new_run_id, read_csv
from convolens.sources.ledger import create_ledger
from convolens.sources.logs import session_id
from convolens.sources.target import append_rows, create_target, day_rows, read_target
from convolens.sources.turn_store import day_catalogue, take_in


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def logs_of(spark: SparkSession, tables: str) -> DataFrame:
    """The log table of the folder, in a UTC session."""
    use_utc(spark)
    return read_table(spark, tables, "log_entries")


def latest_complete_day(logs: DataFrame) -> dt.date | None:
    """The latest day with session turns that later turns follow.

    The log's last day may still be filling up; the day before it is the
    latest one known to be over.  With a single day, that day.  One pass:
    the distinct days (one row per calendar day) and the top two of them.
    """
    days = logs.where(session_id(logs).isNotNull()).select(F.to_date("timestamp").alias("d")).distinct()
    top = [r.d for r in days.orderBy(F.col("d").desc()).limit(2).collect()]
    if not top:
        return None
    return top[1] if len(top) == 2 else top[0]


def _run_date(logs: DataFrame, run_date: dt.date | str | None) -> dt.date:
    if run_date is not None:
        return run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
    day = latest_complete_day(logs)
    if day is None:
        raise ValueError("the log has no session turns")
    return day


# ---- the session report and its steps -------------------------------------------------


def session_report(spark: SparkSession, tables: str, run_date: dt.date | str | None = None) -> DataFrame:
    """One day's session report from nested log entries, newest session first."""
    logs = logs_of(spark, tables)
    return report_plans.session_report(logs, _run_date(logs, run_date))


def session_report_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """The daily report of every day in the log at once (a backfill)."""
    return report_plans.session_report_by_day(logs_of(spark, tables))


def session_report_span(spark: SparkSession, tables: str) -> DataFrame:
    """One row per session over the whole log, whatever the days it spans."""
    return report_plans.session_report_span(logs_of(spark, tables))


def session_report_as_of(
    spark: SparkSession, tables: str, run_date: dt.date | str | None = None, cutoff: str | None = None
) -> DataFrame:
    """Defaults: the latest complete day, as a same-day run at its closing midnight saw it."""
    logs = logs_of(spark, tables)
    day = _run_date(logs, run_date)
    cut = cutoff or (dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)).isoformat(sep=" ")
    return report_plans.session_report_as_of(logs, day, cut)


def flatten_turns(spark: SparkSession, tables: str) -> DataFrame:
    """One flat turn per log entry (repeated deliveries included), 26 columns."""
    return steps.flatten_turns(logs_of(spark, tables))


def filter_run_day(spark: SparkSession, tables: str, run_date: dt.date | str | None = None) -> DataFrame:
    """The day's entries by event time (late arrivals count for their own day)."""
    logs = logs_of(spark, tables)
    return steps.filter_run_day(logs, _run_date(logs, run_date))


def drop_null_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Entries that carry a session id; '' and blank ids are kept as they are."""
    return steps.drop_null_sessions(logs_of(spark, tables))


def session_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Start, end, duration and calendar fields of every session on every day."""
    return steps.session_bounds(logs_of(spark, tables))


def slot_marked_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Per session and day: whether any turn asked for a slot."""
    return steps.slot_marked_sessions(logs_of(spark, tables))


def fill_intent_forward(spark: SparkSession, tables: str) -> DataFrame:
    """Per turn: last known intent and domain at or before it within its session and day."""
    return steps.fill_intent_forward(logs_of(spark, tables))


def fill_intent_backward(spark: SparkSession, tables: str) -> DataFrame:
    """Per turn: forward fill, then leading gaps from the session's first known value."""
    return steps.fill_intent_backward(logs_of(spark, tables))


def session_transcripts(spark: SparkSession, tables: str) -> DataFrame:
    """Each entry's transcript text and its length in code points."""
    return steps.session_transcripts(logs_of(spark, tables))


def representative_turn(spark: SparkSession, tables: str) -> DataFrame:
    """The turn chosen to represent each session and day."""
    return steps.representative_turn(logs_of(spark, tables))


def resolve_contacts(spark: SparkSession, tables: str) -> DataFrame:
    """One personal id, e-mail and phone per session and day."""
    return steps.resolve_contacts(logs_of(spark, tables))


def classify_channel(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct session id with its channel."""
    return steps.classify_channel_of_sessions(logs_of(spark, tables))


def order_report(spark: SparkSession, tables: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Positions of a day's report rows in published order (newest start first)."""
    logs = logs_of(spark, tables)
    return steps.order_report(logs, _run_date(logs, run_date))


def count_rows_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per calendar day: entries, distinct insert ids and distinct session ids."""
    return steps.count_rows_by_day(logs_of(spark, tables))


def dedupe_log_entries(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the log without repeated deliveries; returns entry_id, insert_id and copies of its rows."""
    path = f"{scratch_folder(spark, 'deduplicated')}/log_entries"
    steps.dedupe_log_entries(logs_of(spark, tables)).write.parquet(path)
    return spark.read.parquet(path).select("entry_id", "insert_id", "copies")


def late_entries(spark: SparkSession, tables: str) -> DataFrame:
    """Entries received at or after the midnight that ended their day."""
    return steps.late_entries(logs_of(spark, tables))


# ---- loads ---------------------------------------------------------------------------


class Workspace:
    """Writable copies of the reporting table and the run ledger for one job run.

    The given tables are inputs and are never written; a job that loads
    works on copies.  An append does not depend on what the table already
    holds, so plain loads start from empty copies (copy=False).
    """

    def __init__(self, spark: SparkSession, tables: str, purpose: str, copy: bool = True):
        self.spark = spark
        self.root = scratch_folder(spark, purpose)
        tag = uuid.uuid4().hex[:12]
        self.target = create_target(spark, f"session_reports_{tag}", f"{self.root}/session_reports")
        self.ledger = create_ledger(spark, f"load_runs_{tag}", f"{self.root}/load_runs")
        self.exports = f"{self.root}/exports"
        if copy:
            append_rows(read_table(spark, tables, "session_reports"), self.target)
            runs = read_table(spark, tables, "load_runs")
            runs.select(*spark.table(self.ledger).columns).write.mode("append").insertInto(self.ledger)


def load_projection(spark: SparkSession, tables: str, run_date: dt.date | str | None = None) -> DataFrame:
    """One day's session report in the reporting table's 25 text columns."""
    logs = logs_of(spark, tables)
    return load_plans.load_projection(report_plans.session_report(logs, _run_date(logs, run_date)))


def _daily_load(spark, tables, run_date, blank_timings=True, replace=False) -> tuple[Workspace, DataFrame, dt.date]:
    logs = logs_of(spark, tables)
    day = _run_date(logs, run_date)
    ws = Workspace(spark, tables, "daily-load", copy=replace)
    rows = load_plans.daily_load(
        spark, logs, ws.target, ws.exports, ws.ledger, day, blank_timings=blank_timings, replace=replace
    )
    return ws, rows, day


def daily_load(spark: SparkSession, tables: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Appends the day's report to a copy of the reporting table; returns the rows gained."""
    return _daily_load(spark, tables, run_date)[1]


def daily_load_keep_timings(spark: SparkSession, tables: str, run_date: dt.date | str | None = None) -> DataFrame:
    """The daily load keeping duration and end time; returns the rows gained."""
    return _daily_load(spark, tables, run_date, blank_timings=False)[1]


def daily_load_replace_day(spark: SparkSession, tables: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Replaces the day in a copy of the reporting table; returns the day's rows after the run."""
    ws, _, day = _daily_load(spark, tables, run_date, replace=True)
    return day_rows(spark, ws.target, day)


def merge_report_into_target(spark: SparkSession, tables: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Upserts the day's report into a copy of the reporting table; returns the whole table."""
    logs = logs_of(spark, tables)
    day = _run_date(logs, run_date)
    ws = Workspace(spark, tables, "merge")
    load_plans.merge_report_into_target(spark, logs, ws.target, day)
    return read_target(spark, ws.target)


def backfill_missing_days(spark: SparkSession, tables: str) -> DataFrame:
    """Loads every unloaded log day into a copy of the reporting table; returns the rows added."""
    logs = logs_of(spark, tables)
    ws = Workspace(spark, tables, "backfill")
    return load_plans.backfill_missing_days(spark, logs, ws.target, ws.exports, ws.ledger)


def rebuild_reporting_table(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuilds a copy of the reporting table from the log, its repaired rows and stranded exports; returns it."""
    logs = logs_of(spark, tables)
    ws = Workspace(spark, tables, "rebuild")
    exports = read_table(spark, tables, "export_files")
    return rebuild.rebuild_reporting_table(spark, logs, ws.target, spark.table(ws.ledger), exports, f"{ws.root}/quarantine")


def refresh_late_days(spark: SparkSession, tables: str) -> DataFrame:
    """Reloads the days of a copy of the reporting table whose log has grown since; returns their rows."""
    logs = logs_of(spark, tables)
    ws = Workspace(spark, tables, "late-days")
    return rebuild.refresh_late_days(spark, logs, ws.target, ws.ledger)


def export_report_csv(spark: SparkSession, tables: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Exports the day's report into a new run folder and reads it back with the report's types."""
    logs = logs_of(spark, tables)
    day = _run_date(logs, run_date)
    root = scratch_folder(spark, "exports")
    report = report_plans.session_report(logs, day)
    if not load_plans.day_has_sessions(logs, day):
        return report
    path = export_run(report, root, new_run_id())
    return read_csv(spark, path, REPORT_SCHEMA)


# ---- dashboards over sessions and turns ---------------------------------------------


def daily_channel_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and channel: sessions, turns, mean duration, transfers, fallbacks."""
    return traffic.daily_channel_summary(logs_of(spark, tables))


def daily_intent_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions per day and initial reason (null reason is its own group)."""
    return traffic.daily_intent_counts(logs_of(spark, tables))


def top_intents_by_line(spark: SparkSession, tables: str) -> DataFrame:
    """The k most frequent session reasons of each business line over the whole log."""
    return traffic.top_intents_by_line(logs_of(spark, tables))


def fallback_rate_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each day's sessions whose reason is the fallback intent."""
    return traffic.fallback_rate_by_day(logs_of(spark, tables))


def transfer_rate_by_line(spark: SparkSession, tables: str) -> DataFrame:
    """Share of sessions handed to an agent, per business line."""
    return traffic.transfer_rate_by_line(logs_of(spark, tables))


def duration_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Exact nearest-rank duration percentiles per channel."""
    return traffic.duration_percentiles(logs_of(spark, tables))


def hourly_turn_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Turns and distinct sessions per hour of each day."""
    return traffic.hourly_turn_volume(logs_of(spark, tables))


def contact_coverage_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per day, sessions that yielded a personal id, an e-mail, a phone, or any."""
    return traffic.contact_coverage_by_day(logs_of(spark, tables))


def midnight_crossing_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Session ids whose turns fall on two or more calendar days."""
    return traffic.midnight_crossing_sessions(logs_of(spark, tables))


def intent_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of moves from one filled intent to a different one between consecutive turns."""
    return traffic.intent_transitions(logs_of(spark, tables))


def hot_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """The k busiest session ids of each day and their share of the day's turns."""
    return traffic.hot_sessions(logs_of(spark, tables))


def session_turn_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per session and day: turns, distinct filled intents, customer and bot characters."""
    return traffic.session_turn_stats(logs_of(spark, tables))


def unanswered_turns(spark: SparkSession, tables: str) -> DataFrame:
    """Turns whose bot reply is missing or only white space (Unicode included)."""
    return traffic.unanswered_turns(logs_of(spark, tables))


def sessions_without_intent(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions of a day in which no turn had an intent (null or '' throughout)."""
    return traffic.sessions_without_intent(logs_of(spark, tables))


def business_line_switches(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions whose business line changes between turns."""
    return traffic.business_line_switches(logs_of(spark, tables))


def revision_fallback_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Fallback share of turns per deployed service revision and day."""
    return traffic.revision_fallback_rates(logs_of(spark, tables))


def long_sessions(spark: SparkSession, tables: str, min_seconds: int = 3600) -> DataFrame:
    """Sessions of a day lasting at least min_seconds (hours not wrapped)."""
    return traffic.long_sessions(logs_of(spark, tables), min_seconds)


def bot_mode_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Turns and sessions per day, bot and input mode."""
    return traffic.bot_mode_usage(logs_of(spark, tables))


def origin_channel_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions whose logged origin channel disagrees with the channel of the id."""
    return traffic.origin_channel_mismatch(logs_of(spark, tables))


def kpi_rollup_by_line_channel(spark: SparkSession, tables: str) -> DataFrame:
    """Session KPIs per (line, channel), per line, and in total."""
    return traffic.kpi_rollup_by_line_channel(logs_of(spark, tables))


def fallback_before_transfer(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions where the bot failed to understand before a hand-over to an agent."""
    return traffic.fallback_before_transfer(logs_of(spark, tables))


def export_channel_shares(spark: SparkSession, tables: str) -> DataFrame:
    """Per day: each channel's share of sessions and of agent transfers."""
    return traffic.export_channel_shares(logs_of(spark, tables))


def unrecognised_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """What customers said when the bot fell back, and what the same words led to elsewhere."""
    return traffic.unrecognised_phrases(logs_of(spark, tables))


# ---- data quality ----------------------------------------------------------------------


def session_id_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Session ids that would mislead the channel rule, the phone fallback or grouping."""
    return quality.session_id_anomalies(logs_of(spark, tables))


def contact_format_check(spark: SparkSession, tables: str) -> DataFrame:
    """Resolved contacts that do not look like an e-mail, a phone or a personal id."""
    return quality.contact_format_check(logs_of(spark, tables))


def report_column_profile(spark: SparkSession, tables: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Nulls, blanks and distinct values of each report column for one day."""
    logs = logs_of(spark, tables)
    return quality.report_column_profile(logs, _run_date(logs, run_date))


def late_arrival_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Per day: sessions in the full report, missing from a same-day run, and changed."""
    return quality.late_arrival_impact(logs_of(spark, tables))


# ---- reporting table and ledger audits ----------------------------------------------


def _target(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables, "session_reports")


def _ledger(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables, "load_runs")


def target_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and distinct sessions per day of the reporting table (unreadable days: null)."""
    return target_audit.target_daily_counts(_target(spark, tables))


def target_duplicate_loads(spark: SparkSession, tables: str) -> DataFrame:
    """Rows held more than once (all 25 columns equal, null equal to null)."""
    return target_audit.target_duplicate_loads(_target(spark, tables))


def repair_target_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Classify rows as ok, shifted or broken and restore year and month from the timestamp."""
    return target_audit.repair_target_rows(_target(spark, tables))


def target_day_reconcile(spark: SparkSession, tables: str, run_date: dt.date | str | None = None) -> DataFrame:
    """The day's computed sessions beside the reporting table's copies of them."""
    logs = logs_of(spark, tables)
    return target_audit.target_day_reconcile(logs, _target(spark, tables), _run_date(logs, run_date))


def load_run_status(spark: SparkSession, tables: str) -> DataFrame:
    """Per run_date: attempts, the latest outcome, and whether rows reached the target."""
    return target_audit.load_run_status(_ledger(spark, tables))


def ledger_target_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Per day: ledger loads beside the rows, sessions and worst duplication in the table."""
    return target_audit.ledger_target_reconcile(_ledger(spark, tables), _target(spark, tables))


def stranded_export_folders(spark: SparkSession, tables: str) -> DataFrame:
    """Unsuccessful runs with their export objects and whether they are recoverable."""
    return target_audit.stranded_export_folders(_ledger(spark, tables), read_table(spark, tables, "export_files"))


# ---- raw inputs: export lines and export objects ------------------------------------


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables, "log_lines")


def ingest_log_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the raw lines as a nested log table and a quarantine; returns the table as flat entries."""
    root = scratch_folder(spark, "ingest")
    return ingest_plans.write_ingest(_lines(spark, tables), f"{root}/log_entries", f"{root}/quarantine")


def fill_log_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Adds entries that only the raw lines hold to a copy of the log table; returns them."""
    root = scratch_folder(spark, "log-gaps")
    logs_of(spark, tables).write.parquet(f"{root}/log_entries")
    return ingest_plans.fill_log_gaps(spark, _lines(spark, tables), f"{root}/log_entries", f"{root}/quarantine")


def quarantine_log_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected lines with line_id, file_name, line_no and reason."""
    return ingest_plans.quarantine_log_lines(_lines(spark, tables))


def payload_key_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Key paths used by accepted lines, with how many lines use each and its case variants."""
    return ingest_plans.payload_key_profile(_lines(spark, tables))


def parse_export_files(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted data records of every export object, mapped by header name to the report columns."""
    use_utc(spark)
    return export_plans.parse_export_files(read_table(spark, tables, "export_files"))


def validate_export_files(spark: SparkSession, tables: str) -> DataFrame:
    """Per export object: header shape, contact columns, record counts, completeness."""
    use_utc(spark)
    return export_plans.validate_export_files(read_table(spark, tables, "export_files"))


def reload_stranded_exports(spark: SparkSession, tables: str) -> DataFrame:
    """Loads recoverable stranded exports into a copy of the reporting table; returns the rows."""
    ws = Workspace(spark, tables, "reload")
    exports = read_table(spark, tables, "export_files")
    return load_plans.reload_stranded_exports(
        spark, exports, ws.target, ws.ledger, f"{ws.root}/quarantine"
    )


# ---- customers and estimates --------------------------------------------------------


def customer_journeys(spark: SparkSession, tables: str) -> DataFrame:
    """Each session id with its journey (smallest session id of its component) and journey size."""
    return journey_plans.customer_journeys(logs_of(spark, tables))


def repeat_contact_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Per day: session rows with a phone, and those whose phone had a session in the previous `days` days."""
    return journey_plans.repeat_contact_rate(logs_of(spark, tables))


def customer_directory(spark: SparkSession, tables: str) -> DataFrame:
    """One record per customer with sessions, channels and the latest contact and branch details."""
    return customers.customer_directory(logs_of(spark, tables))


def first_contact_resolution(spark: SparkSession, tables: str) -> DataFrame:
    """Per session reason: how often neither an agent nor a return within seven days was needed."""
    return customers.first_contact_resolution(logs_of(spark, tables))


def approx_daily_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct session ids per day (HyperLogLog++ sketches merged map-side)."""
    return approx_plans.approx_daily_sessions(logs_of(spark, tables))


def approx_duration_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate p50/p90/p99 session durations per channel from mergeable quantile sketches."""
    return approx_plans.approx_duration_quantiles(logs_of(spark, tables))


def approx_top_intents(spark: SparkSession, tables: str) -> DataFrame:
    """The k most frequent raw intents over all turns."""
    return approx_plans.approx_top_intents(logs_of(spark, tables))


def intent_from_utterance(spark: SparkSession, tables: str) -> DataFrame:
    """Turns with a blank intent, with the intent predicted from the customer's utterance."""
    from convolens.plans.intent_model import intent_from_utterance as fill_intents

    return fill_intents(logs_of(spark, tables))


# ---- visits, paths and stored days ----------------------------------------------------


def session_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Each session split into visits at pauses of more than 30 minutes, as shared kiosks need."""
    return visit_plans.session_visits(logs_of(spark, tables))


def peak_concurrent_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Per hour: the most visits open at one instant, to size the bot service."""
    return visit_plans.peak_concurrent_visits(logs_of(spark, tables))


def paths_to_agent(spark: SparkSession, tables: str) -> DataFrame:
    """Sequences of up to three intents, with how often they end with a human agent."""
    return path_plans.paths_to_agent(logs_of(spark, tables))


def active_sessions_by_span(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct sessions over the last 7 and 30 days, for every day, from stored daily summaries."""
    summaries = f"{scratch_folder(spark, 'active-sessions')}/summaries"
    span_plans.renew_summaries(logs_of(spark, tables), summaries)
    return span_plans.active_sessions(span_plans.read_summaries(spark, summaries))


def maintain_turn_store(spark: SparkSession, tables: str) -> DataFrame:
    """Takes the log into a new turn store; returns the catalogue of its days."""
    store = scratch_folder(spark, "turn-store")
    take_in(logs_of(spark, tables), store)
    return day_catalogue(spark, store)


def publish_masked_log(spark: SparkSession, tables: str) -> DataFrame:
    """Writes a copy of the log without personal data; returns it."""
    return masking.publish_masked_log(logs_of(spark, tables), f"{scratch_folder(spark, 'masked-log')}/turns")


# ---- streams ------------------------------------------------------------------------


def _stream_path(tables: str, name: str) -> str:
    """A table's path as a pattern, which the stream reader takes for one file and for a folder of files."""
    return f"{tables}/{{{name}.parquet}}"


def streaming_log_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Streams the folder's raw lines through the ingest until caught up; returns the accepted rows."""
    from convolens.streaming.ingest import run_ingest

    use_utc(spark)
    root = scratch_folder(spark, "stream-ingest")
    return run_ingest(
        spark, _stream_path(tables, "log_lines"), f"{root}/entries", f"{root}/quarantine", f"{root}/checkpoint"
    )


def _entry_stream(spark: SparkSession, tables: str) -> DataFrame:
    from convolens.streaming.reports import entry_stream

    schema = read_table(spark, tables, "log_entries").schema
    return entry_stream(spark, _stream_path(tables, "log_entries"), schema)


def streaming_session_report(spark: SparkSession, tables: str) -> DataFrame:
    """Streams the log into a continuously maintained per-day report; returns it once caught up."""
    from convolens.schema import REPORT_COLUMNS
    from convolens.streaming.reports import streaming_session_report as run

    use_utc(spark)
    out = run(spark, _entry_stream(spark, tables), scratch_folder(spark, "stream-report"))
    return out.select("run_date", *[F.col(f"`{c}`") for c in REPORT_COLUMNS])


def streaming_hourly_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Streams the log into continuously maintained hourly volumes; returns them once caught up."""
    from convolens.streaming.reports import streaming_hourly_volume as run

    use_utc(spark)
    out = run(spark, _entry_stream(spark, tables), scratch_folder(spark, "stream-hourly"))
    return out.select("run_date", "hour", "turns", "sessions")


def load_run_durations(spark: SparkSession, tables: str) -> DataFrame:
    """Per day, how long the load runs took (from the run ledger)."""
    return target_audit.load_run_durations(_ledger(spark, tables))
