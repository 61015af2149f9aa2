"""The daily load: session report -> CSV export -> staging table -> reporting table.

Each run exports the full 28-column report into its own new folder (named by
the run's start time), exposes that folder as a staging table with the same
CSV dialect, appends the staged rows to the reporting table by column name,
drops the staging table even on failure, and records its outcome in the run
ledger.  A day without sessions writes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convolens.functions.time import timestamp_text
from convolens.plans.report import session_report, session_report_by_day
from convolens.schema import EXPORT_TEXT_SCHEMA, REPORT_COLUMNS, TARGET_COLUMNS
from convolens.sources.csv_io import csv_options, drop_staging, escaped, export_run, new_run_id, read_csv, stage_csv
from convolens.sources.ledger import FAILED, LEDGER_SCHEMA, SUCCEEDED, loaded_days, record_run, utc_now
from convolens.sources.logs import extract_day, session_id
from convolens.sources.target import PARTITION_COLUMN, append_rows, day_of_text, day_rows, replace_day, rows_of_days
from convolens.session import ensure_checkpoint_dir

TIMING_COLUMNS = ("duracion", "tiempo_por_sesion", "horafinal")

# An export folder holding one subfolder per run_date.
_BY_DAY_SCHEMA = T.StructType(list(EXPORT_TEXT_SCHEMA.fields) + [T.StructField("run_date", T.DateType())])


def load_projection(report: DataFrame, blank_timings: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """The reporting table's 25 text columns for report rows.

    Accepts the typed report or its staged text.  The timestamp becomes
    `yyyy-MM-dd HH:mm:ss.SSSSSS` text; the three timing columns are ''
    unless blank_timings is False; `__index_level_0__` is '1'; year and month
    are unpadded text; contacts are left out; nulls stay null.  `keep`
    columns are passed through in front.
    """
    ts_type = report.schema["timestamp"].dataType
    values: dict[str, Column] = {}
    for c in TARGET_COLUMNS:
        values[c] = F.col(f"`{c}`").cast("string")
    if isinstance(ts_type, (T.TimestampNTZType, T.TimestampType)):
        values["timestamp"] = timestamp_text("timestamp")
    if blank_timings:
        for c in TIMING_COLUMNS:
            values[c] = F.lit("")
    values["__index_level_0__"] = F.lit("1")
    return report.select(*keep, *[values[c].alias(c) for c in TARGET_COLUMNS])


def _empty_projection(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in TARGET_COLUMNS]))


def day_has_sessions(logs: DataFrame, run_date: dt.date | str) -> bool:
    """Whether run_date has any turn with a session id (stops at the first one)."""
    day = extract_day(logs, run_date)
    return not day.where(session_id(day).isNotNull()).isEmpty()


def daily_load(
    spark: SparkSession,
    logs: DataFrame,
    target: str,
    export_root: str,
    ledger: str,
    run_date: dt.date | str,
    blank_timings: bool = True,
    replace: bool = False,
) -> DataFrame:
    """Loads run_date's session report into the reporting table `target`.

    Returns the rows the target gained (read back from the run's export).
    With replace=True the target's run_date partition is replaced instead of
    appended to, so reruns never double a day.
    """
    run_id = new_run_id()
    started = utc_now()
    export_path = f"{export_root.rstrip('/')}/{run_id}"
    stage = f"staging_{run_id}"
    day = dt.date.fromisoformat(str(run_date)) if not isinstance(run_date, dt.date) else run_date
    step = "export"
    rows_extracted = None
    try:
        extract = extract_day(logs, day)
        rows_extracted = extract.count()
        if not day_has_sessions(logs, day):
            if replace:
                replace_day(spark, _empty_projection(spark), target, day)
            record_run(
                spark, ledger, run_id=run_id, run_date=day, started_at=started, finished_at=utc_now(),
                state=SUCCEEDED, rows_extracted=rows_extracted, export_path=export_path,
                message="no sessions: nothing exported",
            )
            return _empty_projection(spark)
        export_run(session_report(extract, day), export_root, run_id)
        step = "insert"
        stage_csv(spark, stage, export_path, EXPORT_TEXT_SCHEMA)
        projected = load_projection(spark.table(stage), blank_timings)
        if replace:
            replace_day(spark, projected, target, day)
        else:
            append_rows(projected, target)
        step = "drop"
        drop_staging(spark, stage)
    except Exception as err:
        record_run(
            spark, ledger, run_id=run_id, run_date=day, started_at=started, finished_at=utc_now(),
            state=FAILED, failed_step=step, rows_extracted=rows_extracted, export_path=export_path,
            message=str(err),
        )
        raise
    finally:
        drop_staging(spark, stage)
    record_run(
        spark, ledger, run_id=run_id, run_date=day, started_at=started, finished_at=utc_now(),
        state=SUCCEEDED, rows_extracted=rows_extracted, export_path=export_path,
    )
    return load_projection(read_csv(spark, export_path, EXPORT_TEXT_SCHEMA), blank_timings)


def merge_report_into_target(
    spark: SparkSession, logs: DataFrame, target: str, run_date: dt.date | str
) -> None:
    """Upserts run_date's report into `target` keyed by (sessionid, day).

    Only the run_date partition is rewritten: its rows whose sessionid is in
    the new report are replaced by the report's rows; all others stay,
    duplicates included.
    """
    fresh = load_projection(session_report(logs, run_date))
    current = day_rows(spark, target, run_date)
    kept = current.join(fresh.select("sessionid"), on="sessionid", how="left_anti").select(*TARGET_COLUMNS)
    replace_day(spark, kept.unionByName(fresh), target, run_date)


def _loaded(spark: SparkSession, ledger: str) -> set[dt.date]:
    return {r.run_date for r in loaded_days(spark.table(ledger)).collect()}


def log_days(logs: DataFrame) -> list[dt.date]:
    """Calendar days that have a turn with a session id (one row per day)."""
    days = logs.where(session_id(logs).isNotNull()).select(F.to_date("timestamp").alias("d")).distinct()
    return sorted(r.d for r in days.collect())


def backfill_missing_days(
    spark: SparkSession,
    logs: DataFrame,
    target: str,
    export_root: str,
    ledger: str,
    days: Iterable[dt.date] | None = None,
) -> DataFrame:
    """Loads every log day without a completed load, once.

    All missing days are computed in one pass over those days' entries,
    exported under one run folder with a subfolder per day, staged as one
    table and appended in one insert; then one ledger row per day records the
    outcome.  A failed run loads nothing and records every day as failed, so
    a rerun loads exactly the days still missing.  Sessions of a missing day
    that the target already holds, left by a run that stopped between its
    insert and its ledger rows, are not appended again.
    Returns the missing days' rows with their run_date.
    """
    wanted = sorted(set(days if days is not None else log_days(logs)) - _loaded(spark, ledger))
    if not wanted:
        return _empty_projection(spark).select(F.lit(None).cast("date").alias("run_date"), "*")
    run_id = new_run_id()
    started = utc_now()
    root = f"{export_root.rstrip('/')}/{run_id}"
    stage = f"staging_{run_id}"
    step = "export"
    try:
        # The range on the raw timestamp reaches the scan; the list leaves out loaded days in between.
        since, until = (F.lit(str(d)).cast("timestamp_ntz") for d in (wanted[0], wanted[-1] + dt.timedelta(days=1)))
        missing = logs.where((F.col("timestamp") >= since) & (F.col("timestamp") < until))
        report = session_report_by_day(missing.where(F.to_date("timestamp").isin(wanted)))
        rows = escaped(report.select("run_date", *REPORT_COLUMNS)).hint("rebalance", "run_date")
        writer = rows.write.partitionBy("run_date")
        writer.mode("errorifexists").options(**csv_options()).csv(root)
        step = "insert"
        stage_csv(spark, stage, root, _BY_DAY_SCHEMA)
        staged = load_projection(spark.table(stage), keep=("run_date",))
        held = rows_of_days(spark, target, wanted).select(day_of_text("timestamp").alias("run_date"), "sessionid")
        append_rows(staged.join(held, ["run_date", "sessionid"], "left_anti"), target)
        step = "drop"
        drop_staging(spark, stage)
        state, failed_step, message = SUCCEEDED, None, None
    except Exception as err:
        state, failed_step, message = FAILED, step, str(err)
        raise
    finally:
        drop_staging(spark, stage)
        finished = utc_now()
        rows = [
            (f"{run_id}_{d.strftime('%Y%m%d')}", d, started, finished, state, failed_step, None,
             f"{root}/run_date={d.isoformat()}/", message)
            for d in wanted
        ]
        spark.createDataFrame(rows, LEDGER_SCHEMA).write.mode("append").insertInto(ledger)
    return load_projection(read_csv(spark, root, _BY_DAY_SCHEMA), keep=("run_date",))


__all__ = [
    "PARTITION_COLUMN",
    "backfill_missing_days",
    "daily_load",
    "day_has_sessions",
    "load_projection",
    "merge_report_into_target",
]


def reload_stranded_exports(
    spark: SparkSession, exports: DataFrame, target: str, ledger: str, quarantine_path: str
) -> DataFrame:
    """Loads the export objects of runs whose insert failed and whose day never loaded.

    Accepted records are appended to `target`; rejected ones are written with
    their path and reason to `quarantine_path`; each recovered run gets a
    SUCCEEDED ledger row for its day, so a second call finds nothing to do.
    Rows that the target already holds, left by a call that stopped between
    its append and its ledger rows, are not appended again.
    Returns the recovered runs' rows with their run_id.
    """
    from convolens.plans.exports import rejected_export_records, stranded_export_rows
    from convolens.plans.target_audit import stranded_runs

    ensure_checkpoint_dir(spark)
    runs = stranded_runs(spark.table(ledger)).where("recoverable").select("run_id", "run_date").checkpoint()
    rows = stranded_export_rows(spark.table(ledger), exports).checkpoint()
    if rows.isEmpty() and runs.isEmpty():
        return rows
    files = exports.join(runs, "run_id", "left_semi")
    # Each call has its own folder, written first: the ledger follows the append at once.
    rejected_export_records(files).write.parquet(f"{quarantine_path}/reload={new_run_id()}")
    found = rows.select(*TARGET_COLUMNS)
    days = [r.d for r in found.select(day_of_text("timestamp").alias("d")).distinct().collect()]
    append_rows(found.exceptAll(rows_of_days(spark, target, days)), target)
    started = utc_now()
    recovered = [
        (f"{r.run_id}_reload", r.run_date, started, utc_now(), SUCCEEDED, None, None, None, f"reloaded {r.run_id}")
        for r in runs.collect()
    ]
    if recovered:
        spark.createDataFrame(recovered, LEDGER_SCHEMA).write.mode("append").insertInto(ledger)
    return rows
