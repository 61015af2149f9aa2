"""Audits of the reporting table and the run ledger.

The reporting table has no key: a session's identity is its sessionid plus
the date in its timestamp text.  Past positional loads left shifted rows and
fragments of transcripts cut at line breaks; these jobs count, classify and
reconcile such rows against the ledger and the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convolens.plans.report import session_report
from convolens.schema import TARGET_COLUMNS
from convolens.sources.ledger import SUCCEEDED
from convolens.sources.target import day_of_text

# Timestamp text as the loader writes it: date, time, optional fraction.
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z"


def _all_columns() -> list:
    return [F.col(f"`{c}`") for c in TARGET_COLUMNS]


def target_daily_counts(target: DataFrame) -> DataFrame:
    """Rows and distinct sessions per day of the reporting table (unreadable days: null)."""
    return target.groupBy(day_of_text("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("sessionid").alias("sessions")
    )


def target_duplicate_loads(target: DataFrame) -> DataFrame:
    """Rows held more than once (all 25 columns equal, null equal to null)."""
    copies = target.groupBy(*_all_columns()).agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") > 1).select("sessionid", "timestamp", "copies")


def row_status() -> Column:
    """ok, shifted by the positional loader, or broken: a fragment of a line cut at a break."""
    well_formed = F.coalesce(F.col("timestamp").rlike(TIMESTAMP_TEXT_PATTERN), F.lit(False))
    shifted = (F.col("prestamoend") == "0") & (F.col("year") == "")
    return F.when(~well_formed, "broken").when(shifted, "shifted").otherwise("ok")


def repair_target_rows(target: DataFrame) -> DataFrame:
    """Classify rows as ok, shifted or broken and restore year and month from the timestamp."""
    ts = F.col("timestamp")
    status = row_status()
    well_formed = status != "broken"
    year = F.substring(ts, 1, 4).cast("int").cast("string")
    month = F.substring(ts, 6, 2).cast("int").cast("string")
    return target.select(
        "timestamp",
        "sessionid",
        status.alias("status"),
        F.when(well_formed, year).alias("year"),
        F.when(well_formed, month).alias("month"),
    )


def target_day_reconcile(logs: DataFrame, target: DataFrame, run_date: dt.date | str) -> DataFrame:
    """The day's computed sessions beside the reporting table's copies of them."""
    day = str(run_date)
    rep = session_report(logs, run_date).select("sessionid").withColumn("in_report", F.lit(True))
    held = (
        target.where(F.substring("timestamp", 1, 10) == F.lit(day))
        .groupBy("sessionid")
        .agg(F.count(F.lit(1)).alias("target_copies"))
    )
    both = rep.alias("r").join(held.alias("h"), F.col("r.sessionid").eqNullSafe(F.col("h.sessionid")), "full")
    return both.select(
        F.coalesce(F.col("r.sessionid"), F.col("h.sessionid")).alias("sessionid"),
        F.coalesce(F.col("r.in_report"), F.lit(False)).alias("in_report"),
        F.coalesce(F.col("h.target_copies"), F.lit(0)).cast("long").alias("target_copies"),
    )


def _loads(ledger: DataFrame) -> F.Column:
    return (F.col("state") == SUCCEEDED) | (F.col("failed_step") == "drop")


def load_run_status(ledger: DataFrame) -> DataFrame:
    """Per run_date: attempts, the latest outcome, and whether rows reached the target."""
    inserted = _loads(ledger)
    agg = ledger.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max_by(F.struct("run_id", "state", "failed_step"), "started_at").alias("last"),
        F.coalesce(F.bool_or(inserted), F.lit(False)).alias("loaded"),
        F.count(F.when(inserted, 1)).alias("loads"),
    )
    return agg.select(
        "run_date",
        "runs",
        F.col("last.run_id").alias("last_run_id"),
        F.col("last.state").alias("last_state"),
        F.col("last.failed_step").alias("last_failed_step"),
        "loaded",
        "loads",
    )


def ledger_target_reconcile(ledger: DataFrame, target: DataFrame) -> DataFrame:
    """Per day: ledger loads beside the rows, sessions and worst duplication in the table."""
    loads = ledger.groupBy(F.col("run_date").alias("day")).agg(F.count(F.when(_loads(ledger), 1)).alias("loads"))
    dated = target.withColumn("day", day_of_text("timestamp")).where(F.col("day").isNotNull())
    copies = dated.groupBy("day", *_all_columns()).agg(F.count(F.lit(1)).alias("c"))
    per_day = copies.groupBy("day").agg(
        F.sum("c").alias("target_rows"),
        F.countDistinct("sessionid").alias("target_sessions"),
        F.max("c").alias("max_copies"),
    )
    j = loads.join(per_day, "day", "full")
    return j.select(
        "day",
        F.coalesce("loads", F.lit(0)).cast("long").alias("loads"),
        F.coalesce("target_rows", F.lit(0)).cast("long").alias("target_rows"),
        F.coalesce("target_sessions", F.lit(0)).cast("long").alias("target_sessions"),
        F.coalesce("max_copies", F.lit(0)).cast("long").alias("max_copies"),
    )


def stranded_runs(ledger: DataFrame) -> DataFrame:
    """Runs that did not succeed, with whether their export can be loaded now.

    Recoverable: the insert failed or was cancelled and no run of the same
    day succeeded.
    """
    succeeded_days = ledger.where(F.col("state") == SUCCEEDED).select(
        F.col("run_date").alias("d"), F.lit(True).alias("day_ok")
    ).distinct()
    not_ok = ledger.where(~F.col("state").eqNullSafe(F.lit(SUCCEEDED)))
    j = not_ok.join(succeeded_days, not_ok.run_date == succeeded_days.d, "left")
    recoverable = (F.col("failed_step") == "insert") & F.col("day_ok").isNull()
    return j.select("run_id", "run_date", "state", "failed_step", F.coalesce(recoverable, F.lit(False)).alias("recoverable"))


def stranded_export_folders(ledger: DataFrame, exports: DataFrame) -> DataFrame:
    """Unsuccessful runs with their export objects and whether they are recoverable."""
    files = exports.groupBy("run_id").agg(F.count(F.lit(1)).alias("files"))
    s = stranded_runs(ledger)
    return s.join(files, "run_id", "left").select(
        "run_id", "run_date", "state", "failed_step", F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        "recoverable",
    )


def load_run_durations(ledger: DataFrame) -> DataFrame:
    """Per run_date: runs, finished runs, and how long finished runs took.

    Durations are whole seconds from started_at to finished_at; rows per
    second uses rows_extracted of finished runs.  A watch on the load job's
    own cost as volumes grow.
    """
    from convolens.functions.time import duration_seconds

    done = F.col("finished_at").isNotNull()
    secs = F.when(done, duration_seconds("started_at", "finished_at"))
    rate = F.when(done & (secs > 0), F.col("rows_extracted") / secs)
    return ledger.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(done, 1)).alias("finished_runs"),
        F.avg(secs).alias("avg_seconds"),
        F.max(secs).alias("max_seconds"),
        F.avg(rate).alias("avg_rows_per_second"),
    )
