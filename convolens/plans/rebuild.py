"""Repairing the reporting table from the sources it was built from.

`rebuild_reporting_table` replaces the whole table; `refresh_late_days` reloads
the days whose log has grown since they were loaded.
"""

from __future__ import annotations

import datetime as dt
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convolens.plans.exports import stranded_export_rows
from convolens.plans.load import load_projection
from convolens.plans.report import session_report_by_day
from convolens.plans.target_audit import row_status
from convolens.schema import TARGET_COLUMNS, TRANSFER_INTENT
from convolens.sources.csv_io import new_run_id
from convolens.sources.ledger import LEDGER_SCHEMA, SUCCEEDED, loaded, utc_now
from convolens.sources.logs import session_id
from convolens.sources.target import new_folder, read_target, replace_table, switch_to


def day_text() -> Column:
    """The day in a reporting-table row's timestamp text."""
    return F.substring("timestamp", 1, 10)


def repaired(rows: DataFrame) -> DataFrame:
    """Reporting-table rows with the positional loader's damage undone.

    Fragments of broken lines have to be left out before.  Year and month come
    from the timestamp and the transfer flag from the transaction; shifted rows
    get their last two flags back.  Repaired rows stay as they are.
    """
    shifted = row_status() == "shifted"
    values = {
        "year": F.substring("timestamp", 1, 4).cast("int").cast("string"),
        "month": F.substring("timestamp", 6, 2).cast("int").cast("string"),
        "transferenciaasesor": F.when(F.col("nombretransaccion") == TRANSFER_INTENT, "Si").otherwise(""),
        "prestamoend": F.when(shifted, F.col("flujoterminado")).otherwise(F.col("prestamoend")),
        "flujoterminado": F.when(shifted, F.col("year")).otherwise(F.col("flujoterminado")),
    }
    return rows.select(*[values[c].alias(c) if c in values else F.col(f"`{c}`") for c in TARGET_COLUMNS])


def rebuilt_rows(logs: DataFrame, held: DataFrame, exported: DataFrame) -> DataFrame:
    """The reporting table as it should be: 25 columns and the `source` of each row.

    A day comes from the log if it has sessions there, else from the rows the
    table holds, else from stranded exports.  Equal rows appear once.
    """
    fresh = load_projection(session_report_by_day(logs))
    days = logs.where(session_id(logs).isNotNull()).select(F.to_date("timestamp").cast("string").alias("day")).distinct()
    good = row_status() != "broken"
    kept = held.where(good).join(days, day_text() == F.col("day"), "left_anti")
    known = days.union(held.where(good).select(day_text().alias("day")).distinct())
    found = exported.where(good).join(known, day_text() == F.col("day"), "left_anti")
    return (
        fresh.withColumn("source", F.lit("log"))
        .unionByName(repaired(kept).distinct().withColumn("source", F.lit("target")))
        .unionByName(repaired(found).distinct().withColumn("source", F.lit("export")))
    )


def rebuild_reporting_table(
    spark: SparkSession, logs: DataFrame, target: str, ledger: DataFrame, exports: DataFrame, quarantine_path: str
) -> DataFrame:
    """Replaces the whole reporting table by its rebuilt rows, and returns these with their source.

    Fragments of broken lines go to a new folder under `quarantine_path` first.
    A stopped run leaves the old table; a second run changes no row.
    """
    held = read_target(spark, target)
    exported = stranded_export_rows(ledger, exports).select(*TARGET_COLUMNS)
    broken = held.unionByName(exported).where(row_status() == "broken")
    broken.write.parquet(f"{quarantine_path.rstrip('/')}/rebuild={new_run_id()}")
    folder = replace_table(spark, rebuilt_rows(logs, held, exported), target)
    return spark.read.parquet(folder).select(*[F.col(f"`{c}`").cast("string").alias(c) for c in TARGET_COLUMNS], "source")


def stale_days(logs: DataFrame, ledger: DataFrame) -> list[dt.date]:
    """Loaded days with session turns received after their last load started."""
    loads = ledger.where(loaded()).groupBy("run_date").agg(F.max("started_at").alias("last_load"))
    turns = logs.where(session_id(logs).isNotNull())
    arrivals = turns.groupBy(F.to_date("timestamp").alias("run_date")).agg(F.max("receiveTimestamp").alias("last_received"))
    stale = loads.join(arrivals, "run_date").where("last_received > last_load")
    return sorted(row.run_date for row in stale.collect())


def refresh_late_days(
    spark: SparkSession, logs: DataFrame, target: str, ledger: str, days_at_once: int = 31
) -> DataFrame:
    """Reloads every stale day from all its turns, and returns the new rows with their run_date.

    Days are computed and switched `days_at_once` at a time, so a stopped run
    leaves each day old or new as a whole and the next one goes on with the rest.
    """
    folders = []
    for days in batched(stale_days(logs, spark.table(ledger)), days_at_once):
        started, run_id = utc_now(), new_run_id()
        # The range on the raw timestamp reaches the scan; the list leaves out the days in between.
        since, until = (F.lit(str(day)).cast("timestamp_ntz") for day in (days[0], days[-1] + dt.timedelta(days=1)))
        turns = logs.where((F.col("timestamp") >= since) & (F.col("timestamp") < until))
        report = session_report_by_day(turns.where(F.to_date("timestamp").isin(*days)))
        folder = new_folder(spark, target, "late")
        load_projection(report, keep=("run_date",)).hint("rebalance", "run_date").write.partitionBy("run_date").parquet(folder)
        switch_to(spark, target, {str(day): f"{folder}/run_date={day}" for day in days})
        rows = [
            (f"{run_id}_{day:%Y%m%d}", day, started, utc_now(), SUCCEEDED, None, None, None, "reloaded with late entries")
            for day in days
        ]
        spark.createDataFrame(rows, LEDGER_SCHEMA).write.mode("append").insertInto(ledger)
        folders.append(folder)
    columns = [F.col("run_date").cast("date").alias("run_date"), *[F.col(f"`{c}`") for c in TARGET_COLUMNS]]
    schema = ", ".join(["run_date date", *(f"`{c}` string" for c in TARGET_COLUMNS)])
    found = spark.createDataFrame([], schema)
    for folder in folders:
        found = found.unionByName(spark.read.schema(schema).parquet(folder).select(*columns))
    return found
