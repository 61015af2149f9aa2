"""Batch ingest of raw JSON export lines, their quarantine, and key-drift profiling."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convolens.schema import TURN_PATHS, UNUSED_PATHS
from convolens.sources.csv_io import new_run_id
from convolens.sources.json_lines import (
    accepted_entries,
    flat_entries,
    ingest_lines,
    judged_lines,
    key_paths,
    quarantine_lines,
    rejected_lines,
)
from convolens.sources.logs import fit_schema, nested_leaf


def spread(lines: DataFrame) -> DataFrame:
    """Lines of a few files dealt to all cores, as parsing takes far longer than moving them."""
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return lines.repartition(cores) if 0 < len(lines.inputFiles()) < cores else lines


def ingest_log_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines as flat typed log entries."""
    return ingest_lines(lines)


def quarantine_log_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines with line_id, file_name, line_no and reason."""
    return quarantine_lines(lines)


def write_ingest(lines: DataFrame, log_path: str, quarantine_path: str) -> DataFrame:
    """Writes accepted lines as a nested log table and rejected ones to a quarantine.

    Lines are parsed once for both.  Returns the table's rows as flat log entries.
    """
    judged = judged_lines(spread(lines)).persist(StorageLevel.DISK_ONLY)
    accepted_entries(judged).write.mode("errorifexists").parquet(log_path)
    rejected_lines(judged).write.mode("errorifexists").parquet(quarantine_path)
    judged.unpersist()
    return flat_entries(lines.sparkSession.read.parquet(log_path))


def payload_key_profile(lines: DataFrame) -> DataFrame:
    """Key paths used by accepted lines, with how many lines use each and its case variants."""
    paths = key_paths(lines).distinct()
    per = paths.groupBy("path").agg(F.count(F.lit(1)).alias("lines"))
    per = per.withColumn("canonical", F.lower("path"))
    variants = per.groupBy("canonical").agg(F.count(F.lit(1)).cast("int").alias("variants"))
    return per.join(variants, "canonical").select("path", "lines", "canonical", "variants")


def fill_log_gaps(spark: SparkSession, lines: DataFrame, log_path: str, quarantine_path: str) -> DataFrame:
    """Appends the entries that only raw export lines hold to the log table in `log_path`.

    An entry is known by its insert id; of several lines with a new one the first
    counts.  New entries keep the order of their lines and get entry ids above all
    that the table has, so no sort is needed.  Accepted lines without an insert id go
    to a new folder under `quarantine_path`.  The table grows in one commit, and a
    second run adds nothing.  Returns the added entries, one flat row each.
    """
    logs = spark.read.parquet(log_path)
    judged = judged_lines(spread(lines)).persist(StorageLevel.DISK_ONLY)
    named = F.coalesce(F.col("insert_id") != "", F.lit(False))
    unnamed = judged.where(F.col("reason").isNull() & ~named).select(F.col("entry_id").alias("line_id"), "file_name", "line_no")
    unnamed.withColumn("reason", F.lit("no_insert_id")).write.parquet(f"{quarantine_path.rstrip('/')}/fill={new_run_id()}")
    top = logs.agg(F.max("entry_id")).first()[0] or 0
    first_line = judged.agg(F.min("entry_id")).first()[0] or 0
    missing = accepted_entries(judged).where(named).join(logs.select("insert_id"), "insert_id", "left_anti")
    new = missing.groupBy("insert_id").agg(F.min_by(F.struct(*missing.columns), "entry_id").alias("e")).select("e.*")
    new = new.withColumn("entry_id", F.col("entry_id") - first_line + top + 1)
    fit_schema(new, logs.schema).write.mode("append").parquet(log_path)
    judged.unpersist()
    added = spark.read.schema(logs.schema).parquet(log_path).where(F.col("entry_id") > top)
    leaves = {name: path for name, path in TURN_PATHS} | {path.split(".")[-1]: path for path in UNUSED_PATHS}
    leaves["resource_type"] = leaves.pop("type")
    return added.select(
        (F.col("entry_id") - top - 1 + first_line).alias("line_id"),
        "insert_id",
        "timestamp",
        F.col("receiveTimestamp").alias("receive_timestamp"),
        "severity",
        F.col("jsonPayload").isNotNull().alias("has_payload"),
        *[nested_leaf(logs.schema, path).alias(name) for name, path in leaves.items()],
    )
