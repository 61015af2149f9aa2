"""Distinct sessions over spans of days, from one small stored summary per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convolens.sources.logs import session_id

SUMMARIES = "run_date date, turns long, sessions binary"
# Two to this power registers a day: 16 KB, and a standard error of 0.8% for any span.
SKETCH_BITS = 14


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The latest summary of each day; none if there are no summaries yet."""
    try:
        stored = spark.read.schema(SUMMARIES).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], SUMMARIES)
    # A day's log only grows, so the latest summary is that of most turns.
    return stored.groupBy("run_date").agg(F.max("turns").alias("turns"), F.max_by("sessions", "turns").alias("sessions"))


def renew_summaries(logs: DataFrame, path: str) -> int:
    """Stores new summaries of the days whose turns have grown in number; returns how many days that were.

    Summaries are only ever added, so a stopped run leaves every day with an old
    or a new one, and the next run adds those that are missing.
    """
    turns = logs.select(F.to_date("timestamp").alias("run_date"), "timestamp", session_id(logs).alias("sessionid"))
    turns = turns.where(F.col("sessionid").isNotNull())
    counts = turns.groupBy("run_date").agg(F.count(F.lit(1)).alias("found"))
    stored = read_summaries(logs.sparkSession, path).select("run_date", "turns")
    grown = counts.join(stored, "run_date", "left").where("turns IS NULL OR found > turns").select("run_date")
    # One row per calendar day.
    days = sorted(row.run_date for row in grown.collect())
    if days:
        since, until = F.lit(str(days[0])).cast("timestamp_ntz"), F.date_add(F.lit(days[-1]), 1).cast("timestamp_ntz")
        turns = turns.where((F.col("timestamp") >= since) & (F.col("timestamp") < until) & F.col("run_date").isin(days))
        summaries = turns.groupBy("run_date").agg(
            F.count(F.lit(1)).alias("turns"), F.hll_sketch_agg("sessionid", SKETCH_BITS).alias("sessions")
        )
        summaries.write.mode("append").parquet(path)
    return len(days)


def active_sessions(summaries: DataFrame, spans: Sequence[int] = (7, 30)) -> DataFrame:
    """Per day and span: about how many distinct sessions had a turn on that day or the span's days before it."""
    span = F.explode(F.array(*[F.lit(days) for days in spans])).alias("span_days")
    bounds = summaries.agg(F.min("run_date").alias("first"), F.max("run_date").alias("last"))
    calendar = bounds.select(F.explode(F.sequence("first", "last")).alias("run_date")).select("run_date", span)
    reached = summaries.select("run_date", "sessions", span)
    reached = reached.select(
        F.explode(F.sequence("run_date", F.date_add("run_date", F.col("span_days") - 1))).alias("run_date"), "span_days", "sessions"
    )
    estimates = reached.groupBy("run_date", "span_days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sessions")).alias("sessions_estimate")
    )
    found = calendar.join(estimates, ["run_date", "span_days"], "left")
    return found.select("run_date", "span_days", F.coalesce("sessions_estimate", F.lit(0)).alias("sessions_estimate"))
