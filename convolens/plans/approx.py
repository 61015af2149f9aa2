"""Cheap estimates for dashboards over very large logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convolens.plans.report import session_report_by_day
from convolens.sources.logs import conform_turns, session_id

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000
# Intents that a frequent-item sketch keeps counters for.
TRACKED_INTENTS = 10000


def approx_daily_sessions(logs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct session ids per day (HyperLogLog++ sketches merged map-side)."""
    t = logs.select(F.to_date("timestamp").alias("run_date"), session_id(logs).alias("sessionid"))
    t = t.where(F.col("sessionid").isNotNull())
    return t.groupBy("run_date").agg(F.approx_count_distinct("sessionid", rsd).alias("sessions_estimate"))


def approx_duration_quantiles(logs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50/p90/p99 session durations per channel from mergeable quantile sketches."""
    s = session_report_by_day(logs, extra=("duration_seconds",))
    agg = s.groupBy("canal").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "canal",
        "sessions",
        F.col("q")[0].cast("long").alias("p50_seconds"),
        F.col("q")[1].cast("long").alias("p90_seconds"),
        F.col("q")[2].cast("long").alias("p99_seconds"),
    )


def approx_top_intents(logs: DataFrame, k: int = 20, tracked: int = TRACKED_INTENTS) -> DataFrame:
    """The k most frequent raw intents over all turns, from mergeable frequent-item sketches.

    A sketch holds at most `tracked` intents, however many there are.  An
    estimate is never below the true count, and above it by at most about
    3.5 / `tracked` of all counted turns.
    """
    t = conform_turns(logs.where(F.col("jsonPayload").isNotNull()))
    t = t.where(F.col("intent_name").isNotNull() & (F.col("intent_name") != ""))
    top = t.agg(F.expr(f"approx_top_k(intent_name, {k}, {tracked})").alias("top"))
    return top.select(F.inline("top")).toDF("intent_name", "turns_estimate")
