"""Linking sessions of the same customer across days and channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convolens.operators.graph import connected_components
from convolens.operators.turns import drop_null_sessions
from convolens.plans.report import session_report_by_day
from convolens.schema import CONTACT_COLUMNS
from convolens.sources.logs import conform_turns


def contact_links(logs: DataFrame) -> DataFrame:
    """(sessionid, value) for every contact value any turn of the session carried."""
    t = drop_null_sessions(conform_turns(logs))
    values = F.array(*[F.col(c) for c in CONTACT_COLUMNS])
    links = t.select("sessionid", F.explode(values).alias("value"))
    return links.where(F.col("value").isNotNull() & (F.col("value") != "")).distinct()


def customer_journeys(logs: DataFrame) -> DataFrame:
    """Each session id with its journey (smallest session id of its component) and journey size."""
    sessions = drop_null_sessions(conform_turns(logs)).select(F.col("sessionid").alias("node")).distinct()
    links = contact_links(logs).select(F.col("sessionid").alias("node"), "value")
    labels = connected_components(sessions, links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("journey_sessions"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("sessionid"), F.col("label").alias("journey_id"), "journey_sessions"
    )


def repeat_contact_rate(logs: DataFrame, days: int = 7) -> DataFrame:
    """Per day: session rows with a phone, and those whose phone had a session in the previous `days` days."""
    # Sessions without a phone stay under a null one, so that each day has its row.
    s = session_report_by_day(logs).withColumn("telefono", F.nullif("telefono", F.lit("")))
    per = s.groupBy("run_date", "telefono").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("telefono").orderBy("run_date")
    prev = F.lag("run_date").over(w)
    flagged = per.withColumn("repeat", F.col("telefono").isNotNull() & F.coalesce(F.datediff("run_date", prev) <= days, F.lit(False)))
    return flagged.groupBy("run_date").agg(
        F.sum(F.when(F.col("telefono").isNotNull(), F.col("n")).otherwise(0)).cast("long").alias("with_phone"),
        F.sum(F.when(F.col("repeat"), F.col("n")).otherwise(0)).cast("long").alias("repeats"),
    )
