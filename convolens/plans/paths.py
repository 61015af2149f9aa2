"""Which sequences of intents lead to a human agent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convolens.functions.text import blank_to_null
from convolens.operators.spread import join_session_facts
from convolens.plans.steps import dedupe_log_entries
from convolens.schema import TRANSFER_INTENT
from convolens.sources.logs import conform_turns


def intent_steps(logs: DataFrame) -> DataFrame:
    """(sessionid, timestamp, at, intent) of each turn with an intent; repeated deliveries count once."""
    turns = conform_turns(logs, keep=("insert_id",)).select("insert_id", "entry_id", "timestamp", "sessionid", "intent_name")
    steps = dedupe_log_entries(turns).where(F.col("sessionid").isNotNull() & blank_to_null("intent_name").isNotNull())
    return steps.select("sessionid", "timestamp", F.struct("timestamp", "entry_id").alias("at"), F.col("intent_name").alias("intent"))


def paths_to_agent(logs: DataFrame) -> DataFrame:
    """Per path of one to three intents: sessions that took it before any hand-over, and how many were handed over.

    Other steps may lie between those of a path.  A session has the path a, b, c
    if the earliest b after its first a comes before its last c.  So each session
    shrinks to one row per pair of intents, however many turns it has, and no
    task needs all its steps.
    """
    steps = intent_steps(logs)
    firsts = steps.groupBy("sessionid", "intent").agg(F.min("at").alias("at"))
    sessions = firsts.groupBy("sessionid").agg(
        F.collect_list(F.struct("intent", "at")).alias("firsts"),
        F.min(F.when(F.col("intent") == TRANSFER_INTENT, F.col("at"))).alias("agent_at"),
    )
    steps = join_session_facts(steps, sessions).where(F.col("agent_at").isNull() | (F.col("at") < F.col("agent_at")))
    # Each step meets nothing (a path of its own) and every intent that the session had before it.
    earlier = F.transform(F.filter("firsts", lambda first: first["at"] < F.col("at")), lambda first: first["intent"])
    met = steps.select(
        "sessionid",
        F.col("agent_at").isNotNull().alias("handed_over"),
        F.explode(F.concat(F.array(F.lit(None).cast("string")), earlier)).alias("before"),
        "intent",
        "at",
    )
    met = met.groupBy("sessionid", "handed_over", "before", "intent").agg(F.min("at").alias("earliest"), F.max("at").alias("latest"))
    alone = F.col("before").isNull()
    sessions = met.groupBy("sessionid", "handed_over").agg(
        F.collect_list(F.when(alone, F.struct("intent", "latest"))).alias("lasts"),
        F.collect_list(F.struct("before", "intent", "earliest")).alias("starts"),
    )
    starts = sessions.select("handed_over", "lasts", F.inline("starts"))
    later = F.filter("lasts", lambda last: F.col("before").isNotNull() & (last["latest"] > F.col("earliest")))
    ends = F.concat(F.array(F.lit(None).cast("string")), F.transform(later, lambda last: last["intent"]))
    paths = starts.select("handed_over", "before", "intent", F.explode(ends).alias("intent_3"))
    paths = paths.select(
        "handed_over",
        F.coalesce("before", "intent").alias("intent_1"),
        F.when(F.col("before").isNotNull(), F.col("intent")).alias("intent_2"),
        "intent_3",
    )
    counts = paths.groupBy("intent_1", "intent_2", "intent_3").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("handed_over").alias("transferred")
    )
    return counts.withColumn("transfer_rate", F.col("transferred") / F.col("sessions"))
