"""Visits: session ids that many customers share, split where a pause says that someone new has come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convolens.functions.text import blank_to_null
from convolens.functions.time import epoch_micros
from convolens.operators.scan import chunk_of
from convolens.operators.turns import drop_null_sessions
from convolens.schema import TRANSFER_INTENT
from convolens.sources.logs import conform_turns

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE


def session_visits(logs: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """One row per visit: its place in the session, bounds, turns, first intent and whether an agent took over.

    A turn starts a new visit if it comes more than `pause_minutes` after the
    session's turn before it.  Turns of one time slot as long as the pause never
    belong to two visits, so turns are first reduced to slots, inside each input
    task, and only slots are put in order.
    """
    turns = drop_null_sessions(conform_turns(logs))
    intent = F.when(blank_to_null("intent_name").isNotNull(), F.struct("timestamp", "entry_id", "intent_name"))
    slots = turns.groupBy("sessionid", chunk_of("timestamp", pause_minutes * 60).alias("slot")).agg(
        F.min("timestamp").alias("visit_start"),
        F.max("timestamp").alias("visit_end"),
        F.count(F.lit(1)).alias("turns"),
        F.min(intent).alias("intent"),
        F.coalesce(F.bool_or(F.col("intent_name") == TRANSFER_INTENT), F.lit(False)).alias("transferred"),
    )
    order = Window.partitionBy("sessionid").orderBy("slot")
    silence = epoch_micros("visit_start") - epoch_micros(F.lag("visit_end").over(order))
    slots = slots.withColumn("starts", F.coalesce(silence > pause_minutes * MINUTE, F.lit(True)))
    visits = slots.withColumn("visit_no", F.count_if("starts").over(order)).groupBy("sessionid", "visit_no").agg(
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("turns").alias("turns"),
        F.min("intent").alias("intent"),
        F.bool_or("transferred").alias("transferred"),
    )
    return visits.select(
        "sessionid", "visit_no", "visit_start", "visit_end", "turns", F.col("intent.intent_name").alias("first_intent"), "transferred"
    )


def _slot(micros: str, width: int) -> Column:
    return F.col(micros) - F.pmod(micros, F.lit(width))


def _widen(changes: DataFrame, width: int) -> DataFrame:
    """Joins rows (at, change, peak) into slots of `width` microseconds.

    `peak` holds the highest count since the row's own beginning and, negated,
    the earliest instant that reaches it.
    """
    before = Window.partitionBy("slot").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    slots = changes.withColumn("slot", _slot("at", width))
    open_before = F.coalesce(F.sum("change").over(before), F.lit(0))
    slots = slots.withColumn("peak", F.struct((open_before + F.col("peak.n")).alias("n"), F.col("peak.earliest").alias("earliest")))
    slots = slots.groupBy("slot").agg(F.sum("change").alias("change"), F.max("peak").alias("peak"), F.bool_or("listed").alias("listed"))
    return slots.withColumnRenamed("slot", "at")


def peak_concurrent_visits(logs: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Per hour, from the first visit to the last: the most visits open at one instant, and the first such instant.

    Openings and closings are summed within minutes, minutes within hours, and
    last the hours, of which a year has fewer than nine thousand; no task orders
    all visits.  Needs a session in UTC.
    """
    visits = session_visits(logs, pause_minutes)
    visits = visits.select(epoch_micros("visit_start").alias("opens"), epoch_micros("visit_end").alias("ends"))
    # A visit is still open at its last instant, so it closes one microsecond later.
    moves = F.array(
        F.struct(F.col("opens").alias("at"), F.lit(1).alias("change")),
        F.struct((F.col("ends") + 1).alias("at"), F.lit(-1).alias("change")),
    )
    moves = visits.select(F.inline(moves)).withColumn("listed", F.lit(False))
    hours = visits.agg(F.min(_slot("opens", HOUR)).alias("first"), F.max(_slot("ends", HOUR)).alias("last"))
    hours = hours.select(F.explode(F.sequence("first", "last", F.lit(HOUR))).alias("at"), F.lit(0).alias("change"), F.lit(True).alias("listed"))
    instants = moves.union(hours).groupBy("at").agg(F.sum("change").alias("change"), F.bool_or("listed").alias("listed"))
    instants = instants.withColumn("peak", F.struct(F.col("change").alias("n"), (-F.col("at")).alias("earliest")))
    by_hour = _widen(_widen(instants, MINUTE), HOUR)
    earlier = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    open_before = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    return by_hour.withColumn("open_before", open_before).where("listed").select(
        F.timestamp_micros("at").cast("timestamp_ntz").alias("hour"),
        (F.col("open_before") + F.col("peak.n")).alias("peak_visits"),
        F.timestamp_micros(-F.col("peak.earliest")).cast("timestamp_ntz").alias("peak_at"),
    )
