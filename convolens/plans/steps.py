"""The report's individual steps, each exposed as its own job.

These let a user inspect one stage of the session report (flattening, the
day filter, fills, the chosen turn, contacts, bounds, channel, ordering) on
the same data and with the same code the report itself runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convolens.functions.text import classify_channel
from convolens.functions.time import duration_seconds
from convolens.session import ensure_checkpoint_dir
from convolens.operators.sessions import (
    representative_turn as representative_turn_op,
    resolve_contacts as resolve_contacts_op,
    session_bounds as session_bounds_op,
    slot_marked_sessions as slot_marked_op,
)
from convolens.operators.turns import DAY_KEYS, session_turns, with_transcript
from convolens.plans.report import filled_intents, session_report
from convolens.sources.logs import conform_turns, extract_day, session_id
from convolens.schema import TURN_COLUMNS

KEYS = list(DAY_KEYS)


def flatten_turns(logs: DataFrame) -> DataFrame:
    """One flat turn per log entry (repeated deliveries included), 26 columns."""
    return conform_turns(logs).select(*TURN_COLUMNS)


def filter_run_day(logs: DataFrame, run_date: dt.date | str) -> DataFrame:
    """The day's entries by event time (late arrivals count for their own day)."""
    day = extract_day(logs, run_date)
    return day.select(F.col("entry_id"), F.col("timestamp"), session_id(day).alias("sessionid"))


def drop_null_sessions(logs: DataFrame) -> DataFrame:
    """Entries that carry a session id; '' and blank ids are kept as they are."""
    out = logs.select(F.col("entry_id"), session_id(logs).alias("sessionid"))
    return out.where(F.col("sessionid").isNotNull())


def _day_turns(logs: DataFrame) -> DataFrame:
    return session_turns(conform_turns(logs), per_day=True)


def session_bounds(logs: DataFrame) -> DataFrame:
    """Start, end, duration and calendar fields of every session on every day."""
    b = session_bounds_op(_day_turns(logs), KEYS)
    return b.select(
        "run_date", "sessionid", "session_start", "session_end", "duration_seconds",
        "duracion", "horafinal", "year", "month",
    )


def slot_marked_sessions(logs: DataFrame) -> DataFrame:
    """Per session and day: whether any turn asked for a slot."""
    return slot_marked_op(_day_turns(logs), KEYS)


def fill_intent_forward(logs: DataFrame) -> DataFrame:
    """Per turn: last known intent and domain at or before it within its session and day."""
    f = filled_intents(_day_turns(logs), KEYS)
    return f.select("entry_id", "run_date", "sessionid", "intent_forward", "domain_forward")


def fill_intent_backward(logs: DataFrame) -> DataFrame:
    """Per turn: forward fill, then leading gaps from the session's first known value."""
    f = filled_intents(_day_turns(logs), KEYS)
    return f.select("entry_id", "run_date", "sessionid", "intent_filled", "domain_filled")


def session_transcripts(logs: DataFrame) -> DataFrame:
    """Each entry's transcript text and its length in code points."""
    t = with_transcript(conform_turns(logs))
    return t.select("entry_id", "transcript", "transcript_length")


def representative_turn(logs: DataFrame) -> DataFrame:
    """The turn chosen to represent each session and day."""
    t = with_transcript(_day_turns(logs))
    return representative_turn_op(t, KEYS).select("run_date", "sessionid", "entry_id", "transcript_length")


def resolve_contacts(logs: DataFrame) -> DataFrame:
    """One personal id, e-mail and phone per session and day."""
    return resolve_contacts_op(_day_turns(logs), KEYS).select(
        "run_date", "sessionid", "curp", "correo", "telefono"
    )


def classify_channel_of_sessions(logs: DataFrame) -> DataFrame:
    """Each distinct session id with its channel."""
    ids = logs.select(session_id(logs).alias("sessionid")).where(F.col("sessionid").isNotNull()).distinct()
    return ids.select("sessionid", classify_channel("sessionid").alias("canal"))


def number_rows(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """Adds consecutive 1-based positions in `order`, without a single-task sort.

    Rows are range partitioned and sorted within partitions; each row takes
    its index inside its partition, and a small table of per-partition row
    counts (one row per partition) gives each partition's offset.  The sorted
    rows are checkpointed first so that partition ids and indexes are fixed
    even if a task is retried.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local_index = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.select(
        *[F.col(f"`{c}`") for c in df.columns],
        (F.col("_offset") + local_index + 1).alias(name),
    )


def order_report(logs: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Positions of a day's report rows in published order (newest start first)."""
    rep = session_report(logs, run_date).select("sessionid", "timestamp")
    numbered = number_rows(rep, [F.col("timestamp").desc(), F.col("sessionid").asc()])
    return numbered.select(F.col("position").cast("int"), "sessionid", "timestamp")


def count_rows_by_day(logs: DataFrame) -> DataFrame:
    """Per calendar day: entries, distinct insert ids and distinct session ids."""
    day = logs.select(
        F.to_date("timestamp").alias("run_date"), F.col("insert_id"), session_id(logs).alias("sessionid")
    )
    return day.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("insert_id").alias("distinct_insert_ids"),
        F.countDistinct("sessionid").alias("sessions"),
    )


def dedupe_log_entries(logs: DataFrame) -> DataFrame:
    """One row per insert_id: the first loaded copy, all columns, plus `copies`."""
    first = logs.groupBy("insert_id").agg(
        F.min_by(F.struct(*[F.col(f"`{c}`") for c in logs.columns]), F.col("entry_id")).alias("row"),
        F.count(F.lit(1)).alias("copies"),
    )
    return first.select("row.*", "copies")


def late_entries(logs: DataFrame) -> DataFrame:
    """Entries received at or after the midnight that ended their day."""
    day = F.to_date("timestamp")
    next_midnight = F.date_add(day, 1).cast("timestamp_ntz")
    late = logs.where(F.col("receiveTimestamp") >= next_midnight)
    return late.select(
        "entry_id",
        day.alias("run_date"),
        duration_seconds("timestamp", "receiveTimestamp").alias("delay_seconds"),
    )

