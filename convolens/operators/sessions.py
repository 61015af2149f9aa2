"""Per-session aggregates.

Every aggregate here is one Spark can combine map-side (min, max, count,
min_by, max_by, bool_or), so a busy session is reduced inside each input task
before anything is shuffled and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convolens.functions.aggregates import first_by_order, first_present
from convolens.functions.text import phone_fallback
from convolens.functions.time import duration_seconds, format_duration, time_of_day
from convolens.schema import CONTACT_COLUMNS, CURP_COLUMNS, EMAIL_COLUMNS, PHONE_COLUMNS

CHOSEN_FIELDS = (
    "transcript",
    "configuration_name",
    "intent_name",
    "transactional_or_non_transactional",
)


def representative_rank() -> Column:
    """Ordering of turns for the representative choice: the longest
    transcript, then the latest timestamp, then the lowest entry_id."""
    return F.struct(F.col("transcript_length"), F.col("timestamp"), -F.col("entry_id"))


def chosen_aggs(fields: Sequence[str] = CHOSEN_FIELDS) -> list[Column]:
    """Aggregates: each of the representative turn's `fields` as ``chosen_{field}``.

    One aggregate per field, so that Spark drops, and does not read, the
    fields (above all the transcript) that a caller leaves out.  All of them
    compare the same ranks in the same order and so pick the same turn.
    """
    return [F.max_by(f, representative_rank()).alias(f"chosen_{f}") for f in fields]


def bounds_aggs(ts: str = "timestamp") -> list[Column]:
    return [F.min(ts).alias("session_start"), F.max(ts).alias("session_end")]


def slot_mark() -> Column:
    """True when any turn asked for a slot; '' counts as a slot."""
    return F.bool_or(F.col("slot_type").isNotNull())


def contact_aggs() -> list[Column]:
    """For each candidate column, its value on the lowest entry_id holding one."""
    return [first_by_order(c, F.col("entry_id")).alias(f"_first_{c}") for c in CONTACT_COLUMNS]


def resolved_contacts(sessionid: str = "sessionid") -> list[Column]:
    """Pick one personal id, e-mail and phone from the per-column firsts."""
    curp = first_present([f"_first_{c}" for c in CURP_COLUMNS])
    correo = first_present([f"_first_{c}" for c in EMAIL_COLUMNS])
    phone = first_present([f"_first_{c}" for c in PHONE_COLUMNS])
    return [
        curp.alias("curp"),
        correo.alias("correo"),
        phone_fallback(phone, F.col(sessionid)).alias("telefono"),
    ]


def bounds_columns(start: str = "session_start", end: str = "session_end") -> list[Column]:
    seconds = duration_seconds(start, end)
    return [
        seconds.alias("duration_seconds"),
        format_duration(seconds).alias("duracion"),
        time_of_day(end).alias("horafinal"),
        F.year(start).alias("year"),
        F.month(start).alias("month"),
    ]


def session_bounds(turns: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Start, end, whole-second duration, HH:MM:SS texts, year and month per session."""
    agg = turns.groupBy(*keys).agg(*bounds_aggs())
    return agg.select(*keys, "session_start", "session_end", *bounds_columns())


def slot_marked_sessions(turns: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per session, whether any turn asked for a slot."""
    return turns.groupBy(*keys).agg(slot_mark().alias("has_slot"))


def representative_turn(turns: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The chosen turn of each session: its entry_id and transcript_length.

    `turns` must carry `transcript_length` (see operators.turns.with_transcript).
    """
    fields = ("entry_id", "transcript_length")
    chosen = turns.groupBy(*keys).agg(*chosen_aggs(fields))
    return chosen.select(*keys, *[F.col(f"chosen_{f}").alias(f) for f in fields])


def resolve_contacts(turns: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One personal id, e-mail and phone per session by fixed column priority.

    For a list of candidate columns the first column holding a value on any
    turn wins, taking its value from the lowest entry_id; '' counts as a
    value.  A missing phone of a whatsapp session falls back to the number
    in the session id.
    """
    agg = turns.groupBy(*keys).agg(*contact_aggs())
    return agg.select(*keys, *resolved_contacts())


def session_summary(turns: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Everything the report needs from one grouping of the turns.

    Bounds, slot mark, turn count, the representative turn (flattened as
    ``chosen_*``) and the contact candidates, all in a single aggregation.
    """
    agg = turns.groupBy(*keys).agg(
        *bounds_aggs(),
        F.count(F.lit(1)).alias("turns"),
        slot_mark().alias("has_slot"),
        *chosen_aggs(),
        *contact_aggs(),
    )
    return agg.select(
        *keys,
        "session_start",
        "session_end",
        "turns",
        "has_slot",
        *[F.col(f"chosen_{f}") for f in CHOSEN_FIELDS],
        *resolved_contacts(),
    )
