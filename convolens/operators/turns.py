"""Per-turn preparation: session keys, transcripts and blank handling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convolens.functions.text import blank_to_null, build_transcript, transcript_length
from convolens.sources.logs import day_of

DAY_KEYS = ("run_date", "sessionid")
SPAN_KEYS = ("sessionid",)


def drop_null_sessions(turns: DataFrame, key: str = "sessionid") -> DataFrame:
    """Turns that belong to a session: a null id is dropped, '' is kept."""
    return turns.where(F.col(key).isNotNull())


def with_run_date(turns: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Adds `run_date`, the calendar date of the turn's UTC timestamp."""
    return turns.withColumn("run_date", day_of(ts))


def with_transcript(turns: DataFrame) -> DataFrame:
    """Adds the turn's `transcript` text and its code-point `transcript_length`."""
    text = build_transcript("conversation_log", "inputTranscript", "final_response")
    return turns.withColumn("transcript", text).withColumn(
        "transcript_length", transcript_length("transcript")
    )


def with_blank_intents(turns: DataFrame) -> DataFrame:
    """Adds `intent_value` and `domain_value`: intent and domain with '' as null."""
    return turns.withColumn("intent_value", blank_to_null("intent_name")).withColumn(
        "domain_value", blank_to_null("knowledge_domain")
    )


def session_turns(turns: DataFrame, per_day: bool = True) -> DataFrame:
    """Turns with a session id, keyed by (run_date, sessionid) or by sessionid."""
    out = drop_null_sessions(turns)
    if per_day:
        out = with_run_date(out)
    return out


def keys_for(per_day: bool) -> list[str]:
    return list(DAY_KEYS if per_day else SPAN_KEYS)
