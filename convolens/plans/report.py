"""The session report: one row per conversation session.

Plan shape: the wide turn columns (texts, contacts) are reduced per session by
one map-side-combinable aggregation; only the narrow intent columns go
through the chunked scan that fills gaps in intent and domain.  The two meet
on the session keys with one row per session each.  A caller that selects
neither intent nor domain gets a plan without the scan and the join, and one
that leaves out the transcript does not read its texts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convolens.operators.report import report_columns
from convolens.operators.scan import DEFAULT_CHUNK_SECONDS, fill_at_top_turn, session_scan
from convolens.operators.sessions import representative_rank, session_summary
from convolens.operators.turns import keys_for, session_turns, with_blank_intents, with_transcript
from convolens.sources.logs import conform_turns, extract_day

def report_order() -> list:
    """Published order: newest session start first, then session id."""
    return [F.col("timestamp").desc(), F.col("sessionid").asc()]


def filled_intents(
    turns: DataFrame,
    keys: list[str],
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Per turn: intent and knowledge domain filled forward, then backward.

    `turns` are session turns (non-null keys) from operators.turns.  Output:
    keys, entry_id, timestamp, intent_forward, domain_forward, intent_filled,
    domain_filled.
    """
    narrow = with_blank_intents(turns).select(
        *keys, "timestamp", "entry_id", F.col("intent_value"), F.col("domain_value")
    )
    scanned = session_scan(narrow, keys, fill=["intent_value", "domain_value"], chunk_seconds=chunk_seconds)
    return scanned.select(
        *keys,
        "entry_id",
        "timestamp",
        F.col("intent_value_forward").alias("intent_forward"),
        F.col("domain_value_forward").alias("domain_forward"),
        F.col("intent_value_filled").alias("intent_filled"),
        F.col("domain_value_filled").alias("domain_filled"),
    )


def session_rows(
    turns: DataFrame,
    per_day: bool = True,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Report rows for flat turns (operators output of conform_turns).

    per_day=True groups by (run_date, sessionid) and keeps run_date in front;
    per_day=False groups by sessionid over all the turns given.  `extra`
    may add "turns" and "duration_seconds" after the report columns;
    `chunk_seconds` sets how finely sessions are split (see operators.scan).
    """
    keys = keys_for(per_day)
    st = with_transcript(session_turns(turns, per_day))
    fills = fill_at_top_turn(
        with_blank_intents(st), keys, ["intent_value", "domain_value"], representative_rank(), chunk_seconds=chunk_seconds
    )
    joined = session_summary(st, keys).join(fills, on=keys, how="left")
    return report_columns(joined, keys, extra=extra)


def session_report(logs: DataFrame, run_date: dt.date | str) -> DataFrame:
    """One day's session report from nested log entries, newest session first.

    Reads only run_date's entries (the day filter reaches the scan), keeps
    turns with a session id ('' included), and emits all 28 columns even
    when the day is empty.
    """
    turns = conform_turns(extract_day(logs, run_date))
    return session_rows(turns, per_day=True).drop("run_date").orderBy(*report_order())


def session_report_by_day(logs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The daily report of every day in the log at once (a backfill).

    A session crossing midnight yields one row per day, each from that day's
    turns only.  `extra` may add "turns" and "duration_seconds".
    """
    return session_rows(conform_turns(logs), per_day=True, extra=extra)


def session_report_span(logs: DataFrame) -> DataFrame:
    """One row per session over the whole log, whatever the days it spans."""
    return session_rows(conform_turns(logs), per_day=False)


def session_report_as_of(logs: DataFrame, run_date: dt.date | str, cutoff: dt.datetime | str) -> DataFrame:
    """run_date's report as a run at `cutoff` saw it: entries received later are ignored."""
    cut = cutoff if isinstance(cutoff, str) else cutoff.isoformat(sep=" ")
    arrived = logs.where(F.col("receiveTimestamp") < F.lit(cut).cast("timestamp_ntz"))
    return session_report(arrived, run_date)
