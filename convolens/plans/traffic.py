"""Traffic and behaviour dashboards over sessions and turns.

Session-level figures start from the daily report of every day
(session_report_by_day: one row per day and session id, busy sessions
included).  Turn-level figures read the flat turns directly.  All groupings
are aggregations Spark combines map-side; top-k lists use a partial group
limit; exact percentiles go through a per-value histogram, whose size is
bounded by the number of distinct durations, not by the number of sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convolens.functions.aggregates import first_by_order, last_by_order
from convolens.functions.text import classify_channel
from convolens.functions.time import duration_seconds, format_duration
from convolens.operators.scan import session_scan
from convolens.operators.topk import top_k
from convolens.operators.turns import DAY_KEYS, drop_null_sessions, session_turns, with_blank_intents
from convolens.plans.report import session_report_by_day
from convolens.schema import FALLBACK_INTENT, TRANSFER_INTENT
from convolens.sources.logs import conform_turns

KEYS = list(DAY_KEYS)


def _sessions(logs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return session_report_by_day(logs, extra=extra)


def _day_turns(logs: DataFrame, extra: dict[str, str] | None = None) -> DataFrame:
    return session_turns(conform_turns(logs, extra=extra), per_day=True)


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def daily_channel_summary(logs: DataFrame) -> DataFrame:
    """Per day and channel: sessions, turns, mean duration, transfers, fallbacks."""
    s = _sessions(logs, extra=("turns", "duration_seconds"))
    return s.groupBy("run_date", "canal").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("turns").cast("long").alias("turns"),
        F.avg("duration_seconds").alias("avg_duration_seconds"),
        _count_if(F.col("transferenciaasesor") == "Si").alias("transfers"),
        _count_if(F.col("fallbackmessage") == "Yes").alias("fallbacks"),
    )


def daily_intent_counts(logs: DataFrame) -> DataFrame:
    """Sessions per day and initial reason (null reason is its own group)."""
    return _sessions(logs).groupBy("run_date", "motivoinicial").agg(F.count(F.lit(1)).alias("sessions"))


def top_intents_by_line(logs: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent session reasons of each business line over the whole log."""
    counts = (
        _sessions(logs)
        .where(F.col("motivoinicial").isNotNull())
        .groupBy("lineanegocio", "motivoinicial")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    ranked = top_k(counts, ["lineanegocio"], [F.col("sessions").desc(), F.col("motivoinicial").asc()], k)
    return ranked.select("lineanegocio", F.col("rank").cast("int"), "motivoinicial", "sessions")


def fallback_rate_by_day(logs: DataFrame) -> DataFrame:
    """Share of each day's sessions whose reason is the fallback intent."""
    agg = _sessions(logs).groupBy("run_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        _count_if(F.col("motivoinicial") == FALLBACK_INTENT).alias("fallbacks"),
    )
    return agg.withColumn("fallback_rate", F.col("fallbacks") / F.col("sessions"))


def transfer_rate_by_line(logs: DataFrame) -> DataFrame:
    """Share of sessions handed to an agent, per business line."""
    agg = _sessions(logs).groupBy("lineanegocio").agg(
        F.count(F.lit(1)).alias("sessions"),
        _count_if(F.col("transferenciaasesor") == "Si").alias("transfers"),
    )
    return agg.withColumn("transfer_rate", F.col("transfers") / F.col("sessions"))


def duration_histogram(logs: DataFrame) -> DataFrame:
    """Session rows per (channel, whole-second duration)."""
    s = _sessions(logs, extra=("duration_seconds",))
    return s.groupBy("canal", "duration_seconds").agg(F.count(F.lit(1)).alias("n"))


def duration_percentiles(logs: DataFrame, percents: tuple[int, ...] = (50, 90, 99)) -> DataFrame:
    """Exact nearest-rank duration percentiles per channel.

    The p-th percentile is the smallest duration d with at least p% of the
    channel's sessions at or below d.  Computed from the histogram of
    durations with a running count, never by sorting all sessions.
    """
    hist = duration_histogram(logs)
    w = Window.partitionBy("canal").orderBy("duration_seconds")
    cum = hist.select(
        "canal",
        "duration_seconds",
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum"),
        F.sum("n").over(Window.partitionBy("canal")).alias("total"),
    )
    aggs = [F.max("total").cast("long").alias("sessions")]
    for p in percents:
        reached = F.col("cum") * F.lit(100) >= F.col("total") * F.lit(p)
        aggs.append(F.min(F.when(reached, F.col("duration_seconds"))).alias(f"p{p}_seconds"))
    aggs.append(F.max("duration_seconds").alias("max_seconds"))
    return cum.groupBy("canal").agg(*aggs)


def hourly_turn_volume(logs: DataFrame) -> DataFrame:
    """Turns and distinct sessions per hour of each day."""
    t = _day_turns(logs)
    return t.groupBy("run_date", F.hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("turns"), F.countDistinct("sessionid").alias("sessions")
    )


def contact_coverage_by_day(logs: DataFrame) -> DataFrame:
    """Per day, sessions that yielded a personal id, an e-mail, a phone, or any."""

    def has(c: str) -> F.Column:
        return F.col(c).isNotNull() & (F.col(c) != "")

    return _sessions(logs).groupBy("run_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        _count_if(has("curp")).alias("with_curp"),
        _count_if(has("correo")).alias("with_correo"),
        _count_if(has("telefono")).alias("with_telefono"),
        _count_if(has("curp") | has("correo") | has("telefono")).alias("with_any"),
    )


def midnight_crossing_sessions(logs: DataFrame) -> DataFrame:
    """Session ids whose turns fall on two or more calendar days."""
    t = session_turns(conform_turns(logs), per_day=False).withColumn("d", F.to_date("timestamp"))
    agg = t.groupBy("sessionid").agg(
        F.min("d").alias("first_day"),
        F.max("d").alias("last_day"),
        F.countDistinct("d").cast("int").alias("days"),
        F.count(F.lit(1)).alias("turns"),
    )
    return agg.where(F.col("days") >= 2)


def intent_transitions(logs: DataFrame) -> DataFrame:
    """Counts of moves from one filled intent to a different one between consecutive turns."""
    t = with_blank_intents(_day_turns(logs)).select(*KEYS, "timestamp", "entry_id", "intent_value")
    scanned = session_scan(t, KEYS, fill=["intent_value"], previous=True)
    moves = scanned.where(
        F.col("intent_value_prev_filled").isNotNull()
        & F.col("intent_value_filled").isNotNull()
        & (F.col("intent_value_prev_filled") != F.col("intent_value_filled"))
    )
    return moves.groupBy(
        F.col("intent_value_prev_filled").alias("from_intent"), F.col("intent_value_filled").alias("to_intent")
    ).agg(F.count(F.lit(1)).alias("transitions"))


def hot_sessions(logs: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest session ids of each day and their share of the day's turns."""
    per = _day_turns(logs).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("turns"))
    days = per.groupBy("run_date").agg(F.sum("turns").alias("day_turns"))
    top = top_k(per, ["run_date"], [F.col("turns").desc(), F.col("sessionid").asc()], k)
    return top.join(days, "run_date").select(
        "run_date", F.col("rank").cast("int"), "sessionid", "turns",
        (F.col("turns") / F.col("day_turns")).alias("share"),
    )


def session_turn_stats(logs: DataFrame) -> DataFrame:
    """Per session and day: turns, distinct filled intents, customer and bot characters.

    Filling copies intents within a session and adds no new one, so the
    distinct intents are counted on the turns as they are.
    """
    return with_blank_intents(_day_turns(logs)).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("turns"),
        F.countDistinct("intent_value").alias("distinct_intents"),
        F.sum(F.coalesce(F.length("inputTranscript"), F.lit(0))).cast("long").alias("user_chars"),
        F.sum(F.coalesce(F.length("final_response"), F.lit(0))).cast("long").alias("bot_chars"),
    )


def unanswered_turns(logs: DataFrame) -> DataFrame:
    """Turns whose bot reply is missing or only white space (Unicode included)."""
    t = _day_turns(logs)
    silent = F.col("final_response").isNull() | F.col("final_response").rlike(r"(?U)^\s*$")
    return t.where(silent).select("entry_id", "run_date", "sessionid")


def sessions_without_intent(logs: DataFrame) -> DataFrame:
    """Sessions of a day in which no turn had an intent (null or '' throughout)."""
    t = with_blank_intents(_day_turns(logs))
    agg = t.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("turns"), F.count("intent_value").alias("with_intent"))
    return agg.where(F.col("with_intent") == 0).select(*KEYS, "turns")


def business_line_switches(logs: DataFrame) -> DataFrame:
    """Sessions whose business line changes between turns."""
    t = _day_turns(logs)
    order = F.struct("timestamp", "entry_id")
    agg = t.groupBy(*KEYS).agg(
        F.countDistinct("configuration_name").cast("int").alias("lines"),
        first_by_order("configuration_name", order).alias("first_line"),
        last_by_order("configuration_name", order).alias("last_line"),
    )
    return agg.where(F.col("lines") >= 2)


def revision_fallback_rates(logs: DataFrame) -> DataFrame:
    """Fallback share of turns per deployed service revision and day."""
    t = conform_turns(logs.where(F.col("jsonPayload").isNotNull()), extra={"revision_name": "resource.labels.revision_name"})
    agg = t.groupBy(F.to_date("timestamp").alias("run_date"), "revision_name").agg(
        F.count(F.lit(1)).alias("turns"),
        _count_if(F.col("intent_name") == FALLBACK_INTENT).alias("fallback_turns"),
    )
    return agg.withColumn("fallback_rate", F.col("fallback_turns") / F.col("turns"))


def long_sessions(logs: DataFrame, min_seconds: int = 3600) -> DataFrame:
    """Sessions of a day lasting at least min_seconds (hours not wrapped)."""
    agg = _day_turns(logs).groupBy(*KEYS).agg(
        F.min("timestamp").alias("s"), F.max("timestamp").alias("e"), F.count(F.lit(1)).alias("turns")
    )
    d = agg.withColumn("duration_seconds", duration_seconds("s", "e"))
    return d.where(F.col("duration_seconds") >= min_seconds).select(
        *KEYS, "duration_seconds", format_duration("duration_seconds").alias("duracion"), "turns"
    )


def bot_mode_usage(logs: DataFrame) -> DataFrame:
    """Turns and sessions per day, bot and input mode."""
    t = _day_turns(logs)
    return t.groupBy("run_date", "botName", "inputMode").agg(
        F.count(F.lit(1)).alias("turns"), F.countDistinct("sessionid").alias("sessions")
    )


# Logged origin channels and the channel each one means.
ORIGIN_CHANNELS = {"whatsapp": "whatsapp", "web": "text", "app": "text", "ivr": "speech"}


def origin_channel_mismatch(logs: DataFrame) -> DataFrame:
    """Sessions whose logged origin channel disagrees with the channel of the id."""
    t = _day_turns(logs)
    origin = F.lower(F.regexp_replace(F.col("origin_channel"), r"(?U)^\s+|\s+$", ""))
    mapped = F.coalesce(*[F.when(origin == k, F.lit(v)) for k, v in ORIGIN_CHANNELS.items()])
    agg = t.groupBy(*KEYS).agg(F.collect_set(mapped).alias("origins"))
    canal = classify_channel("sessionid")
    bad = agg.where(F.exists("origins", lambda o: o != canal))
    return bad.select(*KEYS, canal.alias("canal"), F.array_join(F.array_sort("origins"), ",").alias("origins"))


def kpi_rollup_by_line_channel(logs: DataFrame) -> DataFrame:
    """Session KPIs per (line, channel), per line, and in total."""
    s = _sessions(logs)
    agg = s.rollup("lineanegocio", "canal").agg(
        F.count(F.lit(1)).alias("sessions"),
        _count_if(F.col("transferenciaasesor") == "Si").alias("transfers"),
        _count_if(F.col("fallbackmessage") == "Yes").alias("fallbacks"),
        F.grouping_id().alias("_level"),
    )
    level = F.when(F.col("_level") == 0, "cell").when(F.col("_level") == 1, "line").otherwise("all")
    return agg.select(level.alias("level"), "lineanegocio", "canal", "sessions", "transfers", "fallbacks")


def fallback_before_transfer(logs: DataFrame) -> DataFrame:
    """Sessions where the bot failed to understand before a hand-over to an agent."""
    t = _day_turns(logs).select(
        *KEYS,
        "timestamp",
        "entry_id",
        (F.col("intent_name") == FALLBACK_INTENT).alias("is_fallback"),
        (F.col("intent_name") == TRANSFER_INTENT).alias("is_transfer"),
    ).fillna(False, subset=["is_fallback", "is_transfer"])
    scanned = session_scan(t, KEYS, flags=["is_fallback"])
    order = F.struct("timestamp", "entry_id")
    agg = scanned.groupBy(*KEYS).agg(
        F.min("timestamp").alias("first_ts"),
        F.min(F.when(F.col("is_fallback"), order)).alias("first_fallback"),
        F.max(F.when(F.col("is_transfer"), order)).alias("last_transfer"),
        F.min_by(
            F.struct(F.col("is_fallback_before"), F.col("timestamp")), F.when(F.col("is_transfer"), order)
        ).alias("transfer"),
    )
    hit = agg.where(F.col("first_fallback") < F.col("last_transfer"))
    return hit.select(
        *KEYS,
        F.col("transfer.is_fallback_before").alias("fallbacks_before"),
        duration_seconds("first_ts", "transfer.timestamp").alias("seconds_to_transfer"),
    )


def export_channel_shares(logs: DataFrame) -> DataFrame:
    """Per day: each channel's share of the session rows and of those handed to an agent."""
    rows = session_report_by_day(logs).groupBy("run_date", "canal").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("transferenciaasesor") == "Si").alias("transfers")
    )
    day = Window.partitionBy("run_date")
    return rows.withColumns(
        {
            "session_share": F.col("sessions") / F.sum("sessions").over(day),
            # No share of nothing: a day without transfers has null.
            "transfer_share": F.try_divide("transfers", F.sum("transfers").over(day)),
        }
    )


def unrecognised_phrases(logs: DataFrame) -> DataFrame:
    """What customers said when the bot fell back, and which intent the same words led to elsewhere.

    Case and white space do not matter.  Turns are counted per phrase and intent
    before phrases are looked at, so a very common phrase is no hot key.
    """
    said = F.trim(F.regexp_replace(F.lower("inputTranscript"), r"(?U)\s+", " "))
    turns = drop_null_sessions(conform_turns(logs)).select("sessionid", "intent_name", said.alias("phrase"))
    turns = turns.where("phrase <> ''")
    failed = turns.where(F.col("intent_name") == FALLBACK_INTENT).groupBy("phrase").agg(
        F.count(F.lit(1)).alias("fallbacks"), F.countDistinct("sessionid").alias("sessions")
    )
    known = turns.where((F.col("intent_name") != "") & (F.col("intent_name") != FALLBACK_INTENT))
    known = known.groupBy("phrase", "intent_name").agg(F.count(F.lit(1)).alias("n"))
    led_to = known.groupBy("phrase").agg(
        F.sum("n").alias("understood"),
        F.min_by("intent_name", F.struct(-F.col("n"), "intent_name")).alias("suggested_intent"),
    )
    found = failed.join(led_to, "phrase", "left")
    return found.select("phrase", "fallbacks", "sessions", F.coalesce("understood", F.lit(0)).alias("understood"), "suggested_intent")
