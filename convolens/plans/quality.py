"""Data-quality checks on session ids, contacts, late data and the report itself."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convolens.operators.sessions import resolve_contacts
from convolens.operators.turns import DAY_KEYS, session_turns
from convolens.plans.report import session_report, session_rows
from convolens.schema import REPORT_FIELDS
from convolens.sources.logs import conform_turns, session_id

KEYS = list(DAY_KEYS)


def session_id_anomalies(logs: DataFrame) -> DataFrame:
    """Session ids that would mislead the channel rule, the phone fallback or grouping."""
    ids = logs.select(session_id(logs).alias("sessionid")).where(F.col("sessionid").isNotNull())
    counts = ids.groupBy("sessionid").agg(F.count(F.lit(1)).alias("turns"))
    sid = F.col("sessionid")
    low = F.lower(sid)
    issues = F.array(
        F.when(sid == "", F.lit("empty")),
        F.when(sid != F.regexp_replace(sid, r"(?U)^\s+|\s+$", ""), F.lit("edge_space")),
        F.when(
            (~sid.contains("whatsapp:") & low.contains("whatsapp:"))
            | (~sid.contains("us-east-1") & low.contains("us-east-1")),
            F.lit("case"),
        ),
        F.when(sid.startswith("whatsapp:whatsapp:"), F.lit("repeated_prefix")),
    )
    flagged = counts.select("sessionid", "turns", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))
    return flagged.select("sessionid", "issue", "turns")


# What a well-formed contact value looks like.
EMAIL_PATTERN = r"(?U)^[^@\s]+@[^@\s]*\.[^@\s]*\z"
PHONE_PATTERN = r"^[0-9]{10,13}\z"
PHONE_SEPARATORS = r"[+ ()\-]"
CURP_PATTERN = r"^[A-Z0-9]{18}\z"


def contact_format_check(logs: DataFrame) -> DataFrame:
    """Resolved contacts that do not look like an e-mail, a phone or a personal id."""
    c = resolve_contacts(session_turns(conform_turns(logs), per_day=True), KEYS)
    checks = {
        "correo": F.col("correo").rlike(EMAIL_PATTERN),
        "telefono": F.regexp_replace(F.col("telefono"), PHONE_SEPARATORS, "").rlike(PHONE_PATTERN),
        "curp": F.col("curp").rlike(CURP_PATTERN),
    }
    parts = []
    for field, ok in checks.items():
        v = F.col(field)
        parts.append(
            c.where(v.isNotNull() & (v != "") & ~ok).select(*KEYS, F.lit(field).alias("field"), v.alias("value"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_column_profile(logs: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Nulls, blanks and distinct values of each report column for one day."""
    rep = session_report(logs, run_date)
    text = {n for n, t in REPORT_FIELDS if t.simpleString() == "string"}
    long = rep.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("column_name"),
                        F.col(f"`{n}`").cast("string").alias("value"),
                        F.lit(n in text).alias("is_text"),
                    )
                    for n, _ in REPORT_FIELDS
                ]
            )
        ).alias("c")
    ).select("c.*")
    prof = long.groupBy("column_name").agg(
        F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
        F.count(F.when(F.col("is_text") & (F.col("value") == ""), 1)).alias("blanks"),
        F.countDistinct("value").alias("distinct_values"),
    )
    every = long.sparkSession.createDataFrame([(n,) for n, _ in REPORT_FIELDS], "column_name string")
    full = every.join(prof, "column_name", "left").fillna(0, subset=["nulls", "blanks", "distinct_values"])
    return full.select("column_name", "nulls", "blanks", "distinct_values")


def late_arrival_impact(logs: DataFrame) -> DataFrame:
    """Per day: sessions in the full report, missing from a same-day run, and changed."""
    turns = conform_turns(logs, keep=("receiveTimestamp",))
    full = session_rows(turns, per_day=True)
    on_time = turns.where(F.col("receiveTimestamp") < F.date_add(F.to_date("timestamp"), 1).cast("timestamp_ntz"))
    seen = session_rows(on_time, per_day=True)
    cols = [n for n, _ in REPORT_FIELDS if n != "sessionid"]
    a = seen.select(*KEYS, F.struct(*[F.col(f"`{c}`") for c in cols]).alias("a"))
    b = full.select(*KEYS, F.struct(*[F.col(f"`{c}`") for c in cols]).alias("b"))
    j = b.join(a, KEYS, "left")
    differs = F.col("a").isNotNull() & ~F.col("a").eqNullSafe(F.col("b"))
    return j.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("sessions_full"),
        F.count(F.when(F.col("a").isNull(), 1)).alias("missing_at_cutoff"),
        F.count(F.when(differs, 1)).alias("changed"),
    )
