"""Text rules of the session report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from convolens.schema import FALLBACK_INTENT, TRANSFER_INTENT

# Markers in a session id that name its channel.
WHATSAPP_MARKER = "whatsapp:"
TEXT_MARKER = "us-east-1"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Exactly '' becomes null; no trimming."""
    return F.nullif(_col(c), F.lit(""))


def build_transcript(log: Column | str, user: Column | str, bot: Column | str) -> Column:
    """`log, user_say: user, bot_say: bot` with each missing part taken as ''.

    The separators are always present, so concat over coalesced parts rather
    than concat_ws (which would drop the separator of a null part).
    """
    return F.concat(
        F.coalesce(_col(log), F.lit("")),
        F.lit(", user_say: "),
        F.coalesce(_col(user), F.lit("")),
        F.lit(", bot_say: "),
        F.coalesce(_col(bot), F.lit("")),
    )


def transcript_length(c: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.length(_col(c))


def classify_channel(session_id: Column | str) -> Column:
    """'whatsapp' if the id contains 'whatsapp:', else 'text' if it contains
    'us-east-1', else 'speech'.  Case-sensitive, anywhere in the id."""
    sid = _col(session_id)
    return (
        F.when(sid.contains(WHATSAPP_MARKER), F.lit("whatsapp"))
        .when(sid.contains(TEXT_MARKER), F.lit("text"))
        .otherwise(F.lit("speech"))
    )


def phone_fallback(phone: Column | str, session_id: Column | str) -> Column:
    """A whatsapp session's own number when no phone was captured.

    If the phone is null or '' and the id starts with 'whatsapp:', the id with
    every 'whatsapp:' removed; otherwise the phone unchanged.
    """
    p, sid = _col(phone), _col(session_id)
    missing = p.isNull() | (p == F.lit(""))
    return F.when(
        missing & sid.startswith(WHATSAPP_MARKER),
        F.replace(sid, F.lit(WHATSAPP_MARKER), F.lit("")),
    ).otherwise(p)


def transfer_flag(raw_intent: Column | str) -> Column:
    """'Si' when the turn handed the customer to an agent, else '' (also for null)."""
    return F.when(_col(raw_intent) == F.lit(TRANSFER_INTENT), F.lit("Si")).otherwise(F.lit(""))


def fallback_flag(intent: Column | str) -> Column:
    """'Yes' when the intent is the fallback intent, else null."""
    return F.when(_col(intent) == F.lit(FALLBACK_INTENT), F.lit("Yes")).otherwise(
        F.lit(None).cast("string")
    )
