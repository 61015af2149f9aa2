"""A copy of the log for readers who may not see personal data."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convolens.functions.text import classify_channel
from convolens.operators.spread import join_session_facts
from convolens.operators.turns import drop_null_sessions
from convolens.plans.journeys import customer_journeys
from convolens.sources.logs import conform_turns

# What stands for personal data in texts, in the order of replacement.
MASKS = [
    # A word with an @, from one white space to the next.
    (r"(?<!\P{IsWhite_Space})[^\p{IsWhite_Space}@]*+@\P{IsWhite_Space}*+", "[correo]"),
    # A personal id.
    (r"(?<![A-Za-z0-9])[A-Za-z]{4}[0-9]{6}[A-Za-z]{6}[A-Za-z0-9]{2}(?![A-Za-z0-9])", "[curp]"),
    # Ten digits or more, with signs used in phone numbers between them.
    (r"(?<![0-9+(])(?=(?:[ .+()-]*+[0-9]){10})[0-9+(][0-9 .+()-]*[0-9]", "[telefono]"),
]


def mask_text(text: Column | str) -> Column:
    """The text with e-mail addresses, personal ids and phone numbers replaced by their kind."""
    masked = F.col(text) if isinstance(text, str) else text
    for pattern, mask in MASKS:
        masked = F.regexp_replace(masked, pattern, mask)
    return masked


def token(value: Column | str, secret: str) -> Column:
    """A text that is equal for equal values and tells nothing about them to readers without the secret."""
    inner = F.sha2(F.concat(F.lit(f"{secret}:inner:"), value), 256)
    return F.sha2(F.concat(F.lit(f"{secret}:outer:"), inner), 256)


def masked_log(logs: DataFrame, secret: str) -> DataFrame:
    """The session turns with tokens in place of session and customer ids, and masked texts."""
    turns = drop_null_sessions(conform_turns(logs)).select(
        "entry_id", "timestamp", "sessionid", "configuration_name", "intent_name", "knowledge_domain",
        "conversation_log", "inputTranscript", "final_response",
    )
    customers = customer_journeys(logs).select("sessionid", "journey_id")
    return join_session_facts(turns, customers).select(
        "entry_id",
        "timestamp",
        token("sessionid", f"{secret}:session").alias("session_token"),
        token("journey_id", f"{secret}:customer").alias("customer_token"),
        classify_channel("sessionid").alias("canal"),
        "configuration_name",
        "intent_name",
        "knowledge_domain",
        *[mask_text(text).alias(text) for text in ("conversation_log", "inputTranscript", "final_response")],
    )


def publish_masked_log(logs: DataFrame, path: str, secret: str | None = None) -> DataFrame:
    """Writes the masked log to the new folder `path` and returns it.

    Tokens of two copies match only if both were made with the same `secret`.
    Without one, a new secret is drawn and forgotten.
    """
    masked_log(logs, secret or secrets.token_hex(32)).write.parquet(path)
    return logs.sparkSession.read.parquet(path)
