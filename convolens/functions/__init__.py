"""Column expressions: each takes and returns a pyspark Column."""

from convolens.functions.text import (
    blank_to_null,
    build_transcript,
    classify_channel,
    fallback_flag,
    phone_fallback,
    transcript_length,
    transfer_flag,
)
from convolens.functions.time import (
    duration_seconds,
    epoch_micros,
    epoch_seconds,
    format_duration,
    time_of_day,
    to_utc_naive,
)
from convolens.functions.aggregates import first_by_order, last_by_order, first_present

__all__ = [
    "blank_to_null",
    "build_transcript",
    "classify_channel",
    "fallback_flag",
    "phone_fallback",
    "transcript_length",
    "transfer_flag",
    "duration_seconds",
    "epoch_micros",
    "epoch_seconds",
    "format_duration",
    "time_of_day",
    "to_utc_naive",
    "first_by_order",
    "last_by_order",
    "first_present",
]
