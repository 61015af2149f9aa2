"""Time arithmetic on UTC wall-clock timestamps.

Log times are TIMESTAMP_NTZ values holding UTC.  The helpers here work from
the wall-clock fields, so their results do not depend on the session time
zone (date_format and timestampdiff on NTZ values do, around DST changes).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_utc_naive(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """A UTC wall time without zone.

    Text is parsed with its offset honoured (text without a zone counts as
    UTC, given a UTC session); instants are shifted to UTC; NTZ values pass.
    """
    col = _col(c)
    if isinstance(dtype, T.TimestampNTZType):
        return col
    if isinstance(dtype, T.TimestampType):
        return col.cast("timestamp_ntz")
    return F.to_timestamp(col).cast("timestamp_ntz")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall time (floor)."""
    t = _col(ts)
    return (
        F.unix_date(F.to_date(t)).cast("long") * F.lit(86400)
        + F.hour(t).cast("long") * F.lit(3600)
        + F.minute(t).cast("long") * F.lit(60)
        + F.second(t).cast("long")
    )


def _micros_of_second(ts: Column | str) -> Column:
    t = _col(ts)
    seconds_with_fraction = F.extract(F.lit("SECOND"), t)
    return (seconds_with_fraction * F.lit(1000000)).cast("long") - F.second(t).cast("long") * F.lit(1000000)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a wall time."""
    return epoch_seconds(ts) * F.lit(1000000) + _micros_of_second(ts)


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds of end minus start, truncated toward zero.

    10:00:00.9 to 10:00:02.1 is 1: the difference is truncated, not each end.
    """
    whole = epoch_seconds(end) - epoch_seconds(start)
    frac = _micros_of_second(end) - _micros_of_second(start)
    forward = whole - F.when(frac < 0, F.lit(1)).otherwise(F.lit(0))
    backward = whole + F.when(frac > 0, F.lit(1)).otherwise(F.lit(0))
    return F.when(whole > 0, forward).when(whole < 0, backward).otherwise(F.lit(0)).cast("long")


def format_duration(seconds: Column | str) -> Column:
    """Seconds as HH:MM:SS, zero padded, hours not wrapped (443045 -> 123:04:05)."""
    s = _col(seconds).cast("long")
    hours = ((s - s % 3600) / 3600).cast("long")
    minutes = ((s % 3600 - s % 60) / 60).cast("long")
    return F.format_string("%02d:%02d:%02d", hours, minutes, s % 60)


def time_of_day(ts: Column | str) -> Column:
    """24-hour HH:MM:SS of a wall time."""
    t = _col(ts)
    return F.format_string("%02d:%02d:%02d", F.hour(t), F.minute(t), F.second(t))


def timestamp_text(ts: Column | str) -> Column:
    """`yyyy-MM-dd HH:mm:ss.SSSSSS` text of a wall time, independent of the session zone."""
    t = _col(ts)
    return F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d.%06d",
        F.year(t),
        F.month(t),
        F.dayofmonth(t),
        F.hour(t),
        F.minute(t),
        F.second(t),
        _micros_of_second(t),
    )
