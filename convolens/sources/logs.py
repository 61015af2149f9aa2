"""Reading the log table and conforming it to the flat turn schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convolens.functions.time import to_utc_naive
from convolens.schema import TURN_PATHS


def read_logs(
    spark: SparkSession,
    source: str,
    format: str = "parquet",
    schema: T.StructType | None = None,
) -> DataFrame:
    """All columns of a log table: a catalog table name or a path in `format`."""
    if format == "table":
        return spark.table(source)
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(source)


def _find_field(struct: T.StructType, name: str) -> T.StructField | None:
    for f in struct.fields:
        if f.name == name:
            return f
    lowered = name.lower()
    for f in struct.fields:
        if f.name.lower() == lowered:
            return f
    return None


def as_text(col: Column, dtype: T.DataType) -> Column:
    """A leaf as text: strings unchanged, nested values as compact JSON."""
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(col)
    return col.cast("string")


def nested_leaf(schema: T.StructType, path: str) -> Column:
    """The value at a dotted path as text, or a typed NULL when the path is absent.

    Field names are matched exactly first, then ignoring case.  A null parent
    struct yields null.  Selecting leaves this way lets Parquet read only the
    nested fields that are used.
    """
    dtype: T.DataType = schema
    col: Column | None = None
    for part in path.split("."):
        if not isinstance(dtype, T.StructType):
            return F.lit(None).cast("string")
        field = _find_field(dtype, part)
        if field is None:
            return F.lit(None).cast("string")
        col = F.col(f"`{field.name}`") if col is None else col.getField(field.name)
        dtype = field.dataType
    assert col is not None
    return as_text(col, dtype)


def conform_turns(
    logs: DataFrame,
    extra: dict[str, str] | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Flatten nested log entries into the flat turn table.

    One row per entry: `entry_id`, `timestamp` (UTC, no zone) and the 24
    working columns, each null when it or a parent is absent or null.  Text
    is not trimmed or re-cased.  `extra` adds further named paths; `keep`
    passes top-level columns through unchanged.
    """
    schema = logs.schema
    ts_field = _find_field(schema, "timestamp")
    if ts_field is None:
        raise ValueError("log table has no timestamp column")
    cols = [
        F.col("entry_id").cast("long").alias("entry_id"),
        to_utc_naive(F.col(f"`{ts_field.name}`"), ts_field.dataType).alias("timestamp"),
    ]
    for name, path in TURN_PATHS:
        cols.append(nested_leaf(schema, path).alias(name))
    for name, path in (extra or {}).items():
        cols.append(nested_leaf(schema, path).alias(name))
    for name in keep:
        field = _find_field(schema, name)
        if field is None:
            cols.append(F.lit(None).alias(name))
        elif name in ("receiveTimestamp",):
            cols.append(to_utc_naive(F.col(f"`{field.name}`"), field.dataType).alias(name))
        else:
            cols.append(F.col(f"`{field.name}`").alias(name))
    return logs.select(*cols)


def fit_schema(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """`rows` with exactly the fields of `schema`, nested ones included; absent fields are null.

    Fields are matched by name, ignoring case where no exact one exists.  A null
    struct stays null.
    """

    def fitted(have: T.StructType, want: T.StructType, holder: Column | None = None) -> list[Column]:
        columns = []
        for field in want:
            found = _find_field(have, field.name)
            if found is None:
                column = F.lit(None).cast(field.dataType)
            else:
                column = F.col(f"`{found.name}`") if holder is None else holder.getField(found.name)
                if isinstance(field.dataType, T.StructType):
                    column = F.when(column.isNotNull(), F.struct(*fitted(found.dataType, field.dataType, column)))
                else:
                    column = column.cast(field.dataType)
            columns.append(column.alias(field.name))
        return columns

    return rows.select(*fitted(rows.schema, schema))


def session_id(logs: DataFrame) -> Column:
    """The session id of a nested log entry (null when it or a parent is null)."""
    return nested_leaf(logs.schema, "jsonPayload.session_attributes.sessionid")


def day_of(ts: Column | str) -> Column:
    """Calendar date of a UTC wall time."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def filter_day(df: DataFrame, run_date: dt.date | str, ts: str = "timestamp") -> DataFrame:
    """Rows whose timestamp falls on run_date: [00:00, next midnight).

    Written as a range on the raw column so Parquet can skip row groups.
    """
    day = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    col = F.col(ts)
    lo = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    hi = F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz")
    return df.where((col >= lo) & (col < hi))


def extract_day(logs: DataFrame, run_date: dt.date | str, day_column: str | None = None) -> DataFrame:
    """The daily extract: the nested log rows of one calendar day.

    The filter is a range on the raw timestamp, which Parquet uses to skip
    row groups.  When the table is also partitioned by a date column, name
    it as `day_column` so that whole partitions are pruned; rows are still
    selected by their own timestamp, so a partition that holds entries of a
    neighbouring day (a log partitioned by arrival) is read with both days.
    """
    ts_field = _find_field(logs.schema, "timestamp")
    if ts_field is None:
        raise ValueError("log table has no timestamp column")
    day = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
    if day_column is not None:
        logs = logs.where(F.col(day_column).between(F.lit(day - dt.timedelta(days=1)), F.lit(day + dt.timedelta(days=1))))
    if isinstance(ts_field.dataType, T.TimestampNTZType):
        return filter_day(logs, day, ts_field.name)
    return logs.where(day_of(to_utc_naive(F.col(ts_field.name), ts_field.dataType)) == F.lit(day))
