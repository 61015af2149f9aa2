"""CSV exports of the session report and the staging view over them.

One dialect is used for writing and reading, so every value survives a
round trip: commas, quotes, backslashes, line breaks inside fields, edge
spaces, non-ASCII text, and '' kept apart from null.  Null is written as a
marker (default `\\N`); texts that start with a backslash get one more, so no
text is mistaken for it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def csv_options(null_marker: str = NULL_MARKER) -> dict[str, str]:
    """Options shared by writer and reader."""
    return {
        "header": "true",
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "nullValue": null_marker,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": TIMESTAMP_FORMAT,
        "timestampFormat": TIMESTAMP_FORMAT,
        "encoding": "UTF-8",
    }


def read_options(null_marker: str = NULL_MARKER) -> dict[str, str]:
    opts = csv_options(null_marker)
    opts.update({"multiLine": "true", "enforceSchema": "false", "mode": "FAILFAST"})
    return opts


def new_run_id(now: dt.datetime | None = None) -> str:
    """A run id from the run's start time, to the microsecond."""
    moment = now or dt.datetime.now(dt.timezone.utc)
    return moment.strftime("%Y%m%d_%H%M%S_%f")


def write_csv(df: DataFrame, path: str, null_marker: str = NULL_MARKER) -> str:
    """Writes `df` as CSV with a header into a new folder; an existing folder is an error."""
    escaped(df).write.mode("errorifexists").options(**csv_options(null_marker)).csv(path)
    return path


def escaped(df: DataFrame) -> DataFrame:
    """Texts that start with a backslash, with one more in front."""
    return _texts(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    is_text = {f.name: isinstance(f.dataType, T.StringType) for f in df.schema.fields}
    return df.select(*[change(F.col(f"`{c}`")).alias(c) if is_text[c] else F.col(f"`{c}`") for c in df.columns])


def export_run(df: DataFrame, root: str, run_id: str, null_marker: str = NULL_MARKER) -> str:
    """Writes one run's export into `root/run_id/` and returns that folder."""
    return write_csv(df, f"{root.rstrip('/')}/{run_id}", null_marker)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, null_marker: str = NULL_MARKER) -> DataFrame:
    """Reads an export folder back with the writer's dialect; the header must match `schema`."""
    rows = spark.read.schema(schema).options(**read_options(null_marker)).csv(path)
    return _texts(rows, lambda c: F.when(c.startswith("\\\\"), F.substring(c, 2, 2**31 - 1)).otherwise(c))


def stage_csv(
    spark: SparkSession, name: str, path: str, schema: T.StructType, null_marker: str = NULL_MARKER
) -> str:
    """Exposes an export folder as a temporary table `name` (dropped with drop_staging)."""
    read_csv(spark, path, schema, null_marker).createTempView(name)
    return name


def drop_staging(spark: SparkSession, name: str) -> None:
    """Drops a staging table; its files stay where they are."""
    spark.sql(f"DROP VIEW IF EXISTS `{name}`")
