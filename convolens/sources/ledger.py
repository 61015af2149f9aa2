"""The run ledger: one row per attempt of the daily load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("state", T.StringType()),
        T.StructField("failed_step", T.StringType()),
        T.StructField("rows_extracted", T.LongType()),
        T.StructField("export_path", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"


def create_ledger(spark: SparkSession, name: str, location: str) -> str:
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in LEDGER_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE {name}")
    return name


def record_run(spark: SparkSession, name: str, **values: object) -> None:
    """Appends one ledger row; missing fields are null."""
    row = tuple(values.get(f.name) for f in LEDGER_SCHEMA.fields)
    spark.createDataFrame([row], LEDGER_SCHEMA).write.mode("append").insertInto(name)


def loaded() -> Column:
    """Whether a run's rows reached the target: it succeeded, or only its drop failed."""
    return (F.col("state") == F.lit(SUCCEEDED)) | (F.col("failed_step") == F.lit("drop"))


def loaded_days(ledger: DataFrame) -> DataFrame:
    """Days whose rows reached the target."""
    return ledger.where(loaded()).select("run_date").distinct()


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
