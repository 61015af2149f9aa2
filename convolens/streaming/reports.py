"""Per-day session report and hourly volume kept current from a stream of log entries.

Each micro-batch is appended to a landing table partitioned by (run_date,
batch_id); its days are then recomputed from the landing table and their
partitions of the output are replaced.  Writes are keyed by batch id and
day, so replaying a batch after a restart rewrites the same files: results
stay exactly-once.  A late entry re-opens its own day only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convolens.plans.report import session_report_by_day
from convolens.plans.traffic import hourly_turn_volume


def entry_stream(
    spark: SparkSession, source: str, schema: T.StructType, glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Log entries arriving as Parquet files in `source` (file order is arrival order)."""
    reader = spark.readStream.schema(schema).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source)


def _dynamic_overwrite(df: DataFrame, path: str, partitions: list[str]) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def day_refresher(
    landing: str,
    out: str,
    compute: Callable[[DataFrame], DataFrame],
    keep_columns: list[str] | None = None,
) -> Callable[[DataFrame, int], None]:
    """foreachBatch body: land the batch, then recompute and replace its days in `out`."""

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        landed = batch.withColumn("run_date", F.to_date("timestamp")).withColumn("batch_id", F.lit(batch_id))
        if keep_columns:
            landed = landed.select(*keep_columns, "run_date", "batch_id")
        _dynamic_overwrite(landed, landing, ["run_date", "batch_id"])
        # The batch's days, read back from its own landing partitions.
        this_batch = spark.read.parquet(landing).where(F.col("batch_id") == F.lit(batch_id))
        days = [r.run_date for r in this_batch.select("run_date").distinct().collect() if r.run_date is not None]
        if not days:
            return
        everything = spark.read.parquet(landing).where(F.col("run_date").isin(days))
        result = compute(everything.drop("run_date", "batch_id"))
        _dynamic_overwrite(result, out, ["run_date"])

    return refresh


def start_day_stream(
    entries: DataFrame,
    landing: str,
    out: str,
    checkpoint: str,
    compute: Callable[[DataFrame], DataFrame],
    available_now: bool = True,
):
    writer = entries.writeStream.foreachBatch(day_refresher(landing, out, compute)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streaming_session_report(
    spark: SparkSession, entries: DataFrame, root: str, available_now: bool = True
) -> DataFrame:
    """Keeps `root/report` equal to session_report_by_day over everything received."""
    q = start_day_stream(
        entries, f"{root}/landing", f"{root}/report", f"{root}/checkpoint", session_report_by_day, available_now
    )
    if available_now:
        q.awaitTermination()
    return spark.read.parquet(f"{root}/report")


def streaming_hourly_volume(spark: SparkSession, entries: DataFrame, root: str, available_now: bool = True) -> DataFrame:
    """Keeps `root/hourly` equal to hourly_turn_volume over everything received."""
    q = start_day_stream(
        entries, f"{root}/landing", f"{root}/hourly", f"{root}/checkpoint", hourly_turn_volume, available_now
    )
    if available_now:
        q.awaitTermination()
    return spark.read.parquet(f"{root}/hourly")
