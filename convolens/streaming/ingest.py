"""Continuous ingest of raw export lines into typed log entries and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from convolens.sources.json_lines import ingest_lines, quarantine_lines

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)


def line_stream(
    spark: SparkSession, source: str, glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Raw lines arriving as Parquet files in `source`."""
    reader = spark.readStream.schema(LINE_SCHEMA).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source)


def start_ingest(
    spark: SparkSession,
    source: str,
    out: str,
    quarantine: str,
    checkpoint: str,
    glob: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> list:
    """Starts two streams over the same lines: accepted rows to `out`, rejected ones to `quarantine`.

    Both use the file sink, whose commit log makes each micro-batch land
    exactly once even across restarts from `checkpoint`.
    """
    lines = line_stream(spark, source, glob, files_per_batch)
    queries = []
    for name, frame, path in (
        ("accepted", ingest_lines(lines), out),
        ("quarantine", quarantine_lines(lines), quarantine),
    ):
        writer = frame.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        queries.append(writer.start(path))
    return queries


def run_ingest(spark: SparkSession, source: str, out: str, quarantine: str, checkpoint: str, **options) -> DataFrame:
    """Processes every line available now and returns the accepted rows written so far."""
    for q in start_ingest(spark, source, out, quarantine, checkpoint, **options):
        q.awaitTermination()
    return spark.read.schema(ingest_lines(spark.createDataFrame([], LINE_SCHEMA)).schema).parquet(out)
