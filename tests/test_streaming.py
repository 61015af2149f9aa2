"""Streams give the batch result, each row once, across restarts."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from convolens.plans.ingest import ingest_log_lines, quarantine_log_lines
from convolens.plans.report import session_report_by_day
from convolens.plans.traffic import hourly_turn_volume
from convolens.schema import REPORT_COLUMNS
from convolens.streaming.ingest import run_ingest
from convolens.streaming.reports import entry_stream, streaming_hourly_volume, streaming_session_report


def _split(df, order_col, parts, folder, first, last):
    """Writes slices first..last-1 of `df` (in `order_col` order) as separate files."""
    ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order_col, df.columns[0])))
    for i in range(first, last):
        ranked.where(F.col("_slice") == i + 1).drop("_slice").coalesce(1).write.parquet(f"{folder}/part{i}")


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_ingest_stream_restarts_without_loss_or_repeats(spark, data_dir, scratch):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.001", "log_lines.parquet"))
    src, out = f"{scratch}/src", f"{scratch}/out"
    _split(lines, "line_id", 4, src, 0, 2)
    run_ingest(spark, src + "/*", f"{out}/ok", f"{out}/bad", f"{out}/ck", files_per_batch=1)
    _split(lines, "line_id", 4, src, 2, 4)
    got = run_ingest(spark, src + "/*", f"{out}/ok", f"{out}/bad", f"{out}/ck", files_per_batch=1)
    want = ingest_log_lines(lines)
    assert _rows(got, want.columns) == _rows(want, want.columns)
    bad = spark.read.parquet(f"{out}/bad")
    assert _rows(bad, ["line_id", "reason"]) == _rows(quarantine_log_lines(lines), ["line_id", "reason"])


def test_session_report_stream_revises_late_days(spark, data_dir, scratch):
    logs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "log_entries.parquet"))
    src = f"{scratch}/entries"
    _split(logs, "receiveTimestamp", 3, src, 0, 1)
    stream = entry_stream(spark, src + "/*", logs.schema, files_per_batch=1)
    streaming_session_report(spark, stream, f"{scratch}/report")
    _split(logs, "receiveTimestamp", 3, src, 1, 3)
    stream = entry_stream(spark, src + "/*", logs.schema, files_per_batch=1)
    got = streaming_session_report(spark, stream, f"{scratch}/report")
    cols = ["run_date", *REPORT_COLUMNS]
    assert _rows(got, cols) == _rows(session_report_by_day(logs), cols)


def test_hourly_volume_stream(spark, data_dir, scratch):
    logs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "log_entries.parquet"))
    src = f"{scratch}/entries"
    _split(logs, "receiveTimestamp", 2, src, 0, 2)
    got = streaming_hourly_volume(spark, entry_stream(spark, src + "/*", logs.schema, files_per_batch=1), f"{scratch}/h")
    cols = ["run_date", "hour", "turns", "sessions"]
    assert _rows(got, cols) == _rows(hourly_turn_volume(logs), cols)
