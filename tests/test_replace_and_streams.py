"""A day survives a failed replacement, streams read tables of several files, and texts keep their ends."""

import pytest
from pyspark.sql import functions as F

from convolens import jobs
from convolens.plans.load import backfill_missing_days, reload_stranded_exports
from convolens.plans.quality import EMAIL_PATTERN, PHONE_PATTERN
from convolens.schema import TARGET_COLUMNS
from convolens.sources.csv_io import read_csv, write_csv
from convolens.sources.ledger import create_ledger
from convolens.sources.target import append_rows, create_target, day_rows, read_target, replace_day


def _rows(spark, *sessions):
    values = [F.lit("2025-06-01 10:00:00").alias(c) if c == "timestamp" else F.col("s").alias(c) for c in TARGET_COLUMNS]
    return spark.createDataFrame([(s,) for s in sessions], "s string").select(*values)


def test_failed_replacement_leaves_the_day(spark, scratch):
    create_target(spark, "replaced_days", f"{scratch}/target")
    append_rows(_rows(spark, "old"), "replaced_days")
    broken = _rows(spark, "new").withColumn("sessionid", F.raise_error(F.lit("stop")).cast("string"))
    with pytest.raises(Exception, match="stop"):
        replace_day(spark, broken, "replaced_days", "2025-06-01")
    assert [r.sessionid for r in day_rows(spark, "replaced_days", "2025-06-01").collect()] == ["old"]
    replace_day(spark, _rows(spark, "new"), "replaced_days", "2025-06-01")
    append_rows(_rows(spark, "more"), "replaced_days")
    assert sorted(r.sessionid for r in read_target(spark, "replaced_days").collect()) == ["more", "new"]


def test_streams_read_tables_of_several_files(spark, scratch, data_dir):
    for name in ("log_lines", "log_entries"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    assert jobs.streaming_log_ingest(spark, scratch).count() == jobs.ingest_log_lines(spark, scratch).count() > 0
    streamed, batch = jobs.streaming_hourly_volume(spark, scratch), jobs.hourly_turn_volume(spark, scratch)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.select(streamed.columns).collect()))


def test_texts_that_start_with_a_backslash_come_back(spark, scratch):
    texts = ["\\N", "\\\\N", "\\", None, "", "a\\N"]
    table = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    write_csv(table, f"{scratch}/csv")
    assert [r.t for r in read_csv(spark, f"{scratch}/csv", table.schema).orderBy("i").collect()] == texts


def test_contacts_that_end_in_a_line_break_are_not_well_formed(spark):
    row = spark.range(1).select(F.lit("a@b.c\n").rlike(EMAIL_PATTERN), F.lit("5512345678\n").rlike(PHONE_PATTERN)).first()
    assert tuple(row) == (False, False)


def test_a_second_reload_finds_nothing(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    work = jobs.Workspace(spark, tables, "reload")
    exports = spark.read.parquet(f"{tables}/export_files.parquet")
    before = read_target(spark, work.target).count()
    gained = [reload_stranded_exports(spark, exports, work.target, work.ledger, f"{work.root}/quarantine").count() for _ in range(2)]
    assert gained[0] > 0 and gained[1] == 0
    assert read_target(spark, work.target).count() == before + gained[0]
    assert "reason" in spark.read.parquet(f"{work.root}/quarantine").columns


@pytest.mark.parametrize("load", ["backfill", "reload"])
def test_a_stop_before_the_ledger_loads_nothing_twice(spark, data_dir, load):
    tables = f"{data_dir}/sf0.001"
    logs = spark.read.parquet(f"{tables}/log_entries.parquet")
    exports = spark.read.parquet(f"{tables}/export_files.parquet")
    work = jobs.Workspace(spark, tables, load)
    # A copy of the ledger as it was stands for one that the stopped run never reached.
    stale = create_ledger(spark, f"{work.ledger}_stale", f"{work.root}/stale")
    spark.table(work.ledger).write.insertInto(stale)

    def run(ledger):
        if load == "backfill":
            return backfill_missing_days(spark, logs, work.target, work.exports, ledger).count()
        return reload_stranded_exports(spark, exports, work.target, ledger, f"{work.root}/quarantine").count()

    before = read_target(spark, work.target).count()
    gained = run(work.ledger)
    after = read_target(spark, work.target).count()
    assert after == before + gained > before
    assert run(stale) == gained
    assert read_target(spark, work.target).count() == after
