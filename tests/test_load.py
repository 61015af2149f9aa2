"""Export, staging and loading into the reporting table."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from convolens.plans.load import backfill_missing_days, daily_load, load_projection, merge_report_into_target
from convolens.plans.report import session_report
from convolens.schema import REPORT_SCHEMA, TARGET_COLUMNS
from convolens.sources.csv_io import export_run, read_csv
from convolens.sources.ledger import create_ledger
from convolens.sources.target import create_target, day_rows, read_target
from tests.logrows import log_frame
from tests.test_session_report import GOLDEN

# Made-up report text that exercises the CSV dialect.
ODD_TEXTS = ['a,b', 'say "hi"', "back\\slash", "l1\nl2", "r1\r\nr2", "  edge  ", "", None, "ñé😀"]


def _odd_logs(spark):
    rows = []
    for i, text in enumerate(ODD_TEXTS, start=1):
        rows.append({"entry_id": i, "timestamp": f"2024-01-15 10:00:{i:02d}", "sessionid": f"s{i}",
                     "inputTranscript": text, "configuration_name": text, "email": text})
    return log_frame(spark, rows)


def _workspace(spark, scratch, tag):
    target = create_target(spark, f"t_{tag}", f"{scratch}/target")
    ledger = create_ledger(spark, f"l_{tag}", f"{scratch}/ledger")
    return target, ledger, f"{scratch}/exports"


def test_csv_round_trip_keeps_every_value(spark, scratch):
    rep = session_report(_odd_logs(spark), "2024-01-15")
    path = export_run(rep, scratch, "run1")
    back = read_csv(spark, path, REPORT_SCHEMA)
    assert sorted(back.collect(), key=lambda r: r.sessionid) == sorted(rep.collect(), key=lambda r: r.sessionid)
    with pytest.raises(Exception):
        export_run(rep, scratch, "run1")


def test_daily_load_appends_and_reruns_append_again(spark, scratch):
    logs = log_frame(spark, GOLDEN)
    target, ledger, exports = _workspace(spark, scratch, "append")
    gained = daily_load(spark, logs, target, exports, ledger, "2024-01-15")
    want = load_projection(session_report(logs, "2024-01-15"))
    assert sorted(gained.collect()) == sorted(want.collect())
    assert read_target(spark, target).count() == 5
    daily_load(spark, logs, target, exports, ledger, "2024-01-15")
    assert read_target(spark, target).count() == 10
    assert len(glob.glob(f"{exports}/*")) == 2
    states = [r.state for r in spark.table(ledger).collect()]
    assert states == ["SUCCEEDED", "SUCCEEDED"]
    assert spark.catalog.listTables() == [t for t in spark.catalog.listTables() if not t.name.startswith("staging_")]


def test_load_row_values(spark, scratch):
    logs = log_frame(spark, GOLDEN)
    target, ledger, exports = _workspace(spark, scratch, "values")
    daily_load(spark, logs, target, exports, ledger, "2024-01-15")
    row = read_target(spark, target).where(F.col("sessionid") == "call-c").first()
    assert row.timestamp == "2024-01-15 12:00:00.000000"
    assert (row.duracion, row.tiempo_por_sesion, row.horafinal) == ("", "", "")
    assert row["__index_level_0__"] == "1" and row.year == "2024" and row.month == "1"
    assert row.transferenciaasesor == "Si" and row.datollave is None
    assert read_target(spark, target).columns == TARGET_COLUMNS


def test_empty_day_writes_nothing(spark, scratch):
    logs = log_frame(spark, GOLDEN)
    target, ledger, exports = _workspace(spark, scratch, "empty")
    gained = daily_load(spark, logs, target, exports, ledger, "2023-05-05")
    assert gained.count() == 0 and read_target(spark, target).count() == 0
    assert not os.path.exists(exports) or not os.listdir(exports)


def test_replace_day_is_rerun_safe(spark, scratch):
    logs = log_frame(spark, GOLDEN)
    target, ledger, exports = _workspace(spark, scratch, "replace")
    other = log_frame(spark, [{"entry_id": 99, "timestamp": "2024-01-14 09:00:00", "sessionid": "keep"}])
    daily_load(spark, other, target, exports, ledger, "2024-01-14")
    for _ in range(3):
        daily_load(spark, logs, target, exports, ledger, "2024-01-15", replace=True)
    assert day_rows(spark, target, "2024-01-15").count() == 5
    assert day_rows(spark, target, "2024-01-14").count() == 1


def test_failed_insert_drops_staging_and_records_failure(spark, scratch):
    logs = log_frame(spark, GOLDEN)
    _, ledger, exports = _workspace(spark, scratch, "fail")
    with pytest.raises(Exception):
        daily_load(spark, logs, "no_such_table", exports, ledger, "2024-01-15")
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("staging_")]
    row = spark.table(ledger).first()
    assert (row.state, row.failed_step) == ("FAILED", "insert")


def test_merge_replaces_only_matching_sessions(spark, scratch):
    logs = log_frame(spark, GOLDEN)
    target, ledger, exports = _workspace(spark, scratch, "merge")
    daily_load(spark, logs, target, exports, ledger, "2024-01-15")
    daily_load(spark, logs, target, exports, ledger, "2024-01-15")
    stranger = spark.createDataFrame([tuple(["2024-01-15 01:00:00", "stranger"] + [None] * 23)], "{}".format(
        ", ".join(f"`{c}` string" for c in TARGET_COLUMNS)))
    from convolens.sources.target import append_rows

    append_rows(stranger, target)
    merge_report_into_target(spark, logs, target, "2024-01-15")
    rows = read_target(spark, target).collect()
    assert len(rows) == 6
    assert sorted(r.sessionid for r in rows).count("call-c") == 1


def test_backfill_loads_each_missing_day_once(spark, scratch):
    rows = GOLDEN + [{"entry_id": 50, "timestamp": "2024-01-17 08:00:00", "sessionid": "late"}]
    logs = log_frame(spark, rows)
    target, ledger, exports = _workspace(spark, scratch, "backfill")
    first = backfill_missing_days(spark, logs, target, exports, ledger)
    assert sorted(set(r.run_date.isoformat() for r in first.collect())) == ["2024-01-15", "2024-01-16", "2024-01-17"]
    n = read_target(spark, target).count()
    again = backfill_missing_days(spark, logs, target, exports, ledger)
    assert again.count() == 0 and read_target(spark, target).count() == n
