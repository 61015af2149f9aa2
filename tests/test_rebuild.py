"""The reporting table survives new sessions, is rebuilt as a whole, and takes in late turns day by day."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from convolens import jobs
from convolens.plans import rebuild
from convolens.plans.load import daily_load, load_projection
from convolens.plans.report import session_report
from convolens.schema import TARGET_COLUMNS
from convolens.sources import target as target_table
from convolens.sources.ledger import create_ledger, record_run
from convolens.sources.target import append_rows, create_target, day_rows, read_target, replace_day
from tests.logrows import log_frame, ts


def _rows(spark, *rows):
    """Reporting-table rows from dicts; other columns are ''."""
    values = [tuple(row.get(c, "") for c in TARGET_COLUMNS) for row in rows]
    return spark.createDataFrame(values, ", ".join(f"`{c}` string" for c in TARGET_COLUMNS))


def _day(day, *sessions):
    return [{"timestamp": f"{day} 10:00:00", "sessionid": s} for s in sessions]


def _sessions(table):
    return sorted(r.sessionid for r in table.collect())


def test_replaced_days_are_found_by_a_catalog_that_does_not_know_the_table(spark, scratch):
    create_target(spark, "first_name", f"{scratch}/table")
    append_rows(_rows(spark, *_day("2025-06-01", "a"), *_day("2025-06-02", "b"), {"timestamp": "no day", "sessionid": "c"}), "first_name")
    replace_day(spark, _rows(spark, *_day("2025-06-02", "new")), "first_name", "2025-06-02")
    append_rows(_rows(spark, *_day("2025-06-02", "more"), *_day("2025-06-03", "d")), "first_name")
    want = ["a", "c", "d", "more", "new"]
    assert _sessions(read_target(spark, "first_name")) == want
    create_target(spark, "second_name", f"{scratch}/table/")
    assert _sessions(read_target(spark, "second_name")) == want
    # The first catalog entry follows a change made through the second.
    replace_day(spark, _rows(spark), "second_name", "2025-06-03")
    assert _sessions(read_target(spark, create_target(spark, "first_name", f"{scratch}/table"))) == ["a", "c", "more", "new"]


def test_a_table_is_replaced_as_a_whole_or_not_at_all(spark, scratch, monkeypatch):
    create_target(spark, "whole", f"{scratch}/table")
    append_rows(_rows(spark, *_day("2025-06-01", "a"), *_day("2025-06-02", "b")), "whole")
    broken = _rows(spark, *_day("2025-06-05", "x")).withColumn("sessionid", F.raise_error(F.lit("stop")).cast("string"))
    with pytest.raises(Exception, match="stop"):
        target_table.replace_table(spark, broken, "whole")
    assert _sessions(read_target(spark, "whole")) == ["a", "b"]
    # A stop between the new place and the catalog: the next registration goes on from there.
    with monkeypatch.context() as patched:
        patched.setattr(target_table, "create_target", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            target_table.replace_table(spark, read_target(spark, "whole").where("sessionid = 'b'"), "whole")
    assert _sessions(read_target(spark, create_target(spark, "whole", f"{scratch}/table"))) == ["b"]
    append_rows(_rows(spark, *_day("2025-06-01", "again")), "whole")
    assert _sessions(read_target(spark, create_target(spark, "other_whole", f"{scratch}/table"))) == ["again", "b"]


def test_two_command_line_loads_leave_one_copy_of_a_day(spark, scratch):
    logs = log_frame(spark, [{"entry_id": 1, "timestamp": "2025-06-01 10:00:00", "sessionid": "s"}])
    logs.write.parquet(f"{scratch}/logs")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    places = ["--target", "t", "--target-location", f"{scratch}/t", "--ledger", "l", "--ledger-location", f"{scratch}/l"]
    command = ["daily-load", "--logs", f"{scratch}/logs", "--run-date", "2025-06-01", "--exports", f"{scratch}/x", *places]
    code = (
        "import sys; from pyspark.sql import SparkSession; from convolens.cli import main; "
        f"SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').config('spark.sql.warehouse.dir', '{scratch}/w').getOrCreate(); "
        "sys.exit(main(sys.argv[1:]))"
    )
    for more in ([], ["--replace-day"]):
        subprocess.run([sys.executable, "-c", code, *command, *more], cwd=root, check=True, capture_output=True, timeout=240)
    assert _sessions(read_target(spark, create_target(spark, "from_outside", f"{scratch}/t"))) == ["s"]


def test_rebuild_takes_each_day_from_its_best_source(spark, scratch):
    logs = log_frame(spark, [{"entry_id": 1, "timestamp": "2025-06-03 10:00:00", "sessionid": "logged", "intent_name": "asesorEnLinea"}])
    create_target(spark, "damaged", f"{scratch}/table")
    shifted = {"timestamp": "2025-06-01 09:00:00.5", "sessionid": "old", "nombretransaccion": "asesorEnLinea",
               "prestamoend": "0", "flujoterminado": "end", "month": "a@example.com", "transferenciaasesor": None}
    fragment = {"timestamp": "rest of a text", "sessionid": ""}
    append_rows(_rows(spark, shifted, shifted, fragment, *_day("2025-06-03", "stale")), "damaged")
    ledger = create_ledger(spark, "damaged_runs", f"{scratch}/runs")
    for day in ("2025-06-01", "2025-06-02"):
        record_run(spark, ledger, run_id=day, run_date=ts(day).date(), started_at=ts(day), state="FAILED", failed_step="insert")
    body = "timestamp,sessionid\n{} 08:00:00,exported\n"
    exports = spark.createDataFrame([(f"{d}/f.csv", d, body.format(d)) for d in ("2025-06-01", "2025-06-02")], "path string, run_id string, body string")

    def run():
        found = rebuild.rebuild_reporting_table(spark, logs, "damaged", spark.table(ledger), exports, f"{scratch}/quarantine")
        assert sorted(map(str, found.drop("source").collect())) == sorted(map(str, read_target(spark, "damaged").collect()))
        return {r.sessionid: r for r in found.collect()}

    first = run()
    assert {s: r.source for s, r in first.items()} == {"logged": "log", "old": "target", "exported": "export"}
    old = first["old"]
    assert (old.prestamoend, old.flujoterminado, old.year, old.month, old.transferenciaasesor) == ("end", "", "2025", "6", "Si")
    assert old.timestamp == "2025-06-01 09:00:00.5" and old.datollave == ""
    assert first["exported"].transferenciaasesor == "" and first["exported"].datollave is None
    assert [r.timestamp for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == ["rest of a text"]
    second = run()
    assert {s: r[:-1] for s, r in second.items()} == {s: r[:-1] for s, r in first.items()}


def test_late_turns_reload_their_days(spark, scratch, monkeypatch):
    turns = [
        {"entry_id": i, "timestamp": f"2025-06-0{day} 10:00:00", "sessionid": f"s{day}"} for i, day in enumerate((1, 2, 3, 4))
    ]
    create_target(spark, "late", f"{scratch}/table")
    ledger = create_ledger(spark, "late_runs", f"{scratch}/runs")
    for day in (1, 2, 3):
        daily_load(spark, log_frame(spark, turns), "late", f"{scratch}/exports", ledger, f"2025-06-0{day}")
    odd = _rows(spark, *_day("2025-06-03", "kept", "kept"))
    append_rows(odd, "late")
    late = [
        {"entry_id": 10 + day, "timestamp": f"2025-06-0{day} 11:00:00", "sessionid": f"late{day}", "receiveTimestamp": "2999-01-01 00:00:00"}
        for day in (1, 2, 4)
    ]
    logs = log_frame(spark, turns + late)
    assert [str(d) for d in rebuild.stale_days(logs, spark.table(ledger))] == ["2025-06-01", "2025-06-02"]
    # Stopped after the first day.
    with monkeypatch.context() as patched:
        calls = iter([rebuild.switch_to])
        patched.setattr(rebuild, "switch_to", lambda *given: next(calls)(*given))
        with pytest.raises(StopIteration):
            rebuild.refresh_late_days(spark, logs, "late", ledger, days_at_once=1)
    assert _sessions(day_rows(spark, "late", "2025-06-01")) == ["late1", "s1"]
    assert _sessions(day_rows(spark, "late", "2025-06-02")) == ["s2"]
    # These entries arrive far in the future, so both days are stale still.
    found = rebuild.refresh_late_days(spark, logs, "late", ledger)
    assert sorted((str(r.run_date), r.sessionid) for r in found.collect()) == [
        ("2025-06-01", "late1"), ("2025-06-01", "s1"), ("2025-06-02", "late2"), ("2025-06-02", "s2")
    ]
    assert _sessions(day_rows(spark, "late", "2025-06-02")) == ["late2", "s2"]
    assert _sessions(day_rows(spark, "late", "2025-06-03")) == ["kept", "kept", "s3"]
    want = load_projection(session_report(logs, "2025-06-02"))
    assert sorted(map(str, day_rows(spark, "late", "2025-06-02").collect())) == sorted(map(str, want.collect()))


def test_a_second_refresh_finds_no_stale_day(spark, data_dir):
    logs = jobs.logs_of(spark, f"{data_dir}/sf0.01")
    ws = jobs.Workspace(spark, f"{data_dir}/sf0.01", "late-days")
    stale = rebuild.stale_days(logs, spark.table(ws.ledger))
    assert stale and rebuild.refresh_late_days(spark, logs, ws.target, ws.ledger).count() > 0
    assert rebuild.stale_days(logs, spark.table(ws.ledger)) == []
    assert rebuild.refresh_late_days(spark, logs, ws.target, ws.ledger).count() == 0
