"""Stored days and their summaries grow with the log, also after a stop."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from convolens import jobs
from convolens.plans.active_sessions import active_sessions, read_summaries, renew_summaries
from convolens.plans.report import session_report, session_rows
from convolens.sources import turn_store
from convolens.sources.logs import session_id
from tests.logrows import log_frame


def _rows(table):
    return sorted(map(str, table.collect()))


def _logs(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "log_entries.parquet"))


def test_any_split_into_runs_gives_the_same_store(spark, data_dir, scratch):
    logs = _logs(spark, data_dir)
    turn_store.take_in(logs, f"{scratch}/whole")
    # Runs that overlap, with lower ids after higher ones.
    for part in ("entry_id % 3 = 2", "entry_id % 3 > 0", "entry_id % 2 = 0", "true"):
        turn_store.take_in(logs.where(part), f"{scratch}/parts")
    for read in (turn_store.day_catalogue, turn_store.read_turns):
        assert _rows(read(spark, f"{scratch}/whole")) == _rows(read(spark, f"{scratch}/parts"))
    turns = turn_store.read_turns(spark, f"{scratch}/parts")
    want = jobs.flatten_turns(spark, os.path.join(data_dir, "sf0.001")).where("sessionid IS NOT NULL")
    assert _rows(turns.select(want.columns)) == _rows(want)
    day = jobs.latest_complete_day(logs)
    stored = session_rows(turn_store.read_turns(spark, f"{scratch}/parts", [day])).drop("run_date")
    assert _rows(stored) == _rows(session_report(logs, day))


def test_days_without_new_entries_stay_and_a_stopped_run_is_made_up_for(spark, scratch, monkeypatch):
    rows = [{"entry_id": i, "timestamp": f"2024-01-{15 + i % 2} 10:00:00", "sessionid": "s" if i else None} for i in range(4)]
    store = f"{scratch}/store"
    assert turn_store.take_in(log_frame(spark, rows), store) == [dt.date(2024, 1, 15), dt.date(2024, 1, 16)]
    before = {r.run_date: r.folder for r in turn_store._places(spark, store).collect()}
    assert turn_store.take_in(log_frame(spark, rows), store) == []
    late = [*rows, {"entry_id": -5, "timestamp": "2024-01-15 11:00:00", "sessionid": "t"}]
    writer_type = type(spark.range(1).write)
    write = writer_type.parquet
    with monkeypatch.context() as patched:

        def stops(writer, path, *args, **kwargs):
            if path.endswith("catalogue"):
                raise RuntimeError("stopped")
            write(writer, path, *args, **kwargs)

        patched.setattr(writer_type, "parquet", stops)
        with pytest.raises(RuntimeError):
            turn_store.take_in(log_frame(spark, late), store)
    assert {r.run_date: r.folder for r in turn_store._places(spark, store).collect()} == before
    assert turn_store.take_in(log_frame(spark, late), store) == [dt.date(2024, 1, 15)]
    after = {r.run_date: r for r in turn_store._places(spark, store).collect()}
    assert after[dt.date(2024, 1, 16)].folder == before[dt.date(2024, 1, 16)]
    changed = after[dt.date(2024, 1, 15)]
    assert (changed.entries, changed.turns, changed.sessions) == (3, 2, 2)


def test_spans_are_answered_from_summaries_within_five_percent(spark, data_dir, scratch):
    logs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "log_entries.parquet"))
    path = f"{scratch}/summaries"
    first = logs.where("timestamp < '2025-06-20' AND entry_id % 2 = 0")
    assert renew_summaries(first, path) > 0
    renew_summaries(logs, path)
    assert renew_summaries(logs, path) == 0
    seen = {}
    for r in logs.select(F.to_date("timestamp").alias("day"), session_id(logs).alias("s")).where("s IS NOT NULL").distinct().collect():
        seen.setdefault(r.day, set()).add(r.s)
    got = active_sessions(read_summaries(spark, path)).collect()
    assert len(got) == 2 * ((max(seen) - min(seen)).days + 1)
    for r in got:
        exact = len(set().union(*[seen.get(r.run_date - dt.timedelta(days=back), set()) for back in range(r.span_days)]))
        assert abs(r.sessions_estimate - exact) <= 0.05 * exact


def test_days_without_sessions_have_rows_and_summaries_may_be_missing(spark, scratch):
    assert active_sessions(read_summaries(spark, f"{scratch}/none")).count() == 0
    rows = [{"entry_id": i, "timestamp": f"2024-01-{day} 10:00:00", "sessionid": "s"} for i, day in enumerate(("01", "12"))]
    renew_summaries(log_frame(spark, rows), f"{scratch}/two")
    got = {(r.run_date.day, r.span_days): r.sessions_estimate for r in active_sessions(read_summaries(spark, f"{scratch}/two")).collect()}
    assert len(got) == 24 and got[7, 7] == 1 and got[8, 7] == 0 and got[12, 7] == 1 and got[12, 30] == 1
