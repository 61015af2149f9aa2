"""The chunked session scan equals a plain window over whole sessions."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from convolens.operators.scan import session_scan


def _turns(spark, seed):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for eid in range(1, 400):
        sid = rnd.choice(["hot", "hot", "hot", "a", "b", ""])
        ts = base + dt.timedelta(seconds=rnd.randrange(0, 3 * 3600))
        if rnd.random() < 0.2 and rows:  # repeated timestamps inside a session
            ts = rows[-1][2]
        val = rnd.choice([None, None, "x", "y", "z"])
        rows.append((eid, sid, ts, val, rnd.random() < 0.3))
    return spark.createDataFrame(rows, "entry_id long, sessionid string, timestamp timestamp_ntz, v string, f boolean")


@pytest.mark.parametrize("chunk", [1, 7, 60, 600, 86400])
def test_scan_matches_plain_window(spark, chunk):
    df = _turns(spark, chunk)
    got = session_scan(df, ["sessionid"], fill=["v"], flags=["f"], previous=True, chunk_seconds=chunk)
    w = Window.partitionBy("sessionid").orderBy("timestamp", "entry_id")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    fwd = F.last("v", True).over(upto)
    head = F.first("v", True).over(whole)
    brute = df.select(
        "entry_id",
        fwd.alias("v_forward"),
        F.coalesce(fwd, head).alias("v_filled"),
        F.count(F.when(F.col("f"), 1)).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("f_before"),
        F.row_number().over(w).alias("rn"),
        F.coalesce(F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, -1)), head).alias("prev"),
    ).select("entry_id", "v_forward", "v_filled", "f_before", F.when(F.col("rn") > 1, F.col("prev")).alias("v_prev_filled"))
    cols = ["entry_id", "v_forward", "v_filled", "f_before", "v_prev_filled"]
    a = sorted(tuple(r) for r in got.select(*cols).collect())
    b = sorted(tuple(r) for r in brute.select(*cols).collect())
    assert a == b


def test_fill_is_idempotent(spark):
    df = _turns(spark, 3)
    once = session_scan(df, ["sessionid"], fill=["v"], chunk_seconds=60)
    again = session_scan(
        once.select("entry_id", "sessionid", "timestamp", F.col("v_filled").alias("v"), "f"),
        ["sessionid"], fill=["v"], chunk_seconds=60,
    )
    a = sorted((r.entry_id, r.v_filled) for r in once.collect())
    b = sorted((r.entry_id, r.v_filled) for r in again.collect())
    assert a == b
