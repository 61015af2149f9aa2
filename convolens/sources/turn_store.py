"""A store of flat turns, kept day by day beside a catalogue of its days.

Reports read the days they need from it in place of the whole nested log.  A
day lies in a folder of its own, sorted by session, and entries outside any
session lie apart from the turns.  Taking in new entries writes the days they
belong to anew and then adds one file to the catalogue, which says where each
day now lies.  That file is the moment of change: a run stopped before it has
changed nothing.  One job at a time may write to a store.  Folders that the
catalogue names no more stay until someone removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convolens.schema import TURN_COLUMNS
from convolens.sources.logs import conform_turns, day_of

CATALOGUE = (
    "run_date date, entries long, turns long, sessions long, last_received timestamp_ntz, number long, folder string"
)
CATALOGUE_COLUMNS = ["run_date", "entries", "turns", "sessions", "last_received"]


def _places(spark: SparkSession, store: str) -> DataFrame:
    """The catalogue's latest row of each day."""
    try:
        rows = spark.read.schema(CATALOGUE).parquet(f"{store}/catalogue")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CATALOGUE)
    latest = F.max_by(F.struct(*[c for c in rows.columns if c != "run_date"]), "number").alias("row")
    return rows.groupBy("run_date").agg(latest).select("run_date", "row.*")


def day_catalogue(spark: SparkSession, store: str) -> DataFrame:
    """Per day: log entries, turns, distinct sessions and when its latest turn arrived."""
    return _places(spark, store).select(CATALOGUE_COLUMNS)


def _stored(spark: SparkSession, store: str, days: Iterable[dt.date] | None, part: str) -> DataFrame:
    """Stored entries of the given days (None: all) with their run_date; `part` names a folder of each day."""
    places = _places(spark, store)
    if days is not None:
        places = places.where(F.col("run_date").isin(list(days)))
    # One row per calendar day.
    paths = [f"{row.folder}/run_date={row.run_date}{part}" for row in places.select("run_date", "folder").collect()]
    schema = conform_turns(spark.createDataFrame([], "entry_id long, timestamp timestamp_ntz")).schema
    schema = schema.add("receiveTimestamp", "timestamp_ntz").add("run_date", "date").add("in_session", "boolean")
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{store}/days").parquet(*paths).select(schema.names)


def read_turns(spark: SparkSession, store: str, days: Iterable[dt.date] | None = None) -> DataFrame:
    """The turn table: flat turns of all sessions with their run_date, of all days or only of `days`."""
    return _stored(spark, store, days, "/in_session=true*").select(*TURN_COLUMNS, "run_date")


def take_in(logs: DataFrame, store: str) -> list[dt.date]:
    """Adds the entries of `logs` that the store does not hold yet; returns the days that changed.

    `logs` may be the whole log or only a part of it, with each entry_id once.
    Days without new entries are left as they are.
    """
    spark = logs.sparkSession
    given = conform_turns(logs, keep=("receiveTimestamp",)).withColumn("run_date", day_of("timestamp"))
    given = given.withColumn("in_session", F.col("sessionid").isNotNull())
    given_days = [row.run_date for row in given.select("run_date").distinct().collect()]
    held = _stored(spark, store, given_days, "")
    new = given.join(held.select("run_date", "entry_id"), ["run_date", "entry_id"], "left_anti").select(held.columns)
    days = sorted(row.run_date for row in new.select("run_date").distinct().collect())
    if not days:
        return []
    number = (_places(spark, store).agg(F.max("number")).first()[0] or 0) + 1
    folder = f"{store}/days/run={number}-{uuid.uuid4().hex}"
    rows = new.unionByName(_stored(spark, store, days, ""))
    # A session's turns of a day go to one task, unless they are too many for it.
    rows = rows.hint("rebalance", "run_date", "sessionid")
    rows = rows.sortWithinPartitions("run_date", "in_session", "sessionid", "timestamp", "entry_id")
    rows.write.partitionBy("run_date", "in_session").parquet(folder)
    written = spark.read.schema(rows.schema).parquet(folder)
    catalogue = written.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if("in_session").alias("turns"),
        F.countDistinct("sessionid").alias("sessions"),
        F.max(F.when(F.col("in_session"), F.col("receiveTimestamp"))).alias("last_received"),
    )
    catalogue = catalogue.withColumns({"number": F.lit(number).cast("long"), "folder": F.lit(folder)})
    catalogue.coalesce(1).write.mode("append").parquet(f"{store}/catalogue")
    return days
