"""The reporting table: 25 text columns, append-only by default.

It is kept as an external Parquet table partitioned by `load_day` (the date
in the first ten characters of `timestamp`, null when that is not a date), so
that a day can be replaced or merged by overwriting one partition, never the
whole table.  Readers select the 25 columns and never see `load_day`.

Days and whole tables are replaced by writing new folders and then one more
file of *places* beside the table, which says where each replaced day, or the
table as a whole, now lies.  That file is the moment of change: before it the
old rows count, after it the new ones.  The catalog follows the places, also in
a new session whose catalog does not know the table, or after a stop between
the two.  One job at a time may write to a table.  Folders that no place names
any more stay until someone removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from convolens.schema import TARGET_COLUMNS

PARTITION_COLUMN = "load_day"
PLACES = "number long, day string, folder string"


def day_of_text(ts_text: Column | str) -> Column:
    """The date in the first ten characters of a timestamp text, else null."""
    c = F.col(ts_text) if isinstance(ts_text, str) else ts_text
    head = F.substring(c, 1, 10)
    valid = head.rlike(r"^\d{4}-\d{2}-\d{2}\z")
    return F.when(valid, F.try_to_date(head, "yyyy-MM-dd"))


def _columns_ddl() -> str:
    return ", ".join(f"`{c}` STRING" for c in TARGET_COLUMNS)


def _places(spark: SparkSession, home: str) -> list[Row]:
    """Where replaced days (day null: the whole table) lie, oldest first; one row per replacement."""
    try:
        return spark.read.schema(PLACES).parquet(f"{home}_places").orderBy("number", "day").collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _property(spark: SparkSession, name: str, key: str) -> str | None:
    found = spark.sql(f"SHOW TBLPROPERTIES {name}").where(F.col("key") == key).first()
    return found["value"] if found else None


def create_target(spark: SparkSession, name: str, location: str) -> str:
    """Registers the reporting table `name` over `location`, with all days it holds.

    A table that the catalog already has is registered anew only if days were
    replaced since.
    """
    home = location.rstrip("/")
    places = _places(spark, home)
    number = places[-1].number if places else 0
    if spark.catalog.tableExists(name):
        if _property(spark, name, "places") == str(number):
            spark.sql(f"REFRESH TABLE {name}")
            return name
        # Its files stay: the table is external.
        spark.sql(f"DROP TABLE {name}")
    base = max((i for i, place in enumerate(places) if place.day is None), default=-1)
    if base < 0:
        # An append of nothing makes sure that there is a folder to look for days in.
        none = spark.createDataFrame([], f"{_columns_ddl()}, `{PARTITION_COLUMN}` STRING")
        none.write.mode("append").partitionBy(PARTITION_COLUMN).parquet(home)
    spark.sql(
        f"CREATE TABLE {name} ({_columns_ddl()}, `{PARTITION_COLUMN}` STRING) "
        f"USING parquet PARTITIONED BY (`{PARTITION_COLUMN}`) LOCATION '{places[base].folder if base >= 0 else home}' "
        f"TBLPROPERTIES ('home' = '{home}', 'places' = '{number}')"
    )
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    for day, folder in {place.day: place.folder for place in places[base + 1 :]}.items():
        _point_day(spark, name, day, folder)
    spark.sql(f"REFRESH TABLE {name}")
    return name


def _point_day(spark: SparkSession, name: str, day: str, folder: str) -> None:
    partition = f"PARTITION (`{PARTITION_COLUMN}` = '{day}')"
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition} LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {name} {partition} SET LOCATION '{folder}'")


def switch_to(spark: SparkSession, name: str, folders: dict[str | None, str]) -> None:
    """Makes the table read each day from its new folder; day None stands for the whole table.

    The folder of a day holds its rows, that of a table one subfolder per day as
    `partitionBy` writes them.  All of `folders` change together.
    """
    home = _property(spark, name, "home")
    places = _places(spark, home)
    number = places[-1].number + 1 if places else 1
    rows = [(number, day, folder) for day, folder in folders.items()]
    spark.createDataFrame(rows, PLACES).coalesce(1).write.mode("append").parquet(f"{home}_places")
    if None in folders:
        create_target(spark, name, home)
        return
    for day, folder in folders.items():
        _point_day(spark, name, day, folder)
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('places' = '{number}')")
    spark.sql(f"REFRESH TABLE {name}")


def new_folder(spark: SparkSession, name: str, purpose: str) -> str:
    """An unused folder beside the table, for rows to switch to."""
    return f"{_property(spark, name, 'home')}_days/{purpose}-{uuid.uuid4().hex}"


def with_partition(rows: DataFrame) -> DataFrame:
    """Target rows in table order plus their partition value."""
    return rows.select(
        *[F.col(f"`{c}`").cast("string").alias(c) for c in TARGET_COLUMNS],
        day_of_text("timestamp").cast("string").alias(PARTITION_COLUMN),
    )


def read_target(spark: SparkSession, name: str) -> DataFrame:
    """The 25 columns of the reporting table."""
    return spark.table(name).select(*[F.col(f"`{c}`") for c in TARGET_COLUMNS])


def append_rows(rows: DataFrame, name: str) -> None:
    """Appends rows (matched to the target by column name)."""
    with_partition(rows).write.mode("append").insertInto(name)


def _day_text(run_date: dt.date | str) -> str:
    return (run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))).isoformat()


def replace_day(spark: SparkSession, rows: DataFrame, name: str, run_date: dt.date | str) -> None:
    """Replaces the target's run_date partition by `rows` (empty rows empty the day).

    The new day is written to a folder of its own, to which the partition then
    switches: until that last step, and after a failed write, the old day
    stays.  `rows` must all belong to run_date and may read the table itself.
    """
    day = _day_text(run_date)
    folder = new_folder(spark, name, day)
    rows.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in TARGET_COLUMNS]).write.parquet(folder)
    switch_to(spark, name, {day: folder})


def replace_table(spark: SparkSession, rows: DataFrame, name: str) -> str:
    """Replaces all rows of the target at once, or none; `rows` may read the table itself.

    Further columns of `rows` are kept in the files, which the table does not
    show.  Returns the new folder.
    """
    folder = new_folder(spark, name, "table")
    dated = rows.withColumn(PARTITION_COLUMN, day_of_text("timestamp").cast("string"))
    dated.hint("rebalance", PARTITION_COLUMN).write.partitionBy(PARTITION_COLUMN).parquet(folder)
    switch_to(spark, name, {None: folder})
    return folder


def day_rows(spark: SparkSession, name: str, run_date: dt.date | str) -> DataFrame:
    """Target rows of one day (a partition read)."""
    day = _day_text(run_date)
    return spark.table(name).where(F.col(PARTITION_COLUMN) == F.lit(day)).select(
        *[F.col(f"`{c}`") for c in TARGET_COLUMNS]
    )


def rows_of_days(spark: SparkSession, name: str, days: Iterable[dt.date | None]) -> DataFrame:
    """Target rows of several days (a read of their partitions); None stands for rows without a readable day."""
    days = list(days)
    wanted = F.col(PARTITION_COLUMN).isin([_day_text(d) for d in days if d is not None])
    if None in days:
        wanted = wanted | F.col(PARTITION_COLUMN).isNull()
    return spark.table(name).where(wanted).select(*[F.col(f"`{c}`") for c in TARGET_COLUMNS])
