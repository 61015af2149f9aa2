"""Positions in a global order, without a single task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convolens.session import ensure_checkpoint_dir


def with_position(rows: DataFrame, order: list[str | Column], group: list[str] = (), name: str = "position") -> DataFrame:
    """`rows` with the position (long, from 0) of each row in `order` within its `group`.

    Rows are range-partitioned by group and order, so one group may fill many
    partitions.  They are checkpointed once, which fixes their places, and each
    partition's start comes from a table with one row per partition and group.
    Give narrow rows: what is passed is written to the checkpoint folder.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    keys = [*group, *order]
    place = F.monotonically_increasing_id()
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", place).checkpoint()
    placed = placed.withColumn("_part", F.shiftright("_place", 33))
    starts = placed.groupBy("_part", *group).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    # One row per partition and group: with no group, as many rows as partitions.
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    for column in group:
        starts = starts.withColumnRenamed(column, f"_of_{column}")
    same = placed["_part"] == starts["_part"]
    for column in group:
        same = same & placed[column].eqNullSafe(starts[f"_of_{column}"])
    found = placed.join(starts, same).withColumn(name, F.col("_offset") + F.col("_place") - F.col("_first"))
    return found.select(*rows.columns, name)
