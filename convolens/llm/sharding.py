"""A uniform shuffle into shards of exact size.

Rows lie in partitions; shards get sizes at most one row apart.  How many rows
each partition gives to each shard is drawn first, from the multivariate
hypergeometric law that a uniform shuffle of all rows follows.  Each partition
then permutes its rows and deals them out by these numbers, and each shard
permutes what it receives.

All random choices follow from the seed and from places in a table written
once, so a task run again after a lost executor makes the same ones.

Nulls and odd rows: nothing is read from the columns, so nulls, equal rows and
extra columns pass through.  An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convolens.llm.words import packed, unpacked
from convolens.session import scratch_folder

#: Rows that one task permutes within a shard, on average.
SLICE_ROWS = 100_000


def hypergeometric(random: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Good ones among `draws` from `good` + `bad`, for numbers of any size.

    Ratios of neighbouring probabilities are summed over twelve standard
    deviations around the mean; what lies outside has less weight than rounding.
    """
    low, high = max(0, draws - bad), min(draws, good)
    total = good + bad
    if low >= high:
        return low
    mean = draws * good / total
    spread = 12 * (mean * (bad / total) * ((total - draws) / max(total - 1, 1))) ** 0.5 + 12
    low, high = max(low, int(mean - spread)), min(high, int(mean + spread) + 1)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - k) * (draws - k)) - np.log((k + 1) * (bad - draws + k + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(weights, random.random() * weights[-1], side="right"))


def communication_matrix(partitions: list[int], shards: int, seed: int = 11) -> np.ndarray:
    """Rows that each partition (row) gives to each shard (column)."""
    random, total = np.random.default_rng(seed), sum(partitions)
    left = [total // shards + (shard < total % shards) for shard in range(shards)]
    matrix = np.zeros((len(partitions), shards), dtype=np.int64)
    for row, draws in enumerate(partitions):
        others = sum(left)
        for shard in range(shards):
            others -= left[shard]
            matrix[row, shard] = given = hypergeometric(random, left[shard], others, draws)
            draws -= given
            left[shard] -= given
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 11) -> DataFrame:
    """`docs` with `shard` (int, from 0) and `slot`, its place there (long, from 0, without gaps).

    The driver holds one number per partition and shard, none per row.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "shards")
    docs.select(packed(docs).alias("given"), F.monotonically_increasing_id().alias("place")).write.parquet(folder)
    rows = spark.read.parquet(folder).withColumn("part", F.shiftright("place", 33))
    sizes = sorted((r["part"], r["count"]) for r in rows.groupBy("part").count().collect())
    matrix = communication_matrix([size for _, size in sizes], shards, seed)
    bounds = spark.createDataFrame(
        [(part, ends) for (part, _), ends in zip(sizes, matrix.cumsum(axis=1).tolist(), strict=True)], "_part long, ends array<long>"
    )

    # Permute in each partition: only places are sorted, then each shard takes its run.
    order = Window.partitionBy("part").orderBy(F.xxhash64("place", F.lit(seed)), "place")
    dealt = rows.select("part", "place").withColumn("at", F.row_number().over(order) - 1)
    dealt = dealt.join(bounds, F.col("part") == F.col("_part"))
    shard = F.size(F.filter("ends", lambda end: end <= F.col("at")))
    slices = max(1, -(-sum(size for _, size in sizes) // shards // SLICE_ROWS))
    key = F.xxhash64("place", F.lit(seed + 1))
    dealt = dealt.select("place", shard.alias("shard"), key.alias("key"), F.shiftright(F.shiftright(key, 1) + 2**62, 20).alias("high"))
    # Equal parts of the key's range, in its order.
    slice_of = F.floor(F.col("high") * slices / float(2**43)).cast("int")
    dealt = dealt.withColumn("slice", slice_of)

    # Permute in each shard: slices of the key's range follow one another.
    counts = dealt.groupBy("shard", "slice").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "slice", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("key", "place")) - 1
    slots = dealt.withColumn("inside", inside).join(offsets, ["shard", "slice"])
    slots = slots.select(F.col("place").alias("_place"), "shard", (F.col("offset") + F.col("inside")).alias("slot"))
    placed = rows.join(slots, F.col("place") == F.col("_place"))
    return placed.select(*unpacked(docs, "given", {"shard": F.col("shard"), "slot": F.col("slot")}))


def write_shards(docs: DataFrame, shards: int, folder: str, seed: int = 11) -> None:
    """Write each shard's rows, in slot order per file, under ``folder/shard=N``."""
    placed = shuffle_into_shards(docs, shards, seed).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    placed.write.partitionBy("shard").parquet(folder)
