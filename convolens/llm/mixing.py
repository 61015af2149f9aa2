"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target in words.  A document's expected number of copies
grows mildly with its length; its whole part is taken for certain, and the rest
is its chance of one more copy.  For that copy documents are ranked by random
odds divided by the odds of their chance, and the source takes the first ones
that fit into its target; one more document, the best fit, closes the gap that is left.
The sample has a fixed size in words rather than in documents.

Random numbers are a hash of document id and seed, so reruns agree.

Nulls and odd rows: a null text has size 0 and is never short of its target; a
null source is a source of its own, after all others.  Equal rows are
interchangeable.  Sources without words get target 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convolens.llm.ordering import with_position
from convolens.llm.words import packed, unpacked, word_count
from convolens.session import ensure_checkpoint_dir

MOST_COPIES = 3
LENGTH_POWER = 0.125
#: Consecutive documents of one source whose words one task adds up.
SLICE_ROWS = 4000


def source_targets(sizes: DataFrame, weight: Column, total: float | None = None, most: float = MOST_COPIES) -> DataFrame:
    """`sizes` (source, source_size, and what `weight` reads) with each source's `target`.

    Targets share `total` words (default: all there are) by weight and stop at
    `most` times their source's size; what is above is shared again by weight.
    """
    rows = sizes.withColumn("_weight", weight.cast("double")).withColumn("_limit", F.col("source_size") * float(most)).checkpoint()
    share = 0.0
    whole = total
    while True:
        full = F.col("_limit") <= share * F.col("_weight")
        sums = rows.agg(
            F.sum("source_size").alias("size"),
            F.sum(F.when(full, F.col("_limit"))).alias("full"),
            F.sum(F.when(~full, F.col("_weight"))).alias("weight"),
        ).first()
        whole = whole if whole is not None else sums["size"] or 0
        # Filled sources only grow in number, so the share rises until it stays.
        now = (whole - (sums["full"] or 0)) / sums["weight"] if sums["weight"] else share
        if now <= share:
            break
        share = now
    return rows.withColumn("target", F.least(F.col("_limit"), F.lit(share) * F.col("_weight"))).drop("_weight", "_limit")


def copies_of(docs: DataFrame, targets: DataFrame, most: int = MOST_COPIES, power: float = LENGTH_POWER, seed: int = 7) -> DataFrame:
    """`docs` (doc_id, source, size and any others) with `copies`, source_size and target.

    A document of expected copies e = min(most, c * length level) has e size
    words in the mix on average; c is solved per source so that they add up to
    its target.
    """
    level = F.floor(F.log2(F.greatest(F.col("size"), F.lit(1)))).cast("int")
    favour = F.pow(F.lit(2.0), F.col("level") * power)
    levels = docs.withColumn("level", level).groupBy("source", "level").agg(F.sum("size").cast("double").alias("words"))
    named = targets.withColumnRenamed("source", "_source")
    levels = levels.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    # With the k longest levels full, the rest meets the target at this c; the true c is the largest.
    longer = Window.partitionBy("source").orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    others = Window.partitionBy("source").orderBy(F.desc("level")).rowsBetween(0, Window.unboundedFollowing)
    rest = F.col("target") - most * F.coalesce(F.sum("words").over(longer), F.lit(0.0))
    scale = levels.withColumn("c", F.try_divide(rest, F.sum(F.col("words") * favour).over(others)))
    scale = scale.groupBy("source").agg(F.max("c").alias("c"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
    scale = scale.withColumnRenamed("source", "_source")

    rows = docs.withColumn("level", level).join(scale, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    expected = F.least(F.lit(float(most)), F.greatest(F.lit(0.0), F.coalesce("c", F.lit(0.0))) * favour)
    rows = rows.withColumn("expected", F.round(expected, 9)).withColumn("whole", F.floor("expected"))
    rows = rows.withColumn("chance", F.col("expected") - F.col("whole")).drop("level", "c", "expected")
    draw = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**52)) + 0.5) / float(2**52)
    odds = draw / (1 - draw) / (F.col("chance") / (1 - F.col("chance")))
    rows = rows.withColumn("rank", F.when(F.col("chance") > 0, odds).otherwise(F.lit(float("inf")))).drop("chance")
    return _take_first(rows)


def _take_first(rows: DataFrame) -> DataFrame:
    """One more copy for the documents of smallest `rank`, up to each source's target.

    A document longer than what is left is passed over, and later turns go on
    with those that fit.  One more document, of best fit, closes the last gap;
    each source ends with the turn after which it comes closest.
    """
    by_source = F.col("source").eqNullSafe(F.col("_source"))
    waiting = (F.col("rank") < float("inf")) & F.col("turn").isNull()
    placed = with_position(rows, ["rank", "doc_id", "size"], ["source"])
    placed = placed.withColumn("slice", F.floor(F.col("position") / SLICE_ROWS)).withColumn("turn", F.lit(None).cast("int"))
    taken = F.sum((F.col("whole") + F.col("turn").isNotNull().cast("long")) * F.col("size"))
    left = placed.groupBy(F.col("source").alias("_source")).agg((F.first("target") - taken).alias("gap"))
    ends, turn = None, 0
    while ends is None or not left.isEmpty():
        turn += 1
        placed = _take_fitting(placed, left, waiting, turn).checkpoint()
        gaps = placed.groupBy(F.col("source").alias("_source")).agg((F.first("target") - taken).alias("gap"))
        off = F.abs(F.col("size") - F.col("gap"))
        near = placed.where(waiting).join(gaps, by_source).where(off < F.col("gap")).groupBy("source").agg(
            F.min_by("position", F.struct(off, "position")).alias("last"),
            F.min(off).alias("off"),
            F.min("size").alias("shortest"),
        )
        end = gaps.join(near, by_source, "left").select("_source", "gap", "last", "shortest", F.coalesce("off", F.abs("gap")).alias("off"), F.lit(turn).alias("_turn"))
        end = end.checkpoint()
        ends = end if ends is None else ends.union(end)
        left = end.where("shortest <= gap and off >= 1").select("_source", "gap")
    best = ends.groupBy("_source").agg(F.min_by(F.struct("_turn", "last"), F.struct("off", "_turn")).alias("end"))
    more = F.coalesce(F.col("turn") <= F.col("end._turn"), F.lit(False)) | F.coalesce(F.col("position") == F.col("end.last"), F.lit(False))
    made = {"rank", "whole", "copies"}
    return placed.join(best, by_source).select(*(c for c in rows.columns if c not in made), (F.col("whole") + more.cast("long")).alias("copies"))


def _take_fitting(placed: DataFrame, left: DataFrame, waiting: Column, turn: int) -> DataFrame:
    """`placed` with `turn` set for the first waiting documents no longer than their source's gap that fill it.

    Words ahead of a document are summed per slice of consecutive positions and
    then inside its slice, so no task sees a whole source.
    """
    placed = placed.join(left, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    fits = F.coalesce(waiting & (F.col("size") <= F.col("gap")), F.lit(False))
    placed = placed.withColumn("words", F.when(fits, F.col("size")))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = placed.groupBy("source", "slice").agg(F.sum("words").alias("words"))
    slices = slices.select(F.col("source").alias("_source"), F.col("slice").alias("_slice"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("ahead"))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice"))
    upto = F.sum("words").over(Window.partitionBy("source", "slice").orderBy("position").rowsBetween(Window.unboundedPreceding, 0))
    placed = placed.withColumn("upto", upto).join(slices, same)
    now = F.col("words").isNotNull() & (F.col("ahead") + F.col("upto") <= F.col("gap"))
    return placed.withColumn("turn", F.when(now, F.lit(turn)).otherwise(F.col("turn"))).drop("gap", "words", "upto", "ahead", "_source", "_slice")


def mix_sizes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Per document: doc_id, key (a hash of its text), size, source_size, target and copies.

    Sources in order of their names, null last, weigh 1, 2, 3, repeating.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.col(source).cast("string").alias("source"),
        F.xxhash64(text).alias("key"),
        word_count(text).alias("size"),
    ).checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("last", F.col("source").isNull())
    ranked = with_position(sizes, ["last", "source"]).drop("last")
    return copies_of(rows, source_targets(ranked, F.col("position") % 3 + 1))


def mix_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: every row of `docs` as often as it is taken, with its columns unchanged."""
    # Rows equal in id and text are interchangeable: each gets the copies of one of them.
    order = Window.partitionBy("doc_id", "key").orderBy("copies")
    taken = mix_sizes(docs, doc_id, text, source).withColumn("n", F.row_number().over(order))
    taken = taken.select(F.col("doc_id").alias("_doc"), F.col("key").alias("_key"), "n", "copies").where("copies > 0")
    rows = docs.select(packed(docs).alias("given"), F.col(doc_id).cast("long").alias("doc"), F.xxhash64(text).alias("key"))
    rows = rows.withColumn("_n", F.row_number().over(Window.partitionBy("doc", "key").orderBy(F.lit(0))))
    same = F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("key") == F.col("_key")) & (F.col("n") == F.col("_n"))
    repeated = rows.join(taken, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select(*unpacked(docs, "given", {}))
