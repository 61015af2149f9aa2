"""Approximate nearest neighbours by cosine on shifted space-filling curves.

Every curve projects the vectors at random to a few dimensions, shifts the grid
by a random step and orders the vectors along a Hilbert curve.  Vectors near in
space are often near on one of the curves.  Each order is range-partitioned into
blocks of `block_rows`; a query meets its own block and its neighbours on each
curve, `share` of all vectors in total, and what the curves find is merged and
ranked by the exact cosine.

`share` sets recall: vectors that lie evenly in many dimensions need about an
eighth of each curve for nine in ten true neighbours, clustered ones far less.

Equal vectors are searched once.  Of a group of them only the `k` + 1 smallest
ids can be among anyone's nearest, so no other ids travel.

Nulls and odd rows: vectors that are null, zero, hold a null or non-finite
component, or have another length than most take no part, nor do rows without an id.  Rows equal in id and
vector count once; a query's own id is never its neighbour.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convolens.llm.ordering import with_position
from convolens.session import ensure_checkpoint_dir

GRID_BITS = 7


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of grid cells (`bits` per column) along the Hilbert curve.

    Cells are turned level by level into the frame of the sub-cube they lie in,
    and the Gray code of the resulting bits is their place.
    """
    frame = cells.T.astype(np.int64)
    dimensions = len(frame)
    for level in range(bits - 1, 0, -1):
        side, lower = 1 << level, (1 << level) - 1
        for axis in range(dimensions):
            far = (frame[axis] & side) != 0
            swap = np.where(far, 0, (frame[0] ^ frame[axis]) & lower)
            frame[0] ^= np.where(far, lower, swap)
            if axis:
                frame[axis] ^= swap
    code = np.bitwise_xor.accumulate(frame, axis=0)
    turn = np.zeros_like(code[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((code[-1] >> level) & 1, (1 << level) - 1, 0)
    code ^= turn
    places = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for axis in range(dimensions):
            places = places << 1 | (code[axis] >> level & 1)
    return places


class Curves(NamedTuple):
    """Random projections and shifts; coordinates are scaled by their mean and deviation."""

    projection: np.ndarray
    shift: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray

    def places(self, unit: np.ndarray) -> np.ndarray:
        """Place of each vector (row) on each curve (column)."""
        side = 1 << GRID_BITS
        scaled = (np.einsum("nv,cvd->ncd", unit, self.projection, optimize=True) - self.mean) / self.deviation
        cells = np.clip((scaled + 4) / 8 * (side - 1) + self.shift, 0, side - 1).astype(np.int64)
        return np.stack([hilbert_keys(cells[:, curve], GRID_BITS) for curve in range(cells.shape[1])], axis=1)


def _unit(vectors: pa.Array) -> np.ndarray:
    rows = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    # The largest component first, so that squares neither vanish nor overflow.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def place_on_curves(points: DataFrame, length: int, curves: int, dimensions: int, seed: int) -> DataFrame:
    """(first, key, curve, place) of each of `points` (first, key, vector)."""
    random = np.random.default_rng(seed)
    projection = random.standard_normal((curves, length, dimensions))

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.einsum("nv,cvd->ncd", _unit(batch.column(0)), projection, optimize=True).reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(found.shape[1])), pa.array(found.sum(axis=0)), pa.array((found**2).sum(axis=0)), pa.array(np.full(found.shape[1], len(found)))],
                names=["axis", "s", "q", "n"],
            )

    totals = points.select("vector").mapInArrow(sums, "axis long, s double, q double, n long")
    totals = totals.groupBy("axis").agg(F.sum("s"), F.sum("q"), F.sum("n")).orderBy("axis").collect()
    s, q, n = np.array([row[1:] for row in totals], dtype=np.float64).T
    mean, deviation = s / n, np.sqrt(np.maximum(q / n - (s / n) ** 2, 1e-18))
    shape = (curves, dimensions)
    drawn = Curves(projection, random.random(shape), mean.reshape(shape), deviation.reshape(shape))

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = drawn.places(_unit(batch.column(2)))
            first, key = (np.repeat(batch.column(i).to_numpy(), curves) for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(first), pa.array(key), pa.array(np.tile(np.arange(curves, dtype=np.int32), len(batch))), pa.array(places.reshape(-1))],
                names=["first", "key", "curve", "place"],
            )

    return points.select("first", "key", "vector").mapInArrow(task, "first long, key long, curve int, place long")


def _search(k: int):
    """Task over rows sorted by curve, block and role: a block's vectors come first, then queries stream past them."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window, names, vectors = None, [], []
        for batch in batches:
            curve, block, asks, first, key = (batch.column(i).to_numpy() for i in range(5))
            unit = _unit(batch.column(5)) if len(batch) else np.zeros((0, 1))
            cuts = np.flatnonzero((np.diff(curve) != 0) | (np.diff(block) != 0) | (np.diff(asks) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                if a == b:
                    continue
                if window != (curve[a], block[a]):
                    window, names, vectors = (curve[a], block[a]), [], []
                own = np.column_stack([first[a:b], key[a:b]])
                if not asks[a]:
                    names.append(own)
                    vectors.append(unit[a:b])
                elif names:
                    names, vectors = [np.concatenate(names)], [np.concatenate(vectors)]
                    for at in range(0, b - a, 1024):
                        yield _nearest(own[at : at + 1024], unit[a:b][at : at + 1024], names[0], vectors[0], k)

    return task


def _nearest(own: np.ndarray, unit: np.ndarray, names: np.ndarray, vectors: np.ndarray, k: int) -> pa.RecordBatch:
    scores = unit @ vectors.T
    k = min(k, len(names))
    # All that reach the k-th best score, so that ties are settled by id.
    least = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
    query, found = np.nonzero(scores >= least)
    order = np.lexsort([names[found, 0], -scores[query, found], query])
    query, found = query[order], found[order]
    start = np.searchsorted(query, np.arange(len(own)))
    best = np.arange(len(query)) - start[query] < k
    query, found = query[best], found[best]
    columns = [own[query, 0], own[query, 1], names[found, 0], names[found, 1], scores[query, found]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["first", "key", "near_first", "near_key", "score"])


def usable_vectors(rows: DataFrame, vector_id: str, vector: str) -> DataFrame:
    """(id, vector) of the rows that can be compared, each once."""
    v = F.col(vector)
    sound = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = rows.where(sound & F.col(vector_id).isNotNull()).select(F.col(vector_id).cast("long").alias("id"), v.cast("array<double>").alias("vector"))
    usual = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (usual["length"] if usual else 0)).distinct()


def nearest_neighbours(
    rows: DataFrame,
    asks: Column,
    vector_id: str = "vec_id",
    vector: str = "embedding",
    k: int = 5,
    curves: int = 16,
    dimensions: int = 8,
    share: float = 0.125,
    block_rows: int = 2048,
    seed: int = 5,
) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the `k` nearest found for ids where `asks` (over `id`) holds."""
    ensure_checkpoint_dir(rows.sparkSession)
    sound = usable_vectors(rows, vector_id, vector)
    # Equal vectors become one point that keeps the ids that can be anyone's neighbours.
    copies = sound.withColumn("n", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("n") <= k + 1)
    points = copies.groupBy("vector").agg(F.min("id").alias("first"), F.sort_array(F.collect_list("id")).alias("ids"))
    points = points.select("first", F.xxhash64("vector").alias("key"), "vector", "ids").checkpoint()
    total = points.count()
    if not total:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = len(points.first()["vector"])

    placed = with_position(place_on_curves(points, length, curves, dimensions, seed), ["place", "first", "key"], ["curve"])
    blocks = -(-total // block_rows)
    reach = int(np.ceil(share * blocks / 2))
    placed = placed.select("first", "key", "curve", F.floor(F.col("position") / block_rows).cast("int").alias("block"))
    asked = sound.where(asks).select(F.col("id").alias("query_id"), "vector")
    asked_points = asked.select("vector").distinct()
    vectors = points.drop("ids").join(asked_points.withColumn("asked", F.lit(True)), "vector", "left")
    located = placed.join(vectors, ["first", "key"])
    around = F.sequence(F.greatest(F.col("block") - reach, F.lit(0)), F.least(F.col("block") + reach, F.lit(blocks - 1)))
    columns = ["curve", "block", "asks", "first", "key", "vector"]
    window = located.withColumn("asks", F.lit(0)).select(columns)
    window = window.union(located.where("asked").withColumn("block", F.explode(around)).withColumn("asks", F.lit(1)).select(columns))
    window = window.repartition("curve", "block").sortWithinPartitions("curve", "block", "asks")
    found = window.mapInArrow(_search(k + 1), "first long, key long, near_first long, near_key long, score double")
    found = found.groupBy("first", "key", "near_first", "near_key").agg(F.max("score").alias("score"))

    ids = points.select(F.col("first").alias("near_first"), F.col("key").alias("near_key"), F.explode("ids").alias("vec_id"))
    best = Window.partitionBy("first", "key").orderBy(F.desc("score"), "vec_id")
    found = found.join(ids, ["near_first", "near_key"]).withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
    queries = asked.join(points.select("vector", "first", "key"), "vector").drop("vector")
    found = queries.join(found, ["first", "key"]).where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id", "first", "key").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
