"""SimHash near-duplicates found with BK-trees.

Every text becomes a 64-bit fingerprint: a bit is set if it is set in more
than half of the hashes of its word shingles.  Fingerprints that differ in at
most `radius` bits are linked, links close transitively, and each group gets
the smallest document id among its members.

Distinct fingerprints are dealt to shards before trees are built.  With the 64
bits cut into `radius` + 2 blocks, two linked fingerprints agree on at least
two whole blocks, so a shard holds the fingerprints that agree on one pair of
blocks, and no link lies outside all shards.  Each shard gets a BK-tree, whose
children are keyed by their Hamming distance to the parent; a search follows
only edges within the radius.  A shard of more than `tree_size` fingerprints is
cut into cells, and each pair of cells gets a tree of its own.  Trees live in
the tasks of a shuffle: broadcasting them would send all fingerprints through
one machine.

Nulls and odd rows: a null text and one without words have fingerprint zero and
are linked like any other.  Repeated rows and equal texts share a fingerprint.
A null document id is never the smallest unless a group has no other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convolens.llm.words import in_pieces, packed, text_bytes
from convolens.operators.graph import connected_components
from convolens.session import ensure_checkpoint_dir

BITS = 64
SHINGLE = 3
RADIUS = 3


def shingle_hashes(text: bytes, length: int) -> np.ndarray:
    """XXH64 (seed 42) of each run of `length` words, A-Z in lower case, joined by one space."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    length = min(length, len(words))
    spans = zip(starts[: len(words) - length + 1].tolist(), ends[length - 1 :].tolist(), strict=True)
    return np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], dtype=np.uint64)


def fingerprint(text: bytes, length: int = SHINGLE) -> int:
    """Majority of each bit over all shingle hashes; 0 for a text without words."""
    hashes = shingle_hashes(text, length)
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, length: int = SHINGLE) -> DataFrame:
    """`docs` (doc, text as bytes, and any others) with `fp` in place of the text."""
    schema = docs.drop("text").withColumn("fp", F.lit(0).cast("long")).schema

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            at = batch.schema.get_field_index("text")
            found = np.array([fingerprint(text.as_py(), length) for text in batch.column(at)], dtype=np.uint64)
            rest = [i for i in range(batch.num_columns) if i != at]
            names = [batch.schema.names[i] for i in rest]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in rest), pa.array(found.view(np.int64))], names=[*names, "fp"])

    return docs.mapInArrow(task, schema)


def shard_masks(radius: int) -> list[int]:
    """Bits on which a shard's members agree: every pair of `radius` + 2 blocks, as signed longs."""
    edges = np.linspace(0, BITS, radius + 3).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:], strict=False)]
    return [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]


class BkTree:
    """Metric tree of distinct 64-bit numbers under Hamming distance."""

    def __init__(self, root: int):
        self.root = root
        self.children: dict[int, dict[int, int]] = {root: {}}

    def search(self, value: int, radius: int) -> list[int]:
        """Members at most `radius` bits away from `value`."""
        found, waiting = [], [self.root]
        while waiting:
            node = waiting.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            waiting += [child for edge, child in self.children[node].items() if abs(edge - distance) <= radius]
        return found

    def insert(self, value: int) -> None:
        node = self.root
        while edge := (node ^ value).bit_count():
            if edge not in self.children[node]:
                self.children[node][edge] = value
                self.children[value] = {}
                return
            node = self.children[node][edge]


def tree_groups(members: list[int], radius: int) -> dict[int, int]:
    """Smallest member of the linked group of each member, for those that have a link."""
    root = {}

    def top(value: int) -> int:
        while (up := root.setdefault(value, value)) != value:
            root[value] = root[up]
            value = root[value]
        return value

    tree = None
    for value in members:
        if tree is None:
            tree = BkTree(value)
            continue
        for other in tree.search(value, radius):
            a, b = top(value), top(other)
            root[max(a, b)] = min(a, b)
        tree.insert(value)
    return {value: top(value) for value in list(root)}


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS, tree_size: int = 2000) -> DataFrame:
    """(node, value) pairs that join every distinct `fp` to all others within `radius` bits.

    Each shard gives every linked member one pair with its group's smallest
    fingerprint, so pairs grow with members, not with links.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(m).alias("mask")) for i, m in enumerate(shard_masks(radius))])
    keyed = distinct.select("fp", F.explode(masks).alias("m")).select(
        "fp", F.col("m.shard").alias("shard"), F.col("fp").bitwiseAND(F.col("m.mask")).alias("bits")
    )
    sizes = keyed.groupBy("shard", "bits").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    cells = F.ceil(F.col("size") / tree_size).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("cells")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("cells") - 1), lambda c: F.least(c, own) * F.col("cells") + F.greatest(c, own))
    dealt = keyed.join(sizes, ["shard", "bits"]).withColumn("cells", cells).select("shard", "bits", F.explode(pairs).alias("cell"), "fp")
    keys = ["shard", "bits", "cell"]

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, members = None, []

        def groups(rows: Iterable[tuple]) -> Iterator[dict[int, int]]:
            nonlocal key, members
            for *now, value in rows:
                if now != key:
                    yield tree_groups(members, radius)
                    key, members = now, []
                members.append(value)

        for batch in batches:
            rows = zip(*(column.to_pylist() for column in (*batch.columns[:3], batch.column(3).view(pa.uint64()))), strict=True)
            yield linked(list(groups(rows)))
        yield linked([tree_groups(members, radius)])

    def linked(groups: list[dict[int, int]]) -> pa.RecordBatch:
        pairs = [pair for group in groups for pair in group.items()]
        flat = np.array(pairs, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1])], names=["node", "value"])

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(task, "node long, value long").distinct()


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = SHINGLE, radius: int = RADIUS
) -> DataFrame:
    """Per row of `docs`: doc_id, text_key (a hash of the text), fp, group and component_id.

    `group` is the smallest fingerprint of the group, which names it even where
    ids are null; `component_id` is the smallest doc_id in it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    content = text_bytes(text)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(content).alias("text_key"), content.alias("text"))
    rows = fingerprints(rows, length).checkpoint()
    smallest = rows.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint()
    labels = connected_components(smallest.select(F.col("fp").alias("node")), fingerprint_links(smallest.select("fp"), radius))
    classes = smallest.join(labels, smallest["fp"] == labels["node"]).select("fp", "first", F.col("label").alias("group"))
    ids = classes.groupBy("group").agg(F.min("first").alias("component_id"))
    return rows.join(classes.join(ids, "group").select("fp", "group", "component_id"), "fp")


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = SHINGLE, radius: int = RADIUS
) -> DataFrame:
    """One row of each near-duplicate group, with all its columns: that with the smallest document id.

    If several rows of a group carry that id, one of them stays.
    """
    groups = near_duplicate_groups(docs, doc_id, text, length, radius).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    chosen = groups.groupBy("group").agg(F.min("doc_id").alias("_doc"), F.min("text_key").alias("_key"))
    keyed = docs.select(packed(docs).alias("given"), F.col(doc_id).cast("long").alias("doc"), F.xxhash64(text_bytes(text)).alias("key"))
    kept = keyed.join(chosen, F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("key") == F.col("_key")))
    return kept.dropDuplicates(["doc", "key"]).select("given.*")
