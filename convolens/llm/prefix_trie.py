"""The trie of conversation beginnings: one node per distinct sequence of first turns.

Each turn (role and text) becomes a 16-byte id, big-endian, and a conversation the
byte string of its turns' ids.  Conversations are range-partitioned by that string,
so those that begin alike lie together, and tasks put them into adaptive radix trees
of bounded size.  A tree branches at any byte; only depths of whole turns are nodes.

A beginning that neither the first nor the last conversation of a tree has lies in
that tree alone, and its figures are final.  The others are summed over trees.  They
are two paths per tree, so a first turn that a third of all conversations share costs
one row per tree, and none is ever gathered in one task.

Nulls and odd rows: a null role or text counts as empty.  A null turn number comes
first; turns of one number are ordered by their ids, and repeated rows are turns of
their own.  Rows without a conversation id take no part.  Without any conversation
there is no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convolens.llm.radix import RadixTree
from convolens.session import ensure_checkpoint_dir

WIDTH = 16
TREE_BYTES = 4_000_000

#: Rows of three kinds: `whole` has final figures, `part` those of one tree for a node on its border,
#: and `border` is a step of one of a tree's two border paths.
PIECES = {
    "kind": "string",
    "tree": "long",
    "side": "long",
    "node": "binary",
    "parent": "binary",
    "depth": "long",
    "conv_id": "long",
    "parent_conv_id": "long",
    "n_convs": "long",
    "n_children": "long",
    "n_leaves": "long",
    "saved_bytes": "long",
    "size": "long",
    "ends": "string",
    "ends_from": "long",
}
ARROW = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind]) for name, kind in PIECES.items()])
NODE_COLUMNS = ["node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, key, sizes): the ids of a conversation's turns in order, and the UTF-8 bytes of each text."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    turn_id = F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 2 * WIDTH)
    order = F.struct(F.col("turn").isNotNull(), F.coalesce("turn", F.lit(0)), turn_id.alias("id"), F.octet_length(text).alias("size"))
    rows = turns.where("conv_id is not null").select("conv_id", order.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    in_order = F.array_sort(F.collect_list("turn"))
    found = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(in_order.alias("turns"))
    return found.select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("key"), F.col("turns.size").alias("sizes"))


class TrieNode:
    """A beginning of conversations in one tree; for one on a border, sums over its whole descendants."""

    __slots__ = ("above", "depth", "ends", "first", "id", "kids", "leaves", "members", "saved", "size")

    def __init__(self, above: TrieNode | None, turn: bytes, size: int):
        self.above, self.size = above, size
        # Equal beginnings have equal ids in all trees.
        self.id = hashlib.blake2b(above.id + turn, digest_size=WIDTH).digest() if above else bytes(WIDTH)
        self.depth = above.depth + 1 if above else 0
        self.ends: list[int] = []
        self.members = self.kids = self.leaves = self.saved = 0
        self.first: int | None = None

    def path(self) -> Iterator[TrieNode]:
        node: TrieNode | None = self
        while node:
            yield node
            node = node.above


def turn_nodes(tree: RadixTree, sizes: dict[bytes, int]) -> list[TrieNode]:
    """Nodes of a radix tree at depths of whole turns, each behind its parent."""
    root = TrieNode(None, b"", 0)
    root.ends, nodes = tree.root.ends, [root]
    # The bytes of a turn id that the branches so far have fixed come along.
    stack = [(child, b"", root) for _, child in tree.root.children]
    while stack:
        node, begun, above = stack.pop()
        begun += node.path
        whole = len(begun) - len(begun) % WIDTH
        for at in range(0, whole, WIDTH):
            turn = begun[at : at + WIDTH]
            above = TrieNode(above, turn, sizes[turn])
            nodes.append(above)
        if node.ends:
            above.ends = node.ends
        stack += ((child, begun[whole:], above) for _, child in node.children)
    return nodes


def tree_pieces(nodes: list[TrieNode], number: int, first_id: int, last_id: int) -> Iterator[dict]:
    """Rows of one tree, whose outermost conversations are `first_id` and `last_id`."""
    borders: set[bytes] = set()
    outermost = (next(n for n in nodes if n.ends[:1] == [first_id]), next(n for n in nodes if n.ends[-1:] == [last_id]))
    for side, end in enumerate(outermost):
        for node in end.path():
            borders.add(node.id)
            yield {"kind": "border", "tree": number, "side": side, "node": node.id, "depth": node.depth}
    for node in reversed(nodes):
        node.members += len(node.ends)
        if node.ends:
            node.first = node.ends[0] if node.first is None else min(node.first, node.ends[0])
        whole, above = node.id not in borders, node.above
        if whole:
            node.leaves += not node.kids
            node.saved += (node.members - 1) * node.size
        if above:
            above.kids += whole
            above.members += node.members
            above.leaves += node.leaves
            above.saved += node.saved
            above.first = node.first if above.first is None else min(above.first, node.first)
    for node in nodes:
        whole, above, ends = node.id not in borders, node.above, ",".join(map(str, node.ends))
        yield {
            "kind": "whole" if whole else "part",
            "tree": number,
            "node": node.id,
            "parent": above.id if above else None,
            "depth": node.depth,
            "conv_id": node.first,
            "parent_conv_id": above.first if above and above.id not in borders else None,
            "n_convs": node.members,
            "n_children": node.kids,
            "n_leaves": node.leaves,
            "saved_bytes": node.saved,
            "size": node.size,
            "ends": hashlib.sha256(ends.encode()).hexdigest() if whole else ends or None,
            "ends_from": node.ends[0] if node.ends else None,
        }


def grow_trees(batches: Iterable[pa.RecordBatch], tree_bytes: int) -> Iterator[pa.RecordBatch]:
    """PIECES of sorted conversations (conv_id, key, sizes), in trees of about `tree_bytes` of keys."""
    number = TaskContext.get().partitionId() << 32
    tree, sizes, held, first, last = RadixTree(), {}, 0, None, None

    def pieces() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(list(tree_pieces(turn_nodes(tree, sizes), number, first, last)), schema=ARROW)

    for batch in batches:
        for conversation, key, lengths in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            tree.put(key, conversation)
            sizes.update(zip((key[at : at + WIDTH] for at in range(0, len(key), WIDTH)), lengths, strict=True))
            first, last = conversation if first is None else first, conversation
            held += len(key) + WIDTH
            if held >= tree_bytes:
                yield pieces()
                number += 1
                tree, sizes, held, first, last = RadixTree(), {}, 0, None, None
    if held:
        yield pieces()


def joined_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, ends_sha256) from a node's lists of ids, which follow each other in order."""
    node, hashed = None, None
    for batch in batches:
        done = []
        for found, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if found == node:
                hashed.update(b",")
            else:
                if hashed:
                    done.append((node, hashed.hexdigest()))
                node, hashed = found, hashlib.sha256()
            hashed.update(ends.encode())
        yield _digests(done)
    if hashed:
        yield _digests([(node, hashed.hexdigest())])


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], names=["node", "ends_sha256"])


def border_nodes(pieces: DataFrame) -> DataFrame:
    """Figures of the nodes that lie on the border of a tree, summed over all trees."""
    parts = pieces.where("kind = 'part'")
    nodes = parts.groupBy("node").agg(
        *(F.first(name).alias(name) for name in ("parent", "depth", "size")),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_bytes")),
        F.min("conv_id").alias("conv_id"),
    )
    kids = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("kids"))
    nodes = nodes.join(kids, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("kids", F.lit(0)))
    # One step of one path stands for each node; from there its own figures reach all steps above it.
    steps = pieces.where("kind = 'border'").select("tree", "side", "node", "depth")
    stands = steps.groupBy("node").agg(F.min(F.struct("tree", "side")).alias("at"))
    own = nodes.join(stands, "node").select(
        "node",
        "at.tree",
        "at.side",
        (F.col("n_children") == 0).cast("long").alias("own_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("own_saved"),
    )
    below = Window.partitionBy("tree", "side").orderBy(F.desc("depth"))
    summed = steps.join(own, ["tree", "side", "node"], "left").select(
        "node", *(F.coalesce(F.sum(name).over(below), F.lit(0)).alias(name) for name in ("own_leaves", "own_saved"))
    )
    summed = summed.groupBy("node").agg(F.sum("own_leaves").alias("more_leaves"), F.sum("own_saved").alias("more_saved"))
    lists = parts.where("ends is not null").select("node", "ends", "ends_from")
    ends = lists.repartition("node").sortWithinPartitions("node", "ends_from").mapInArrow(joined_ends, "node binary, ends_sha256 string")
    return nodes.join(summed, "node").join(ends, "node", "left").select(
        "node",
        "parent",
        "depth",
        "conv_id",
        "n_convs",
        "n_children",
        (F.col("n_leaves") + F.col("more_leaves")).alias("n_leaves"),
        (F.col("saved_bytes") + F.col("more_saved")).alias("saved_bytes"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, tree_bytes: int = TREE_BYTES) -> DataFrame:
    """One row per distinct beginning of the conversations in `turns` (conv_id, turn, role, text).

    `conversations` may name more conv_ids, which count even without a turn.  A node's
    `depth` is its number of turns; the root has none.  `conv_id` is the smallest
    conversation that begins so, which with `depth` names the node's turns.  `n_convs`
    counts these conversations, `n_children` the beginnings one turn longer, `n_leaves`
    the childless nodes at or below the node.  `saved_bytes` is what is saved at or below
    it by storing each node's last text once, in UTF-8 bytes.  `ends_sha256` is the digest
    of the conversations that end here, as ascending decimal ids joined by commas.
    `tree_bytes` bounds the keys that a task holds at a time.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    keys = conversation_keys(turns, conversations).select("conv_id", "key", "sizes")
    in_order = keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    schema = ", ".join(f"{name} {kind}" for name, kind in PIECES.items())
    pieces = in_order.mapInArrow(partial(grow_trees, tree_bytes=tree_bytes), schema).checkpoint()
    borders = border_nodes(pieces).checkpoint()
    # A node finds its parent's conversation in its own tree, so a common parent is no common key.
    places = pieces.where("kind = 'part'").select("tree", F.col("node").alias("parent"))
    known = borders.select(F.col("node").alias("parent"), F.col("conv_id").alias("border_conv_id"))
    above = places.join(known, "parent")
    home = pieces.where("kind = 'part'").groupBy("node").agg(F.min("tree").alias("tree"))
    whole = pieces.where("kind = 'whole'").withColumnRenamed("ends", "ends_sha256")
    parted = borders.join(home, "node").withColumn("parent_conv_id", F.lit(None).cast("long"))
    nodes = whole.select("tree", *NODE_COLUMNS).unionByName(parted.select("tree", *NODE_COLUMNS)).join(above, ["tree", "parent"], "left")
    return nodes.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "border_conv_id")).select(*NODE_COLUMNS)
