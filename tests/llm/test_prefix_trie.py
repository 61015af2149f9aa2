"""The trie of conversation beginnings equals one built from lists of turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from convolens.llm.prefix_trie import prefix_trie
from convolens.llm.radix import RadixTree

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def expected(turns, more=()):
    """Nodes by brute force: (conv_id, depth) to the other figures."""
    own = defaultdict(list, {conversation: [] for conversation in more})
    for conversation, turn, role, text, _ in turns:
        if conversation is not None:
            own[conversation].append((turn is not None, turn or 0, role or "", text or ""))
    members, kids, leaves, saved, found = defaultdict(list), defaultdict(list), {}, {}, {}
    for conversation, rows in own.items():
        path = tuple(row[2:] for row in sorted(rows))
        for depth in range(len(path) + 1):
            members[path[:depth]].append((conversation, depth == len(path)))
    for path in members:
        if path:
            kids[path[:-1]].append(path)
    for path in sorted(members, key=len, reverse=True):
        size = len(path[-1][1].encode()) if path else 0
        leaves[path] = sum(leaves[kid] for kid in kids[path]) or 1
        saved[path] = sum(saved[kid] for kid in kids[path]) + (len(members[path]) - 1) * size
        ends = ",".join(str(c) for c, ended in sorted(members[path]) if ended)
        parent = min(members[path[:-1]])[0] if path else None
        found[min(members[path])[0], len(path)] = (
            parent, len(members[path]), len(kids[path]), leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()
        )
    return found


def nodes(found):
    rows = found.collect()
    made = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, r.ends_sha256) for r in rows}
    assert len(made) == len(rows)
    return made


@pytest.mark.parametrize("tree_bytes", [60, 4_000_000])
def test_nodes_equal_brute_force(spark, tree_bytes):
    draw = random.Random(3)
    # Made-up turns: few texts, so that many conversations begin alike and some are equal; each turn has its number.
    turns = [
        (c, t, "user" if t % 2 == 0 else "assistant", "hola ñ"[: draw.choice([1, 1, 1, 2, 6])], "x")
        for c in range(120)
        for t in range(draw.choice([1, 2, 3, 3, 9]))
    ]
    more = [500, 3, 700]
    ids = spark.createDataFrame([(i,) for i in more], "conv_id long")
    table = spark.createDataFrame(turns, SCHEMA).repartition(3)
    assert nodes(prefix_trie(table, ids, tree_bytes)) == expected(turns, more)


def test_odd_rows(spark):
    # Made-up turns with nulls, repeated rows and numbers, and a long text.
    turns = [
        (1, None, None, None, None),
        (1, 0, "user", "a", "x"),
        (1, 0, "user", "a", "x"),
        (2, None, "", "", "x"),
        (2, 0, "user", "a", "x"),
        (None, 0, "user", "a", "x"),
        (3, 0, "user", "b" * 200_000, "x"),
        (-4, 0, None, "a", "x"),
    ]
    assert nodes(prefix_trie(spark.createDataFrame(turns, SCHEMA))) == expected(turns)
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_tree_keeps_every_key_as_nodes_grow():
    draw = random.Random(1)
    keys = [bytes(draw.randrange(256) for _ in range(draw.choice([2, 4]))) for _ in range(3000)] + [bytes([i, 7]) for i in range(256)]
    tree, want = RadixTree(), defaultdict(list)
    for value, key in enumerate(keys):
        tree.put(key, value)
        want[key].append(value)
    found, stack = {}, [(tree.root, b"")]
    while stack:
        node, before = stack.pop()
        if node.ends:
            found[before + node.path] = node.ends
        for first, child in node.children:
            assert child.path[0] == first
            stack.append((child, before + node.path))
    assert found == want
