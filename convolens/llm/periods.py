"""Periodic runs of words in texts, and texts without the repeated periods.

A run is a stretch of consecutive words with smallest period p (words p apart are
equal) that holds at least four periods and that no neighbouring word extends.

Runs are found with string synchronising sets.  At each scale t (a power of two) a
position is selected if the block of t words there, or the one t words on, has the
smallest hash of all t + 1 blocks that start between the two.  The choice depends on
2t words alone, so a run of period p selects the same places in each period: two
neighbouring selected places with equal 2t words are p apart.  Each such pair with
t <= p < 2t proposes its distance, and the words around it tell how far that period
really reaches.  Blocks that are themselves highly periodic (period up to t / 4) are
left out of the selection, as they would be selected everywhere; the runs that hold
them have smaller periods and are known from the scales below, those of up to seven
words from comparing the text with itself.

Hashes only select and propose; every run is confirmed on the words themselves.  A
selected place is missed only if two different blocks share a 64-bit hash.

Texts of one slice are joined with a unique word between them, so short texts cost
no call of their own.  Work grows with n log n and memory with n, the words of a
slice or of the longest text.

Nulls and odd rows: a null text has no words, no runs and stays null.  Ids are not
looked at.  Other columns pass through unchanged, those named like an output are
replaced.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from convolens.llm.words import packed, unpacked

REPEATS = 4
SMALL = 7
NEVER = np.uint64(2**64 - 1)
RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"


def mixed(values: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit numbers; different ones stay different."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


def stretches(words: np.ndarray, period: int) -> np.ndarray:
    """(start, stop, period) of all longest stretches of `period` with at least REPEATS periods."""
    if len(words) < REPEATS * period:
        return np.zeros((0, 3), np.int64)
    edges = np.flatnonzero(np.concatenate([[True], words[:-period] != words[period:], [True]]))
    start, stop = edges[:-1], edges[1:] - 1 + period
    long = stop - start >= REPEATS * period
    return np.stack([start[long], stop[long], np.full(long.sum(), period)], axis=1)


def selected(blocks: np.ndarray, size: int) -> np.ndarray:
    """Places where the block there or the one `size` (a power of two) on has the smallest hash of those between."""
    if len(blocks) <= size:
        return np.zeros(0, np.int64)
    least, width = blocks, 1
    while width < size:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero(((blocks[:-size] == least) | (blocks[size:] == least)) & (least != NEVER))


def reach(words: np.ndarray, start: int, stop: int, period: int, step: int) -> tuple[int, int]:
    """The longest stretch of `period` around one from `start` to `stop`."""
    while start:
        low = max(0, start - step)
        other = np.flatnonzero(words[low:start] != words[low + period : start + period])
        if len(other):
            start = low + int(other[-1]) + 1
            break
        start = low
    while stop < len(words):
        high = min(len(words), stop + step)
        other = np.flatnonzero(words[stop:high] != words[stop - period : high - period])
        if len(other):
            stop += int(other[0])
            break
        stop = high
    return start, stop


def proposed(words: np.ndarray, places: np.ndarray, contexts: np.ndarray, scale: int) -> Iterator[tuple[int, int, int]]:
    """Stretches that neighbouring selected places with equal contexts lead to."""
    order = np.argsort(contexts, kind="stable")
    places, contexts = places[order], contexts[order]
    apart = places[1:] - places[:-1]
    equal = np.flatnonzero((contexts[1:] == contexts[:-1]) & (apart >= scale) & (apart < 2 * scale))
    starts, periods = places[equal], apart[equal]
    order = np.lexsort([starts, periods])
    done, last = -1, 0
    for start, period in zip(starts[order].tolist(), periods[order].tolist(), strict=True):
        if period != last:
            done, last = -1, period
        # Pairs further on in the same stretch lead to it again.
        if start + period + 2 * scale > done:
            found = reach(words, start, start + period + 2 * scale, period, scale)
            done = found[1]
            # A pair of unequal words with one hash proposes what does not hold.
            if found[1] - found[0] >= REPEATS * period and (words[found[0] : found[1] - period] == words[found[0] + period : found[1]]).all():
                yield *found, period


def periodic_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """(start, stop, period) of all runs in texts laid one after another.

    `words` holds word numbers, with a number of its own behind each text; `sizes`
    are the texts' lengths with that one, longest first.
    """
    runs = np.concatenate([stretches(words, period) for period in range(1, SMALL + 1)])
    ends, scale = np.cumsum(sizes), 1
    blocks = mixed(words.astype(np.uint64) + np.uint64(1))
    while True:
        # Texts too short for a period of this scale are behind the others.
        fit = int(np.searchsorted(-sizes, -REPEATS * scale, side="right"))
        length = int(ends[fit - 1]) if fit else 0
        if length < 3 * scale:
            break
        blocks = blocks[:length]
        doubled = mixed(blocks[:-scale] * np.uint64(3) + mixed(blocks[scale:])) if length > scale else blocks[:0]
        if scale > SMALL:
            own = np.minimum(blocks, NEVER - np.uint64(1))
            inside = runs[(runs[:, 2] <= scale // 4) & (runs[:, 1] - runs[:, 0] >= scale) & (runs[:, 0] < len(own))]
            for start, stop, _ in inside.tolist():
                own[start : stop - scale + 1] = NEVER
            places = selected(own, scale)
            new = list(proposed(words[:length], places, doubled[places], scale))
            runs = np.concatenate([runs, np.array(new, dtype=np.int64).reshape(-1, 3)])
        blocks, scale = doubled, 2 * scale
    # A stretch also has each multiple of its period: the smallest one counts.
    runs = runs[np.lexsort([runs[:, 2], runs[:, 1], runs[:, 0]])]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[first]


def find_in_texts(texts: list[list[bytes]], min_words: int) -> list[np.ndarray]:
    """(start, length, period) of the runs of each text, given as its words."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    total = sum(map(len, texts)) + len(texts)
    ids = (number for i in order for number in (*map(numbers.__getitem__, texts[i]), -1 - i))
    words = np.fromiter(ids, dtype=np.int64, count=total)
    sizes = np.array([len(texts[i]) + 1 for i in order], dtype=np.int64)
    runs = periodic_runs(words, sizes)
    runs = runs[runs[:, 1] - runs[:, 0] >= min_words]
    begins = np.cumsum(sizes) - sizes
    owner = np.searchsorted(begins, runs[:, 0], side="right") - 1
    # Runs by start, then period, in each text.
    order_of_runs = np.lexsort([runs[:, 2], runs[:, 0]])
    runs, owner = runs[order_of_runs], owner[order_of_runs]
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    found = [np.zeros((0, 3), np.int64)] * len(texts)
    for at, i in enumerate(order):
        if cuts[at] < cuts[at + 1]:
            own = runs[cuts[at] : cuts[at + 1]]
            found[i] = np.stack([own[:, 0] - begins[at], own[:, 1] - own[:, 0], own[:, 2]], axis=1)
    return found


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run holds behind its first period."""
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return [word for word, inside in zip(words, np.cumsum(depth).tolist()) if not inside]


def _slices(column: pa.Array, size: int = 4_000_000) -> Iterator[list[bytes | None]]:
    """Runs of texts of about `size` bytes each."""
    part, held = [], 0
    for value in column:
        part.append(value.as_py())
        held += len(part[-1] or b"")
        if held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part


def find_runs(docs: DataFrame, text: str = "text", min_words: int = 6, runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """`docs` with the periodic runs of each text and the text that is left without the repeats.

    `runs` holds structs of start (number of the first word, from 0), length (words)
    and period, ordered by start, then period; runs of less than `min_words` words do
    not count.  `collapsed` holds the words that no run has behind its first period,
    joined by one space.
    """
    rows = docs.select(packed(docs, text).alias("given"), F.col(f"`{text}`").cast("binary").alias("content"))
    made = StructType.fromDDL(f"content binary, runs {RUNS_TYPE}, collapsed string")
    schema = StructType([rows.schema["given"], *made])
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in _slices(batch.column(1)):
                texts = [(content or b"").split() for content in part]
                found = find_in_texts(texts, min_words)
                kept = [
                    None if content is None else b" ".join(without_repeats(words, own) if len(own) else words)
                    for content, words, own in zip(part, texts, found, strict=True)
                ]
                values = np.concatenate(found)
                structs = pa.StructArray.from_arrays([pa.array(values[:, i]) for i in range(3)], fields=list(run_type))
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), structs)
                left = pa.array(kept, pa.binary()).view(pa.string())
                given = batch.slice(at, len(part))
                yield pa.RecordBatch.from_arrays([*given.columns, lists, left], names=["given", "content", "runs", "collapsed"])
                at += len(part)

    outputs = {text: F.col("content").cast("string"), runs: F.col("runs"), collapsed: F.col("collapsed")}
    return rows.mapInArrow(task, schema).select(*unpacked(docs, "given", outputs))
