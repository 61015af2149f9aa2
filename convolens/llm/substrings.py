"""Removal of word sequences that already occur earlier in the corpus.

A window is a run of `window` consecutive words of one document.  Each word
covered by a window that also starts earlier (in a document of smaller id, or
earlier in the same one) is removed.  Windows are judged on the input texts.

Repeats are found level by level, at half the window first and then at all of
it.  Equal windows hold the same half-length run of smallest hash, so only that
run of each window takes part in the first level.  Those found once in the
corpus end there; the rest are extended to the full length, and a second shuffle
finds the earliest start of each window (told apart by 128 bits).  A
window longer than the full length consists of repeated full windows, so
further levels would remove nothing more.

Texts are worked on a few megabytes at a time.  What repeats inside such a batch
is settled there, so a passage that millions of documents share sends one row per
batch, not one per document.

Nulls and odd rows: a null text has no words and stays null.  A null id counts
as the last.  Rows that share an id are ordered by a hash of their text; rows
equal in both are one document, and none is earlier than the other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convolens.llm.words import WordHashes, in_pieces, packed, unpacked

WINDOW = 20
LAST_ID = 2**63 - 1
FACTOR = 0x9E3779B97F4A7C15


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Polynomial hash of every run of `length` word hashes, by doubling the run."""
    total, have = None, 0
    power, size = words, 1
    while have < length:
        if length >> (size.bit_length() - 1) & 1:
            part = power[have:] if have else power
            if total is None:
                total = part
            else:
                n = min(len(total), len(part))
                total = total[:n] + part[:n] * np.uint64(pow(FACTOR, have, 2**64))
            have += size
        if have < length:
            power = power[:-size] + power[size:] * np.uint64(pow(FACTOR, size, 2**64)) if len(power) > size else power[:0]
            size *= 2
    return total


def smallest_inside(hashes: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each `width` consecutive hashes."""
    size = 1
    while 2 * size <= width:
        hashes = np.minimum(hashes[:-size], hashes[size:])
        size *= 2
    return np.minimum(hashes[: len(hashes) - (width - size)], hashes[width - size :])


def window_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """For each window its half-length run of smallest hash, as that hash."""
    half = max(1, window // 2)
    return smallest_inside(run_hashes(words[:, 0], half), window - half + 1)


def document_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct anchors of a document, and whether each occurs in it more than once."""
    half = max(1, window // 2)
    runs = run_hashes(words[:, 0], half)
    anchors = smallest_inside(runs, window - half + 1)
    # An occurrence anchors consecutive windows: met again after another, it is a second one.
    own, times = np.unique(anchors[np.concatenate([[True], anchors[1:] != anchors[:-1]])], return_counts=True)
    # Windows of two occurrences can also follow without a break, as in text of short period.
    close = [runs[:-d][runs[d:] == runs[:-d]] for d in range(1, min(window - half + 2, len(runs)))]
    return own, (times > 1) | np.isin(own, np.concatenate([own[:0], *close]))


def _documents(batch: pa.RecordBatch, hashes: WordHashes, window: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and word hashes of the texts (column `text`) that hold a window."""
    for row, text in enumerate(batch.column(batch.schema.get_field_index("text"))):
        words = (text.as_py() or b"").split()
        if len(words) >= window:
            yield row, hashes.of(words)


def repeated_anchors(docs: DataFrame, window: int) -> DataFrame:
    """(doc, anchors) for documents with half-length runs that occur in other documents or twice in this one."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in in_pieces(batches):
            found = [(row, *document_anchors(words, window)) for row, words in _documents(batch, hashes, window)]
            if not found:
                continue
            anchors, again = (np.concatenate([part[i] for part in found]) for i in (1, 2))
            rows = np.repeat([part[0] for part in found], [len(part[1]) for part in found])
            order = np.argsort(anchors, kind="stable")
            anchors, rows, again = anchors[order], rows[order], again[order]
            first = np.concatenate([[True], anchors[1:] != anchors[:-1]])
            group = np.cumsum(first) - 1
            shared = (np.bincount(group) > 1)[group] | np.bincount(group, weights=again).astype(bool)[group]
            # Settled here: group `1`; one row of each anchor still meets other batches, twice if known to repeat.
            pick = np.concatenate([np.flatnonzero(first), np.flatnonzero(first & shared), np.flatnonzero(shared & ~first)])
            settled = np.concatenate([np.zeros(first.sum() + (first & shared).sum(), np.int8), np.ones((shared & ~first).sum(), np.int8)])
            doc = batch.column(batch.schema.get_field_index("doc")).to_numpy()[rows[pick]]
            yield pa.RecordBatch.from_arrays([pa.array(anchors[pick].view(np.int64)), pa.array(doc), pa.array(settled)], names=["anchor", "doc", "settled"])

    rows = docs.select("doc", "text").mapInArrow(task, "anchor long, doc long, settled byte")
    met = rows.withColumn("rows", F.count(F.lit(1)).over(Window.partitionBy("anchor", "settled")))
    return met.where("rows > 1 or settled = 1").groupBy("doc").agg(F.collect_set("anchor").alias("anchors"))


def later_windows(docs: DataFrame, window: int) -> DataFrame:
    """(doc, later): runs of windows (key, start, stop) of each document whose words also start earlier.

    Consecutive windows with one anchor travel as one row, each as 64 bits; with
    the anchor's 64 bits these tell windows apart.
    """
    anchors = repeated_anchors(docs, window).withColumnRenamed("doc", "_doc")
    candidates = docs.join(anchors, F.col("doc") == F.col("_doc")).drop("_doc")

    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in in_pieces(batches):
            doc, key, lists = (batch.column(batch.schema.get_field_index(name)) for name in ("doc", "key", "anchors"))
            doc, key, parts = doc.to_numpy(), key.to_numpy(), []
            for row, words in _documents(batch, hashes, window):
                anchor = window_anchors(words, window)
                starts = np.flatnonzero(np.isin(anchor, lists[row].values.to_numpy().view(np.uint64)))
                whole = run_hashes(words[:, 1], window)[starts]
                parts.append((anchor[starts].view(np.int64), whole, np.full(len(starts), doc[row]), np.full(len(starts), key[row]), starts))
            if parts:
                places = Places(*map(np.concatenate, zip(*parts, strict=True)))
                first, later = places.settled()
                yield later.settled_runs()
                yield first.open_runs()

    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Places(*(np.zeros(0, kind) for kind in Places.KINDS))
        for batch in batches:
            done = batch.filter(pa.compute.is_valid(batch.column(4)))
            yield _runs_batch(*(done.column(i).to_numpy() for i in (1, 2, 3, 4)))
            rows = batch.filter(pa.compute.is_null(batch.column(4)))
            if len(rows):
                places = Places.read(rows)
                first, later = seen.followed_by(places).settled()
                # The next batch may go on with the last anchor.
                seen = first.where(first.anchor == places.anchor[-1])
                yield _runs_batch(*later.runs()[1:])

    rows = candidates.mapInArrow(extend, "anchor long, doc long, key long, start int, stop int, windows binary")
    order = ["anchor", "doc", "key", "start"]
    later = rows.repartition("anchor").sortWithinPartitions(*order).mapInArrow(settle, "doc long, key long, start int, stop int")
    return later.groupBy("doc").agg(F.collect_list(F.struct("key", "start", "stop")).alias("later"))


class Places(NamedTuple):
    """Windows: their anchor and hash, and where they start."""

    anchor: np.ndarray
    whole: np.ndarray
    doc: np.ndarray
    key: np.ndarray
    start: np.ndarray

    KINDS = (np.int64, np.uint64, np.int64, np.int64, np.int64)

    @classmethod
    def read(cls, rows: pa.RecordBatch) -> Places:
        """The windows of rows made by `open_runs`."""
        windows = rows.column(5)
        sizes = pa.compute.binary_length(windows).to_numpy() // 8
        whole = np.frombuffer(b"".join(windows.to_pylist()), dtype=np.uint64)
        inside = np.arange(len(whole)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        anchor, doc, key, start = (np.repeat(rows.column(i).to_numpy(), sizes) for i in range(4))
        return cls(anchor, whole, doc, key, start + inside)

    def where(self, chosen: np.ndarray) -> Places:
        return Places(*(values[chosen] for values in self))

    def followed_by(self, other: Places) -> Places:
        return Places(*(np.concatenate(pair) for pair in zip(self, other, strict=True)))

    def settled(self) -> tuple[Places, Places]:
        """The earliest place of each window, and those that come after it."""
        own = self.where(np.lexsort([self.start, self.key, self.doc, self.whole, self.anchor]))
        new = np.ones(len(own.doc), bool)
        new[1:] = (own.anchor[1:] != own.anchor[:-1]) | (own.whole[1:] != own.whole[:-1])
        head = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = (own.doc != own.doc[head]) | (own.key != own.key[head]) | (own.start != own.start[head])
        return own.where(new), own.where(later)

    def runs(self) -> tuple[np.ndarray, ...]:
        """Order by place, then first anchor, doc, key, start and stop of consecutive windows."""
        own = self.where(np.lexsort([self.start, self.key, self.doc]))
        breaks = np.ones(len(own.doc) + 1, bool)
        breaks[1:-1] = (own.doc[1:] != own.doc[:-1]) | (own.key[1:] != own.key[:-1]) | (own.start[1:] > own.start[:-1] + 1)
        first, last = np.flatnonzero(breaks[:-1]), np.flatnonzero(breaks[1:])
        return own.anchor[first], own.doc[first], own.key[first], own.start[first], own.start[last] + 1

    def settled_runs(self) -> pa.RecordBatch:
        """Rows for windows known to be later; places spread them over tasks."""
        _, doc, key, start, stop = self.runs()
        return _open_batch(key ^ start * 0x9E3779B97F4A7C1, doc, key, start, pa.array(stop.astype(np.int32)), pa.nulls(len(doc), pa.binary()))

    def open_runs(self) -> pa.RecordBatch:
        """One row for consecutive windows of one anchor."""
        own = self.where(np.lexsort([self.start, self.key, self.doc]))
        breaks = np.ones(len(own.doc) + 1, bool)
        breaks[1:-1] = (own.doc[1:] != own.doc[:-1]) | (own.key[1:] != own.key[:-1])
        breaks[1:-1] |= (own.start[1:] != own.start[:-1] + 1) | (own.anchor[1:] != own.anchor[:-1])
        first = np.flatnonzero(breaks)
        ends = pa.py_buffer((first * 8).astype(np.int32))
        windows = pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, ends, pa.py_buffer(np.ascontiguousarray(own.whole))])
        first = first[:-1]
        return _open_batch(own.anchor[first], own.doc[first], own.key[first], own.start[first], pa.nulls(len(first), pa.int32()), windows)


def _open_batch(anchor: np.ndarray, doc: np.ndarray, key: np.ndarray, start: np.ndarray, stop: pa.Array, windows: pa.Array) -> pa.RecordBatch:
    values = [pa.array(anchor), pa.array(doc), pa.array(key), pa.array(start.astype(np.int32)), stop, windows]
    return pa.RecordBatch.from_arrays(values, names=["anchor", "doc", "key", "start", "stop", "windows"])


def _runs_batch(doc: np.ndarray, key: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    values = [pa.array(doc), pa.array(key), pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32))]
    return pa.RecordBatch.from_arrays(values, names=["doc", "key", "start", "stop"])


def without(text: bytes, starts: np.ndarray, stops: np.ndarray, window: int) -> tuple[bytes, int]:
    """`text` without the words that windows from `starts` to `stops` cover, and their number.

    A removed word takes the white space behind it along.
    """
    content = np.frombuffer(text, dtype=np.uint8)
    gap = (content == 32) | ((content >= 9) & (content <= 13))
    begins = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
    depth = np.zeros(len(begins) + 1, dtype=np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, stops - 1 + window, -1)
    gone = np.cumsum(depth[:-1]) > 0
    sizes = np.diff(np.concatenate([begins, [len(text)]]))
    keep = np.concatenate([np.ones(begins[0], bool), np.repeat(~gone, sizes)])
    return content[keep].tobytes(), int(gone.sum())


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """`docs` with repeated words taken out of `text`, and n_words and n_removed of the input text."""
    doc = F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID))
    content = F.col(text).cast("binary")
    key = F.xxhash64(content)
    # Both joins take the same columns, so texts are shuffled once for the two.
    rows = docs.select(packed(docs, text).alias("given"), doc.alias("doc"), key.alias("key"), content.alias("text"))
    joined = rows.join(later_windows(rows, window).withColumnRenamed("doc", "_doc"), F.col("doc") == F.col("_doc"), "left").drop("_doc")
    schema = joined.select("given", F.col("text").cast("string"), F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            texts, words, removed = [], [], []
            for key, value, later in zip(*batch.columns[2:], strict=True):
                old = value.as_py()
                words.append(len(old.split()) if old else 0)
                new, gone = old, 0
                if later.is_valid:
                    own = later.values.field(0).to_numpy() == key.as_py()
                    if own.any():
                        new, gone = without(old, *(later.values.field(i).to_numpy()[own] for i in (1, 2)), window)
                texts.append(new)
                removed.append(gone)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary()).view(pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())],
                names=["given", "text", "n_words", "n_removed"],
            )

    made = {text: F.col("text"), "n_words": F.col("n_words"), "n_removed": F.col("n_removed")}
    return joined.mapInArrow(task, schema).select(*unpacked(docs, "given", made))
