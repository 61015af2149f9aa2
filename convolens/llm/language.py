"""Language identification by prediction by partial matching.

For every language a tree of byte contexts, up to three bytes deep, holds how
often each byte followed.  A byte's probability comes from the deepest context
in which it was seen, times the escape probabilities of the deeper ones in which
it was not (method C: a context of n bytes and d distinct ones escapes with
d / (n + d)).  A text's language is the one whose frozen tree codes the whole
text in the fewest bits.

The trees are learnt from about `per_language` texts of each language, chosen
by a hash of their id, and keep every byte run of these; every text is scored in full.

Nulls and odd rows: a null text and one without a letter are undetermined
(``und``, score 0).  Texts with null language or id teach nothing.  With no
language to learn from, every text is undetermined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convolens.llm.words import packed, text_bytes, unpacked

DEPTH = 3
UNDETERMINED = "und"
#: Bytes of text whose runs are looked up together.
SLICE = 1 << 20


def byte_counts(docs: DataFrame) -> DataFrame:
    """(lang, gram, n): how often each byte (lowest 8 bits) followed the three before it, over `lang`, `text`."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lang in dict.fromkeys(langs):
                grams = np.concatenate([four_grams(text) for text, own in zip(texts, langs, strict=True) if own == lang])
                found, counts = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(counts.astype(np.int64))],
                    names=["lang", "gram", "n"],
                )

    return docs.select("lang", "text").mapInArrow(task, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def four_grams(text: bytes, before: bytes = b"   ") -> np.ndarray:
    """Each byte of `text` with the three before it, as 32-bit numbers; `before` stands before the start."""
    content = np.frombuffer(before + text, dtype=np.uint8).astype(np.uint32)
    return content[:-3] << 24 | content[1:-2] << 16 | content[2:-1] << 8 | content[3:]


def look_up(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each number is in the sorted `known`, and its place there."""
    place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return known[place] == wanted, place


class ContextTree:
    """Code lengths, in bits, of every byte after every context in one language."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        """`grams`: distinct 32-bit numbers; `counts`: how often each occurred."""
        self.levels = []
        for depth in range(DEPTH + 1):
            runs, place = np.unique(grams & np.uint32(256 ** (depth + 1) - 1), return_inverse=True)
            seen = np.bincount(place, weights=counts)
            contexts, place = np.unique(runs >> 8, return_inverse=True)
            total, distinct = np.bincount(place, weights=seen), np.bincount(place)
            own = np.log2(total + distinct)[place] - np.log2(seen)
            self.levels.append((runs, own, contexts, np.log2(total + distinct) - np.log2(distinct)))

    def bits(self, runs: np.ndarray, depth: int = DEPTH) -> np.ndarray:
        """Bits of the last byte of each run after the `depth` bytes before it."""
        if depth < 0:
            return np.full(len(runs), np.log2(256.0))
        known, own, contexts, escape = self.levels[depth]
        found, place = look_up(known, runs)
        bits = own[place]
        new = runs[~found]
        met, place = look_up(contexts, new >> 8)
        bits[~found] = np.where(met, escape[place], 0.0) + self.bits(new & np.uint32(256**depth - 1), depth - 1)
        return bits


def _slices(texts: pa.Array) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Rows and byte runs of about `SLICE` bytes of text at a time; a longer text goes on in the next slice."""
    rows, runs, size = [], [], 0
    for row, value in enumerate(texts):
        text = value.as_py() or b""
        for at in range(0, len(text), SLICE):
            rows.append(row)
            runs.append(four_grams(text[at : at + SLICE], text[max(0, at - 3) : at].rjust(3)))
            size += len(runs[-1])
            if size >= SLICE:
                yield rows, runs
                rows, runs, size = [], [], 0
    if rows:
        yield rows, runs


def code_lengths(trees: list[ContextTree], texts: pa.Array) -> np.ndarray:
    """Bits that each tree (column) needs for each whole text."""
    total = np.zeros((len(texts), len(trees)))
    for rows, runs in _slices(texts):
        starts = np.cumsum([0, *map(len, runs[:-1])])
        found, place = np.unique(np.concatenate(runs), return_inverse=True)
        for column, tree in enumerate(trees):
            np.add.at(total[:, column], rows, np.add.reduceat(tree.bits(found)[place], starts))
    return total


def learn(docs: DataFrame, doc_id: str, text: str, lang: str, may_teach: Column, per_language: int) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Per language all byte runs of the texts chosen to teach, and their counts."""
    taught = docs.select(F.col(doc_id).alias("doc"), F.col(lang).cast("string").alias("lang"), text_bytes(text).alias("text"), may_teach.alias("may"))
    taught = taught.where("may and doc is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in taught.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    draw = F.pmod(F.xxhash64("doc"), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, per_language / n)))
    counted = byte_counts(taught.where(draw < share[F.col("lang")])).toPandas()
    return {name: (own["gram"].to_numpy(np.uint32), own["n"].to_numpy(np.int64)) for name, own in counted.groupby("lang")}


def identify(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    may_teach: Column | None = None,
    per_language: int = 2000,
) -> DataFrame:
    """`docs` with lang_pred and its score, the probability among the languages learnt.

    `lang` is read only where `may_teach` holds, and never when predicting.
    """
    learnt = learn(docs, doc_id, text, lang, may_teach if may_teach is not None else F.lit(True), per_language)
    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) if learnt else F.lit(False)
    rows = docs.select(packed(docs).alias("given"), F.when(readable, F.col(text).cast("binary")).alias("text"))
    schema = rows.select("given", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, trees = np.array([*learnt, UNDETERMINED], dtype=object), [ContextTree(*own) for own in learnt.values()]
        for batch in batches:
            texts = batch.column(1)
            best, scores = np.full(len(texts), len(trees)), np.zeros(len(texts))
            there = texts.is_valid().to_numpy(zero_copy_only=False)
            if there.any():
                bits = code_lengths(trees, texts)[there]
                best[there] = bits.argmin(axis=1)
                scores[there] = 1 / np.exp2(np.clip(bits.min(axis=1, keepdims=True) - bits, -1000, 0)).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages[best], pa.string()), pa.array(scores)], names=["given", "lang_pred", "score"]
            )

    return rows.mapInArrow(task, schema).select(*unpacked(docs, "given", {"lang_pred": F.col("lang_pred"), "score": F.col("score")}))
