"""Words of a text and what is counted on them.

A word is a run of characters other than space and the five ASCII control
characters from tab to carriage return.  Python's ``bytes.split()`` cuts at
exactly these, so tasks take texts as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Words of a text as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_bytes(text: str) -> Column:
    """UTF-8 bytes of a text column; none for null."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def in_pieces(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes of text, so that a task's memory does not follow row counts."""
    for batch in batches:
        lengths = pa.compute.binary_length(batch.column(batch.schema.get_field_index(text))).fill_null(0)
        filled = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(batch)]
        for start, stop in zip(cuts, cuts[1:], strict=False):
            if stop > start:
                yield batch.slice(start, stop - start)
        # Workers live on after their task; what this one has freed goes back to the machine.
        pa.default_memory_pool().release_unused()


class WordHashes(dict):
    """128-bit hashes of words, remembered up to `limit` words at a time."""

    def __init__(self, limit: int = 300_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> bytes:
        digest = self[word] = xxhash.xxh3_128_digest(word)
        return digest

    def of(self, words: list[bytes]) -> np.ndarray:
        """Two columns of unsigned 64-bit numbers, one row per word."""
        if len(self) > self.limit:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, words)), dtype="<u8").reshape(-1, 2)


def packed(docs: DataFrame, *taken: str) -> Column:
    """All columns but `taken` in one struct, so that working columns cannot clash with them."""
    rest = [F.col(f"`{name}`") for name in docs.columns if name not in taken]
    return F.struct(*rest) if rest else F.struct(F.lit(0).alias("none"))


def unpacked(docs: DataFrame, struct: str, made: dict[str, Column]) -> list[Column]:
    """The columns of `docs` in their order, with those in `made` replaced, then the new ones."""
    old = [made[name].alias(name) if name in made else F.col(f"{struct}.`{name}`").alias(name) for name in docs.columns]
    return [*old, *(column.alias(name) for name, column in made.items() if name not in docs.columns)]
