"""Byte-level BPE encoding and decoding as recursive SQL inside each task.

Every task holds a DuckDB connection with two tables: the vocabulary and all
pairs of tokens whose concatenation is a token.  Texts are cut into pieces by
the tokenizer's split pattern; a piece found whole in the vocabulary is one
token, every other new piece becomes one row per byte, and a recursive query
contracts each piece's leftmost pair of minimum rank until no pair joins.
Decoding joins token rows with the vocabulary and aggregates their bytes in
order.

Nulls: a null text encodes like an empty one, to no token; null ids decode to
no bytes.  Other columns pass through unchanged.  Texts are never cut short.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ENCODE_NEW_PIECES = """
WITH RECURSIVE step(place, id, done) AS (
    SELECT (piece::BIGINT << 32) + pos, id, false FROM symbols
    UNION ALL
    (WITH pairs AS (
        SELECT place, id, lag(place) OVER w AS before, lead(place) OVER w AS next_place, lead(id) OVER w AS next_id
        FROM step WHERE NOT done WINDOW w AS (ORDER BY place)),
    joined AS (
        SELECT p.place, p.id, p.before, m.id AS merged
        FROM pairs p LEFT JOIN merges m
        ON m.pair = CASE WHEN p.next_place >> 32 = p.place >> 32 THEN (p.id::BIGINT << 32) + p.next_id END),
    best AS (
        SELECT place >> 32 AS piece, min((merged::BIGINT << 32) + (place & 4294967295)) AS first
        FROM joined GROUP BY 1)
    SELECT j.place,
           CASE WHEN j.place & 4294967295 = b.first & 4294967295 THEN (b.first >> 32)::INTEGER ELSE j.id END,
           b.first IS NULL
    FROM joined j JOIN best b ON b.piece = j.place >> 32
    WHERE b.first IS NULL OR j.before IS DISTINCT FROM (b.piece << 32) + (b.first & 4294967295))
)
SELECT (place >> 32)::INTEGER AS piece, id FROM step WHERE done ORDER BY place
"""

#: For long pieces: a round joins every pair that comes before all others within `reach` bytes.  With a reach of
#: twice the longest token, no join further away can take part in what such a pair becomes.
ENCODE_LONG_PIECES = """
WITH RECURSIVE step(place, id, done) AS (
    SELECT (piece::BIGINT << 32) + pos, id, false FROM symbols
    UNION ALL
    (WITH pairs AS (
        SELECT place, id, lead(place) OVER w AS next_place, lead(id) OVER w AS next_id
        FROM step WHERE NOT done WINDOW w AS (ORDER BY place)),
    joined AS (
        SELECT p.place, p.id, (m.id::BIGINT << 32) + (p.place & 4294967295) AS entry
        FROM pairs p LEFT JOIN merges m
        ON m.pair = CASE WHEN p.next_place >> 32 = p.place >> 32 THEN (p.id::BIGINT << 32) + p.next_id END),
    chosen AS (
        SELECT place, id, entry, count(entry) OVER (PARTITION BY place >> 32) = 0 AS done,
               entry = min(entry) OVER (PARTITION BY place >> 32 ORDER BY place
                                        RANGE BETWEEN {reach} PRECEDING AND {reach} FOLLOWING) AS joins
        FROM joined),
    placed AS (SELECT *, lag(joins) OVER (ORDER BY place) AS taken FROM chosen)
    SELECT place, CASE WHEN joins THEN (entry >> 32)::INTEGER ELSE id END, done FROM placed WHERE taken IS NOT TRUE)
)
SELECT (place >> 32)::INTEGER AS piece, id FROM step WHERE done ORDER BY place
"""
#: Bytes from which that is faster than joining one pair a round.
LONG_PIECE = 4000

#: The connection has one thread, which keeps the inner order while it aggregates.
DECODE = """
SELECT doc, string_agg(bytes, '') AS bytes
FROM (SELECT t.doc, v.bytes FROM tokens t JOIN vocabulary v ON v.id = t.id ORDER BY t.pos)
GROUP BY doc
"""


def read_ranks(path: str) -> list[tuple[bytes, int]]:
    """Tokens and ranks of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return [(base64.b64decode(token), int(rank)) for token, rank in map(bytes.split, lines)]


class SqlBpe:
    """Encoder and decoder of one task; pieces met before are looked up.

    At most `cache_pieces` encodings are remembered between batches, so memory
    does not grow with the partition.
    """

    def __init__(self, ranks: list[tuple[bytes, int]], pattern: str = SPLIT_PATTERN, cache_pieces: int = 250_000):
        self.ids = dict(ranks)
        self.split = regex.compile(pattern).findall
        self.cache_pieces = cache_pieces
        self.db = duckdb.connect(config={"threads": 1})
        vocabulary = pa.table(
            {"id": pa.array([r for _, r in ranks], pa.int32()), "bytes": [t.decode("latin-1") for t, _ in ranks]}
        )
        self.byte_ids = np.array([self.ids.get(bytes([b]), -1) for b in range(256)], dtype=np.int32)
        self._create("vocabulary", vocabulary)
        self.has_merges = False
        self.reach = 2 * max(map(len, self.ids))
        self._forget()

    def _create(self, name: str, table: pa.Table) -> None:
        self.db.register("given", table)
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _create_merges(self) -> None:
        """The pairs of tokens that join to a token; a task that only decodes has no need of them."""
        ids = self.ids
        pairs, joined = array("q"), array("i")
        for token, rank in ids.items():
            for i in range(1, len(token)):
                if token[:i] in ids and token[i:] in ids:
                    pairs.append(ids[token[:i]] << 32 | ids[token[i:]])
                    joined.append(rank)
        self._create("merges", pa.table({"pair": np.frombuffer(pairs, np.int64), "id": np.frombuffer(joined, np.int32)}))
        self.has_merges = True

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.lengths = np.zeros(0, dtype=np.int64)
        self.tokens = np.zeros(0, dtype=np.int32)

    def _learn(self, new: list[str]) -> None:
        """Encode pieces not met before and append them to the lookup arrays."""
        if not self.has_merges:
            self._create_merges()
        encoded = [piece.encode("utf-8", "surrogatepass") for piece in new]
        whole = np.array([self.ids.get(piece, -1) for piece in encoded], dtype=np.int32)
        lengths = np.where(whole >= 0, 1, 0).astype(np.int64)
        owner, ids = np.flatnonzero(whole >= 0), whole[whole >= 0]
        sizes = np.array([len(piece) for piece in encoded])
        for some, query in ((sizes < LONG_PIECE, ENCODE_NEW_PIECES), (sizes >= LONG_PIECE, ENCODE_LONG_PIECES.format(reach=self.reach))):
            rest = np.flatnonzero((whole < 0) & some)
            if not len(rest):
                continue
            own = sizes[rest]
            symbols = pa.table(
                {
                    "piece": np.repeat(rest.astype(np.int32), own),
                    "pos": (np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)).astype(np.int32),
                    "id": self.byte_ids[np.frombuffer(b"".join(encoded[i] for i in rest), dtype=np.uint8)],
                }
            )
            self.db.register("symbols", symbols)
            merged = self.db.execute(query).fetchnumpy()
            self.db.unregister("symbols")
            lengths += np.bincount(merged["piece"], minlength=len(new))
            owner, ids = np.concatenate([owner, merged["piece"]]), np.concatenate([ids, merged["id"]])
        ids = ids[np.argsort(owner, kind="stable")]
        self.known.update(zip(new, range(len(self.lengths), len(self.lengths) + len(new)), strict=True))
        self.lengths = np.concatenate([self.lengths, lengths])
        self.tokens = np.concatenate([self.tokens, ids.astype(np.int32)])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and where each text's ids end."""
        pieces = [self.split(text) if text else [] for text in texts]
        if len(self.known) > self.cache_pieces:
            self._forget()
        if new := list(set().union(*pieces).difference(self.known)):
            self._learn(new)
        ends = np.cumsum([len(p) for p in pieces])
        rows = np.fromiter(map(self.known.__getitem__, chain.from_iterable(pieces)), dtype=np.int64, count=int(ends[-1]) if len(ends) else 0)
        lengths = self.lengths[rows]
        starts = (np.cumsum(self.lengths) - self.lengths)[rows]
        total = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.tokens[np.arange(total[-1]) + np.repeat(starts - total[:-1], lengths)]
        return ids, total[ends] if len(ends) else np.zeros(0, dtype=np.int64)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Bytes of each text whose ids lie one after another in `ids`."""
        sizes = np.diff(ends, prepend=0)
        tokens = pa.table(
            {"doc": np.repeat(np.arange(len(ends), dtype=np.int32), sizes), "pos": np.arange(len(ids), dtype=np.int64), "id": ids}
        )
        self.db.register("tokens", tokens)
        rows = self.db.execute(DECODE).fetchall()
        self.db.unregister("tokens")
        found = dict(rows)
        return [found.get(i, "").encode("latin-1") for i in range(len(ends))]


def _slices(texts: pa.Array, characters: int) -> Iterator[list[str | None]]:
    """Runs of texts of about `characters` each, so that memory follows neither rows nor batch sizes."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py())
        size += len(part[-1] or "")
        if size >= characters:
            yield part
            part, size = [], 0
    if part:
        yield part


def encode_documents(
    docs: DataFrame,
    rank_file: str,
    text: str = "text",
    ids: str = "token_ids",
    pattern: str = SPLIT_PATTERN,
    decoded: str | None = None,
) -> DataFrame:
    """`docs` with the token ids of each text as an array column `ids`.

    With `decoded`, a column of that name holds the text that the ids stand for,
    decoded in the same task.
    """
    ranks = read_ranks(rank_file)
    made = [StructField(ids, ArrayType(IntegerType(), False)), *([StructField(decoded, StringType())] if decoded else [])]
    schema = StructType([*(f for f in docs.schema if f.name not in (ids, decoded)), *made])

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = SqlBpe(ranks, pattern)
        for batch in batches:
            at = 0
            kept = [i for i, name in enumerate(batch.schema.names) if name not in (ids, decoded)]
            for part in _slices(batch.column(batch.schema.get_field_index(text)), 2_000_000):
                found, ends = bpe.encode(part)
                rows = batch.slice(at, len(part))
                at += len(part)
                columns = [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(found, pa.int32()))]
                if decoded:
                    columns.append(pa.array([b.decode("utf-8", "replace") for b in bpe.decode(found, ends)], pa.string()))
                yield pa.RecordBatch.from_arrays([*(rows.column(i) for i in kept), *columns], names=schema.names)
            pa.default_memory_pool().release_unused()

    return docs.mapInArrow(task, schema)


def decode_documents(docs: DataFrame, rank_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """`docs` with the text that its token ids stand for, as column `text`."""
    ranks = read_ranks(rank_file)
    schema = StructType([*(f for f in docs.schema if f.name != text), StructField(text, StringType())])

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = SqlBpe(ranks)
        for batch in batches:
            lists, decoded = batch.column(batch.schema.get_field_index(ids)), []
            sizes = pa.compute.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
            # About a million ids at a time, so that memory does not follow batch sizes.
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // 1_000_000)) + 1
            for first, last in zip([0, *cuts], [*cuts, len(lists)], strict=True):
                decoded += bpe.decode(lists.slice(first, last - first).flatten().to_numpy(), np.cumsum(sizes[first:last]))
            kept = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != text]
            names = [name for name in batch.schema.names if name != text]
            texts = pa.array([b.decode("utf-8", "replace") for b in decoded], pa.string())
            yield pa.RecordBatch.from_arrays([*kept, texts], names=[*names, text])
            pa.default_memory_pool().release_unused()

    return docs.mapInArrow(task, schema)


def round_trip_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per document: token count, digest of its ids, and digest of the bytes decoded from them.

    Encodes and decodes in the same task, so neither ids nor texts leave it.
    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one
    space), decoded_sha256.
    """
    ranks = read_ranks(rank_file)

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = SqlBpe(ranks)
        decimal = np.array([str(i) for i in range(max(rank for _, rank in ranks) + 1)], dtype=object)
        for batch in batches:
            counts, id_digests, text_digests = [], [], []
            for part in _slices(batch.column(1), 2_000_000):
                ids, ends = bpe.encode(part)
                starts = np.concatenate([[0], ends[:-1]])
                counts += (ends - starts).tolist()
                id_digests += [hashlib.sha256(" ".join(decimal[ids[a:b]]).encode()).hexdigest() for a, b in zip(starts, ends, strict=True)]
                text_digests += [hashlib.sha256(b).hexdigest() for b in bpe.decode(ids, ends)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()), pa.array(text_digests, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        task, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a rank file in a tokenizer folder (default: the one TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
