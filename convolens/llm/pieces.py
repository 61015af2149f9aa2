"""SentencePiece encoding and decoding for merge-type vocabularies with byte pieces.

A text starts as one symbol per character.  An agenda holds every adjacent pair
of symbols that together form a piece, best score first and leftmost among
equals; the pair on top is joined and its new neighbours enter the agenda, until
it is empty.  Symbols that are no piece become their UTF-8 bytes.

No piece of such a vocabulary holds a space mark behind another character, so
words never join each other: each is encoded by itself and remembered.  (Where a
vocabulary has such pieces, whole texts are encoded at once.)  Short new words are
encoded together: a round takes the top pair of each word's agenda.

The sentencepiece library prepares the texts and decodes ids.  As a check it also
encodes each word that is new in an Arrow batch: column `agrees` says whether it gave
the same ids for all words of a text.

Nulls: a null text encodes like an empty one, to no id; null ids decode to an
empty text.  Other columns pass through unchanged.  Texts are never cut short.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

SPACE = "▁"
# Entries of the agenda are single numbers, which compare faster than tuples.
ID_BITS, PLACE_BITS = 18, 27
IDS, PLACES = (1 << ID_BITS) - 1, (1 << PLACE_BITS) - 1
#: Stands behind every entry.
NOTHING = np.iinfo(np.int64).max
#: Words up to this length are encoded many at a time; the work of that grows with the square of their length.
SHORT = 64


def model_file(folder: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    """Path of a model in a tokenizer folder (default: the one TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_model(path: str) -> bytes:
    with open(path, "rb") as model:
        return model.read()


class PieceEncoder:
    """Encoder of one task; words met before are looked up.

    Between batches at most `remembered` words are kept, so memory does not grow
    with the partition.
    """

    def __init__(self, model: bytes, remembered: int = 500_000):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [(i, lib.id_to_piece(i)) for i in range(lib.get_piece_size())]
        special = {i for i, _ in pieces if lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i)}
        if any(lib.is_unused(i) for i, _ in pieces) or not any(lib.is_byte(i) for i in special):
            raise ValueError("the vocabulary must have byte pieces and no unused ones")
        self.ids = {piece: i for i, piece in pieces if i not in special}
        self.size = len(pieces)
        # Characters that stand only inside longer pieces are symbols too, with numbers beyond those of the pieces.
        single = sorted(set(chain.from_iterable(self.ids)) - self.ids.keys())
        self.symbols = self.ids | {character: self.size + i for i, character in enumerate(single)}
        self.characters = np.full(sys.maxunicode + 1, -1)
        for symbol, i in self.symbols.items():
            if len(symbol) == 1:
                self.characters[ord(symbol)] = i
        self.pairs = self._pairs()
        self.pair_keys, self.pair_values = np.array(sorted(self.pairs.items()), dtype=np.int64).reshape(-1, 2).T.copy()
        self.byte_ids = np.array([lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        apart = all(SPACE not in piece.lstrip(SPACE) for piece in self.ids)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else "(?s:.+)").findall
        self.mark = lib.normalize("a")[:-1]
        self.remembered = remembered
        self.known: dict[str, list[int]] = {}
        self.differing: set[str] = set()

    def _pairs(self) -> dict[int, int]:
        """What each pair of symbols makes: the rank of its score, room for a place, and the piece."""
        scores = {i: -self.library.get_score(i) for i in self.ids.values()}
        ranks = {score: rank for rank, score in enumerate(sorted(set(scores.values())))}
        symbols, found = self.symbols, {}
        for piece, i in self.ids.items():
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    found[left << ID_BITS | right] = ranks[scores[i]] << ID_BITS + PLACE_BITS | i
        return found

    def forget(self) -> None:
        """Drop what is more than may be remembered."""
        if len(self.known) > self.remembered:
            self.known, self.differing = {}, set()

    def _made(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What neighbouring symbols make, as in `pairs`; NOTHING where they make no piece."""
        wanted = left << ID_BITS | right
        at = np.minimum(np.searchsorted(self.pair_keys, wanted), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == wanted) & (left >= 0) & (right >= 0), self.pair_values[at], NOTHING)

    def merge_all(self, words: list[str]) -> list[list[int]]:
        """Ids of many short words: each round joins the pair on top of every word's agenda."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        owner = np.repeat(np.arange(len(words)), list(map(len, words)))
        place, symbols = np.arange(len(codes)), self.characters[codes]
        agenda = np.full(len(codes), NOTHING)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        agenda[inside] = self._made(symbols[inside], symbols[inside + 1])
        done = []
        while len(owner):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(owner))
            # Rank first, then place; places count from the first row.
            entries = np.where(agenda == NOTHING, NOTHING, (agenda >> ID_BITS + PLACE_BITS << PLACE_BITS) | np.arange(len(owner)))
            top = np.minimum.reduceat(entries, starts)
            going = np.repeat(top != NOTHING, sizes)
            done.append((place[~going], symbols[~going]))
            left = top[top != NOTHING] & PLACES
            symbols[left] = agenda[left] & IDS
            going[left + 1] = False
            moved = np.cumsum(going) - 1
            owner, place, symbols, agenda, left = owner[going], place[going], symbols[going], agenda[going], moved[left]
            # Only the pairs on both sides of a new symbol change.
            for first in (left - 1, left):
                agenda[left] = NOTHING
                near = first[(first >= 0) & (first + 1 < len(owner))]
                near = near[owner[near] == owner[near + 1]]
                agenda[near] = self._made(symbols[near], symbols[near + 1])
        place, symbols = (np.concatenate(column) for column in zip(*done, strict=True))
        order = np.argsort(place)
        place, symbols = place[order], symbols[order]
        # Characters that are no piece become their bytes.
        lone = (symbols < 0) | (symbols >= self.size)
        content = codes[place[lone]].tobytes().decode("utf-32-le")
        widths = np.ones(len(symbols), dtype=np.int64)
        widths[lone] = [len(character.encode()) for character in content]
        ids = np.repeat(symbols, widths)
        ids[np.repeat(lone, widths)] = self.byte_ids[np.frombuffer(content.encode(), dtype=np.uint8)]
        words_of = np.repeat(np.repeat(np.arange(len(words)), list(map(len, words)))[place], widths)
        ends = np.cumsum(np.bincount(words_of, minlength=len(words))).tolist()
        found = ids.tolist()
        return [found[start:end] for start, end in zip([0, *ends], ends, strict=False)]

    def merge(self, word: str) -> list[int]:
        """Ids of one word of any length."""
        size, pairs = len(word), self.pairs
        symbols = [self.symbols.get(character, -1) for character in word]
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        # An entry holds the rank of a joined pair, its place and the piece it makes, in this order.
        agenda = []
        for left in range(size - 1):
            if (joined := pairs.get(symbols[left] << ID_BITS | symbols[left + 1])) is not None:
                agenda.append(joined | left << ID_BITS)
        heapify(agenda)
        while agenda:
            entry = heappop(agenda)
            left = entry >> ID_BITS & PLACES
            right = after[left]
            # A pair whose symbols have joined others since is out of date.
            if right == size or pairs.get(symbols[left] << ID_BITS | symbols[right]) != entry ^ left << ID_BITS:
                continue
            symbols[left] = own = entry & IDS
            symbols[right] = -1
            after[left] = end = after[right]
            if end < size:
                before[end] = left
                if (joined := pairs.get(own << ID_BITS | symbols[end])) is not None:
                    heappush(agenda, joined | left << ID_BITS)
            start = before[left]
            if start >= 0 and (joined := pairs.get(symbols[start] << ID_BITS | own)) is not None:
                heappush(agenda, joined | start << ID_BITS)
        found, at = [], 0
        while at < size:
            if 0 <= symbols[at] < self.size:
                found.append(symbols[at])
            else:
                found += self.byte_ids[list(word[at].encode())].tolist()
            at = after[at]
        return found

    def learn(self, words: list[str]) -> None:
        """Encode new words, and see whether the library does it alike."""
        short = [word for word in words if len(word) <= SHORT]
        for start in range(0, len(short), 50_000):
            part = short[start : start + 50_000]
            self.known.update(zip(part, self.merge_all(part), strict=True))
        self.known.update((word, self.merge(word)) for word in words if len(word) > SHORT)
        # The library puts a space mark in front itself; a word of that alone would become empty.
        checked = [word for word in words if word != self.mark]
        theirs = self.library.encode([word.removeprefix(self.mark) for word in checked], num_threads=1)
        self.differing.update(word for word, ids in zip(checked, theirs, strict=True) if self.known[word] != ids)

    def encode(self, texts: list[str]) -> tuple[list[array], list[bool]]:
        """Ids of each text, and whether the library agrees on its words."""
        parts = [self.words(text) for text in self.library.normalize(texts)]
        self.forget()
        self.learn(list(set().union(*parts).difference(self.known)))
        found = [array("i", chain.from_iterable(map(self.known.__getitem__, words))) for words in parts]
        return found, [self.differing.isdisjoint(words) if self.differing else True for words in parts]


def text_slices(column: pa.Array, characters: int = 2_000_000) -> Iterator[list[str]]:
    """Runs of texts of about `characters` each, so that memory follows neither rows nor batch sizes."""
    part, size = [], 0
    for value in column:
        part.append(value.as_py() or "")
        size += len(part[-1])
        if size >= characters:
            yield part
            part, size = [], 0
    if part:
        yield part


def _with(batch: pa.RecordBatch, made: dict[str, pa.Array]) -> pa.RecordBatch:
    kept = {name: batch.column(i) for i, name in enumerate(batch.schema.names) if name not in made}
    return pa.RecordBatch.from_arrays([*kept.values(), *made.values()], names=[*kept, *made])


def encode_documents(docs: DataFrame, model: str, text: str = "text", ids: str = "piece_ids", agrees: str = "agrees") -> DataFrame:
    """`docs` with the ids of each text as an array column, and whether the library gives the same."""
    content = read_model(model)
    made = [StructField(ids, ArrayType(IntegerType(), False)), StructField(agrees, BooleanType())]
    schema = StructType([*(f for f in docs.schema if f.name not in (ids, agrees)), *made])

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(content)
        for batch in batches:
            at = 0
            for part in text_slices(batch.column(batch.schema.get_field_index(text))):
                found, same = encoder.encode(part)
                ends = np.cumsum([0, *map(len, found)])
                values = np.concatenate([np.frombuffer(own, dtype=np.int32) for own in found])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))
                yield _with(batch.slice(at, len(part)), {ids: lists, agrees: pa.array(same, pa.bool_())})
                at += len(part)

    return docs.mapInArrow(task, schema)


def decode_documents(docs: DataFrame, model: str, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """`docs` with the text that its ids stand for, as column `text`."""
    content = read_model(model)
    schema = StructType([*(f for f in docs.schema if f.name != text), StructField(text, StringType())])

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = sentencepiece.SentencePieceProcessor(model_proto=content)
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index(ids))
            decoded = [library.decode(value.values.to_pylist()) if value.is_valid else "" for value in lists]
            yield _with(batch, {text: pa.array(decoded, pa.string())})

    return docs.mapInArrow(task, schema)
