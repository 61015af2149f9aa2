"""Sentence pieces equal those of the sentencepiece library and decode to the same texts."""

import random

import pytest
import sentencepiece

from convolens.llm import pieces


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=pieces.model_file())


def test_merges_equal_the_library(library):
    encoder = pieces.PieceEncoder(pieces.read_model(pieces.model_file()), remembered=50)
    draw = random.Random(5)
    # Made-up texts: runs of spaces, space marks, control and joined characters, and one word of 40,000 letters.
    texts = ["".join(draw.choices("aeth ▁ñ😀́​क.,\n\t\0", k=draw.randrange(80))) for _ in range(400)]
    texts += ["", " ", "   a  b ", "<s> </s> <0x0A> <unk>", "".join(draw.choices("abcdeft", k=40_000))]
    for part in (texts[:200], texts[200:]):
        found, agrees = encoder.encode(part)
        assert [own.tolist() for own in found] == library.encode(part) and all(agrees)


def test_a_word_that_the_library_encodes_otherwise_is_told():
    encoder = pieces.PieceEncoder(pieces.read_model(pieces.model_file()))
    encoder.pair_values[:] = pieces.NOTHING
    assert encoder.encode(["the word", "\n", ""])[1] == [False, True, True]


def test_documents_keep_rows_and_columns(spark, documents, odd_rows, library):
    docs = documents(odd_rows).withColumnRenamed("given", "agrees").withColumnRenamed("doc", "decoded")
    encoded = pieces.encode_documents(docs, pieces.model_file())
    rows = pieces.decode_documents(encoded, pieces.model_file()).collect()
    assert sorted((str(r.doc_id), r.text or "", str(r.lang)) for r in rows) == sorted((str(i), t or "", str(lang)) for i, t, lang, _ in odd_rows)
    for row in rows:
        assert row.piece_ids == library.encode(row.text or "") and row.agrees is True
        assert row.decoded == library.decode(row.piece_ids)
    assert pieces.decode_documents(encoded.where("false"), pieces.model_file()).collect() == []


def test_words_of_every_length_equal_the_library():
    """Made-up words around the length where encoding changes, with signs that no piece holds."""
    draw = random.Random(4)
    letters = "aeinrst" * 4 + "ñé\n\t語𝔘\U0010ffff☃"
    words = ["".join(draw.choices(letters, k=length)) for length in [*range(1, 140), 3000] for _ in range(5)]
    encoder = pieces.PieceEncoder(pieces.read_model(pieces.model_file()))
    found, agrees = encoder.encode([" ".join(words), *words, ""])
    assert all(agrees) and [ids.tolist() for ids in found] == encoder.library.encode([" ".join(words), *words, ""])
    short = [encoder.mark + word for word in words if len(word) < pieces.SHORT]
    assert encoder.merge_all(short) == [encoder.merge(word) for word in short]
