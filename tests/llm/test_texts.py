"""Operators on documents against brute force, and on odd rows."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from convolens.llm import bpe, classifier, language, mixing, rules, sharding, simhash, substrings
from convolens.session import ensure_checkpoint_dir


def text_of(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def test_repeated_passages_match_brute_force(documents):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    passage = text_of(rng, words, 30)
    rows = [(i, f"{text_of(rng, words, rng.randrange(0, 60))} {passage if i % 3 else ''} {text_of(rng, words, 9)}", "en", "s") for i in range(40)]
    rows += [(50, "again and " * 40, "en", "s"), (51, rows[3][1], "en", "s"), (52, "x " * 19, "en", "s"), (53, "x " * 45, "en", "s")]
    first = {}
    for i, text, *_ in rows:
        w = text.split()
        for k in range(len(w) - 19):
            first.setdefault(tuple(w[k : k + 20]), (i, k))
    found = {r.doc_id: r for r in substrings.remove_repeats(documents(rows)).collect()}
    for i, text, *_ in rows:
        w = text.split()
        gone = set()
        for k in range(len(w) - 19):
            if first[tuple(w[k : k + 20])] < (i, k):
                gone |= set(range(k, k + 20))
        assert found[i].text.split() == [x for k, x in enumerate(w) if k not in gone]
        assert (found[i].n_words, found[i].n_removed) == (len(w), len(gone))


def test_sentences_repeated_in_one_document_stay_once(documents):
    sentences = {n: " ".join(f"s{n}w{i}" for i in range(n)) for n in range(1, 22)}
    rows = [(n, " ".join([sentence] * (20 // n + 3)), "en", "s") for n, sentence in sentences.items()]
    found = {r.doc_id: r.text.split() for r in substrings.remove_repeats(documents(rows)).collect()}
    assert found == {n: sentence.split() for n, sentence in sentences.items()}


def test_fingerprints_and_groups_match_brute_force(documents):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(500)]
    rows = []
    for i in range(25):
        base = text_of(rng, words, 300).split()
        rows.append((3 * i, " ".join(base), "en", "s"))
        for j in (1, 2):
            base[rng.randrange(300)] = "CHANGED"
            rows.append((3 * i + j, " ".join(base), "en", "s"))
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(documents(rows)).collect()}
    marks = {}
    for i, text, *_ in rows:
        w = text.lower().split()
        h = [xxhash.xxh64_intdigest(" ".join(w[k : k + 3]), 42) for k in range(len(w) - 2)]
        marks[i] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
        assert found[i].fp & (2**64 - 1) == marks[i]
    group = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            group[a] = min(group[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 3)
    assert {i: r.component_id for i, r in found.items()} == group
    assert len(set(group.values())) < len(rows)


def test_tree_cells_lose_no_link(spark):
    rng = random.Random(3)
    values = {0}
    while len(values) < 60:
        values.add(rng.choice(sorted(values)) ^ 1 << rng.randrange(63))
    distinct = spark.createDataFrame([(v,) for v in values], "fp long")
    pairs = simhash.fingerprint_links(distinct, tree_size=7).collect()
    top = {v: v for v in values}
    for _ in values:
        for a, b in pairs:
            top[a] = top[b] = min(top[a], top[b])
    assert set(top.values()) == {0}


def test_mix_meets_targets_and_repeats_itself(documents):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randrange(1, 80), "en", rng.choice(["a", "b", "c", "d", None])) for i in range(800)]
    docs = documents(rows)
    mixed = mixing.mix_sizes(docs).collect()
    assert sorted(map(tuple, mixed)) == sorted(map(tuple, mixing.mix_sizes(docs).collect()))
    assert max(r.copies for r in mixed) <= 3
    for size, target in {(r.source_size, r.target) for r in mixed}:
        taken = sum(r.size * r.copies for r in mixed if r.source_size == size)
        assert abs(taken - target) <= 0.02 * target
    assert sum({r.source_size: r.target for r in mixed}.values()) == pytest.approx(sum(r.size for r in mixed))
    assert mixing.mix_documents(docs).count() == sum(r.copies for r in mixed)


def test_mix_meets_targets_beside_a_very_long_document(spark):
    ensure_checkpoint_dir(spark)
    docs = spark.range(40 * 501).selectExpr("id as doc_id", "cast(id % 40 as string) as source", "if(id < 40, 20000L, 200L) as size")
    targets = spark.range(40).selectExpr("cast(id as string) as source", "120000L as source_size", "48000D as target")
    taken = mixing.copies_of(docs, targets).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("words")).collect()
    assert len(taken) == 40 and all(abs(r.words - 48_000) <= 200 for r in taken)


def test_targets_above_the_limit_are_shared_again(spark):
    sizes = spark.createDataFrame([("a", 10, 8), ("b", 100, 1), ("c", 100, 1)], "source string, source_size long, w int")
    found = {r.source: r.target for r in mixing.source_targets(sizes, F.col("w")).collect()}
    assert found == pytest.approx({"a": 30, "b": 90, "c": 90})


def test_shards_are_even_and_slots_have_no_gap(documents):
    rows = [(i, f"t{i}", "en", "s") for i in range(103)]
    placed = sharding.shuffle_into_shards(documents(rows).repartition(5), 10).collect()
    assert sorted(r.doc_id for r in placed) == list(range(103))
    by = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(10)}
    assert all(slots == list(range(len(slots))) and len(slots) in (10, 11) for slots in by.values())


def test_communication_matrix_keeps_both_margins():
    matrix = sharding.communication_matrix([5, 0, 1000, 37], 7)
    assert matrix.sum(axis=1).tolist() == [5, 0, 1000, 37]
    assert set(matrix.sum(axis=0)) == {148, 149}


def test_rules_keep_clean_texts_and_reject_noise(documents):
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("house", "river", "stone", "green") for b in ("s", "ed", "ing", "er", "ly", "est")]
    clean = [(i, text_of(rng, words, 120), "en", "s") for i in range(150)]
    noise = [(1000 + i, " ".join(f"{rng.randrange(999)}%%% $$$ |" for _ in range(60)), "en", "s") for i in range(30)]
    judged = {r.doc_id: r.good for r in rules.quality(documents(clean + noise)).collect()}
    assert all((good > 0.5) == (i < 1000) for i, good in judged.items())


def test_measures_of_a_text():
    text = "one two three\none two three\n\n# né\n".encode()
    assert dict(zip(rules.MEASURES, rules.measure(text), strict=True)) == {
        "n_words": 8, "word_chars": 25, "n_symbols": 1, "n_dup_lines": 1, "n_repeat_words": 6, "n_lines": 3, "n_letters": 24, "n_capitals": 0,
    }


def test_tokens_equal_the_tokenizer_library(documents, odd_rows):
    path = bpe.rank_file()
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=dict(bpe.read_ranks(path)), special_tokens={})
    rows = odd_rows + [(9, "it's 12345  \n\n  ok?! ÀÉ 漢字 😀 <|endoftext|>" + "a" * 300, "en", "s")]
    encoded = bpe.encode_documents(documents(rows), path)
    back = bpe.decode_documents(encoded, path).collect()
    assert len(back) == len(rows)
    for row in back:
        assert list(row.token_ids) == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "")
    digests = {r.doc_id: r for r in bpe.round_trip_digests(documents(rows), path).collect()}
    ids = library.encode_ordinary(rows[-1][1])
    assert digests[9].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert digests[9].decoded_sha256 == hashlib.sha256(rows[-1][1].encode()).hexdigest()


def test_language_of_texts_held_out(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    may = F.crc32(F.col("doc_id").cast("string")) % 4 != 2
    held = language.identify(docs, may_teach=may).where(~may)
    assert held.where("lang_pred = lang").count() >= 0.95 * held.count()


def test_small_language_beside_one_of_many_byte_runs(documents):
    # Made-up languages: one of random letters, the other of a single sentence.
    rng = random.Random(6)
    rows = [(i, "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", k=50_000)), "large", "s") for i in range(10)]
    rows.append((10, "the quick brown fox jumps over a lazy dog", "small", "s"))
    found = {r.doc_id: r.lang_pred for r in language.identify(documents(rows)).collect()}
    assert found == {i: lang for i, _, lang, _ in rows}


def test_classifier_on_labels_held_out(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = classifier.score_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels.where("doc_id % 4 != 0"))
    truth = labels.where("doc_id % 4 = 0").withColumn("good", (F.col("quality") == 1) & (F.col("toxic") == 0))
    held = scored.join(truth, "doc_id").groupBy("good").agg(F.avg((F.col("p_good") >= 0.5).cast("int")).alias("kept"))
    kept = {r.good: r.kept for r in held.collect()}
    assert kept[True] >= 0.97 and kept[False] <= 0.25


def operators(spark, docs):
    labels = spark.createDataFrame([(1, 1, 0), (None, 0, None), (1, None, 1)], "doc_id long, quality int, toxic int")
    return {
        "passages": substrings.remove_repeats(docs),
        "groups": simhash.near_duplicate_groups(docs),
        "mix": mixing.mix_sizes(docs),
        "shards": sharding.shuffle_into_shards(docs, 3),
        "rules": rules.quality(docs),
        "tokens": bpe.encode_documents(docs, bpe.rank_file()),
        "language": language.identify(docs),
        "classifier": classifier.score_quality(docs, labels),
    }


def test_odd_rows_all_come_back(spark, documents, odd_rows):
    docs = documents(odd_rows)
    for name, found in operators(spark, docs).items():
        assert found.count() == len(odd_rows), name
        if name not in ("groups", "mix"):
            extra = found.select("doc", "given", "_doc", "key").distinct().collect()
            assert [tuple(r) for r in extra] == [("x", 1, 2, "k")], name
    kept = simhash.drop_near_duplicates(docs).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept) == [(False, i) for i in (1, 3, 6, 7)] + [(True, 0)]
    assert {r.text for r in substrings.remove_repeats(docs).where("doc_id = 3").collect()} == {None}


def test_empty_table(spark, documents):
    docs = documents([(1, "a", "en", "s")]).where("false")
    for name, found in operators(spark, docs).items():
        assert found.count() == 0, name
    assert mixing.mix_documents(docs).count() == simhash.drop_near_duplicates(docs).count() == 0


def test_words_without_end_encode_like_the_library():
    """Made-up words long enough for many joins a round, beside short ones."""
    ranks = bpe.read_ranks(bpe.rank_file())
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=dict(ranks), special_tokens={})
    draw = random.Random(6)
    texts = ["".join(draw.choices(letters, k=bpe.LONG_PIECE + 50)) for letters in ("etaoinshr", "aé", "-=*#_")]
    texts = [texts[0], "short words", texts[1] + " " + texts[2], None]
    ids, ends = bpe.SqlBpe(ranks).encode(texts)
    assert [own.tolist() for own in np.split(ids, ends[:-1])] == [library.encode(text or "") for text in texts]
