"""Stages of the corpus pipeline."""

import random

import pytest

import corpus_pipeline


@pytest.fixture()
def folder(spark, documents, scratch):
    """Writes documents (ids from 0) and labels as a folder of tables."""

    def make(rows, labels=()):
        documents(rows).withColumnsRenamed({"key": "p_good", "given": "n_words", "_doc": "n_removed", "doc": "token"}).write.parquet(f"{scratch}/documents.parquet")
        spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
        return scratch

    return make


def test_last_stage_gives_the_text_back(spark, documents, odd_rows):
    docs = documents([(i, *row[1:]) for i, row in enumerate(odd_rows)])
    found = {r.doc_id: r for r in corpus_pipeline.encode(spark, docs, "").collect()}
    assert {i: r.decoded for i, r in found.items()} == {i: row[1] or "" for i, row in enumerate(odd_rows)}
    assert all(bool(r.token_ids) == bool(r.decoded) for r in found.values())


def test_each_stage_keeps_columns_of_odd_rows(spark, odd_rows, folder):
    tables = folder(odd_rows)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
        # Columns that happen to be named like a measure stay as given.
        assert {(r.p_good, r.n_words, r.n_removed, r.token) for r in kept.collect()} <= {("k", 1, 2, "x")}


def test_all_stages_over_odd_rows_and_an_empty_table(spark, odd_rows, folder):
    found = corpus_pipeline.run(spark, folder(odd_rows)).collect()
    # Without labels none is rejected; one text is a copy, and three hold no word and are one group.
    assert {r.doc_id for r in found} <= {row[0] for row in odd_rows}
    assert any(r.doc_id == 6 for r in found)


def test_no_documents(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).collect() == []


def test_rare_bad_labels_teach(spark, folder):
    # Made-up prose and, in one text of 400, a made-up insult.
    draw = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    rows, labels = [], []
    for i in range(12_000):
        bad = i % 400 == 0
        rows.append((i, " ".join(draw.choices(words, k=30) + ["insultword", "slurword"] * bad), "en", "s"))
        labels.append((i, 1, int(bad)))
    tables = folder(rows, labels)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = {r.doc_id for r in corpus_pipeline.keep_useful(spark, docs, tables).select("doc_id").collect()}
    assert sum(i % 400 == 0 for i in kept) <= 1 and len(kept) > 11_800
