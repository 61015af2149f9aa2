"""Periodic runs equal those of a search through every period."""

import random

from convolens.llm import periods


def every_run(words, least=6):
    """(start, length, period) of all runs, by comparing each word with the one a period on."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((start, end - start, period) for (start, end), period in found.items()), key=lambda run: (run[0], run[2]))


def made_up_text(draw):
    """Random words with periodic parts, some of which repeat inside a period."""
    words = []
    for _ in range(draw.randrange(5)):
        kinds = draw.choice([2, 3, 1000])
        block = [draw.randrange(kinds) for _ in range(draw.choice([1, 2, 5, 7, 8, 9, 16, 17, 33, 64, 90]))]
        if draw.random() < 0.3:
            block = (block[:3] * len(block))[: len(block)]
        words += (block * 9)[: int(len(block) * draw.uniform(1, 9))]
        words += [draw.randrange(kinds) for _ in range(draw.randrange(40))]
    return [str(word).encode() for word in words]


def test_runs_equal_every_run():
    draw = random.Random(11)
    for _ in range(150):
        texts = [made_up_text(draw) for _ in range(draw.randrange(1, 6))]
        for words, found in zip(texts, periods.find_in_texts(texts, 6), strict=True):
            assert [tuple(run) for run in found.tolist()] == every_run(words)


def test_documents_keep_rows_and_columns(spark, documents, odd_rows):
    repeated = " ".join(["on and on we go"] * 5) + " then  stop"
    docs = documents([*odd_rows, (8, repeated, "en", "s1")]).withColumnRenamed("key", "runs").withColumnRenamed("given", "content")
    rows = periods.find_runs(docs).collect()
    assert len(rows) == len(odd_rows) + 1 and docs.columns == rows[0].__fields__[: len(docs.columns)]
    for row in rows:
        words = (row.text or "").encode().split()
        if len(words) < 5000:
            assert [tuple(run) for run in row.runs] == every_run(words)
        assert (row.collapsed is None) == (row.text is None)
    last = next(row for row in rows if row.doc_id == 8)
    assert last.collapsed == "on and on we go then stop" and last.text == repeated
    longest = next(row for row in rows if row.doc_id == 6)
    assert [tuple(run) for run in longest.runs] == [(0, 30_000, 700)] and len(longest.collapsed.split()) == 700
    assert periods.find_runs(docs.where("false")).collect() == []
