"""Text quality by weak supervision: rules vote, and their accuracies are learnt.

Each rule looks at the measures of one text and votes for good (1), for bad
(-1), or abstains (0).  Expectation-maximisation over the votes of the whole
corpus estimates how often each rule is right and how common good texts are;
a text's posterior probability of being good replaces the demand that it pass
every rule.  There are at most 3 ** rules different sets of votes, so the
corpus is counted by votes and only these counts reach the driver.

Nulls and odd rows: a null text measures like an empty one: no words, every
rule abstains, and its probability is the share of good texts.  An empty table
gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convolens.llm.words import packed, text_bytes, unpacked
from convolens.session import scratch_folder

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals"]
SYMBOLS = b"#*$%&|<>"


def repeated_words(words: list[bytes], length: int = 3) -> int:
    """Words inside runs of `length` words found twice or more."""
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(word, len(codes)) for word in words), dtype=np.int64, count=len(words))
    if len(words) <= length:
        return 0
    runs = ids[: len(ids) - length + 1]
    for i in range(1, length):
        # Renumbered after each word, so that products stay small for any vocabulary.
        runs = np.unique(runs * len(codes) + ids[i : len(ids) - length + 1 + i], return_inverse=True)[1]
    starts = np.flatnonzero(np.bincount(runs)[runs] > 1)
    inside = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + length, -1)
    return int((np.cumsum(inside) > 0).sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The MEASURES of one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    gaps = counts[32] + counts[9:14].sum()
    repeats = repeated_words(words)
    capitals = counts[65:91].sum()
    return (
        len(words),
        int(counts.sum() - counts[128:192].sum() - gaps),
        int(counts[list(SYMBOLS)].sum()),
        len(lines) - len(set(lines)),
        repeats,
        len(lines),
        int(capitals + counts[97:123].sum() + counts[192:].sum()),
        int(capitals),
    )


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` in a struct `given` (without `text`) and the measures of each text."""
    rows = docs.select(packed(docs, text).alias("given"), text_bytes(text).alias("text"))
    schema = rows.select("given", *(F.lit(0).cast("long").alias(name) for name in MEASURES)).schema

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([measure(value.as_py()) for value in batch.column(1)], dtype=np.int64).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(column) for column in found.T)], names=["given", *MEASURES])

    return rows.mapInArrow(task, schema)


def vote(value: Column, good: Column, bad: Column) -> Column:
    """1, -1 or 0, and 0 wherever the value is null."""
    return F.when(value.isNull(), 0).when(good, 1).when(bad, -1).otherwise(0)


def default_rules() -> dict[str, Column]:
    """Rules on shares of words, letters and lines, with room to abstain between good and bad."""
    length = F.try_divide("word_chars", "n_words")
    symbols = F.try_divide("n_symbols", "n_words")
    letters = F.try_divide("n_letters", "word_chars")
    capitals = F.try_divide("n_capitals", "n_letters")
    lines = F.try_divide("n_dup_lines", "n_lines")
    repeats = F.try_divide("n_repeat_words", "n_words")
    return {
        "word_length": vote(length, length.between(3, 10), ~length.between(2, 15)),
        "symbols": vote(symbols, symbols < 0.02, symbols > 0.1),
        "symbol_words": vote(symbols, symbols < 0.05, symbols > 0.3),
        "letters": vote(letters, letters > 0.85, letters < 0.7),
        "capitals": vote(capitals, capitals < 0.2, capitals > 0.4),
        "lines": vote(lines, lines < 0.1, lines > 0.3),
        "repeats": vote(repeats, repeats < 0.15, repeats > 0.3),
    }


def learn_accuracies(votes: np.ndarray, counts: np.ndarray, rounds: int = 500) -> tuple[float, np.ndarray, np.ndarray]:
    """Share of good texts, and how often each rule (column) votes good on good and on bad texts.

    From vote rows and their counts.  A rule never counts as voting good more
    often on bad texts than on good ones, which fixes which class is which.
    """
    prior, on_good, on_bad = 0.8, np.full(votes.shape[1], 0.95), np.full(votes.shape[1], 0.5)
    for _ in range(rounds):
        good = posterior(votes, prior, on_good, on_bad)
        new = []
        # Ten texts' worth of the starting rates steady the rules that hardly ever vote.
        for share, start in ((good, 0.95), (1 - good, 0.5)):
            weight = (counts * share)[:, None]
            new.append(((weight * (votes > 0)).sum(axis=0) + 10 * start) / ((weight * (votes != 0)).sum(axis=0) + 10))
        new[1] = np.minimum(new[1], new[0])
        change = max(np.abs(new[0] - on_good).max(), np.abs(new[1] - on_bad).max())
        on_good, on_bad = new
        prior = float((counts @ good + 8) / (counts.sum() + 10))
        if change < 1e-9:
            break
    return prior, on_good, on_bad


def vote_odds(on_good: np.ndarray, on_bad: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of good that each rule's good vote and its bad vote carry."""
    return np.log(on_good / on_bad), np.log((1 - on_good) / (1 - on_bad))


def posterior(votes: np.ndarray, prior: float, on_good: np.ndarray, on_bad: np.ndarray) -> np.ndarray:
    """Probability of good for each row of votes."""
    up, down = vote_odds(on_good, on_bad)
    odds = np.log(prior / (1 - prior)) + (votes > 0) @ up + (votes < 0) @ down
    return 1 / (1 + np.exp(-odds))


def quality(docs: DataFrame, text: str = "text", rules: dict[str, Column] | None = None) -> DataFrame:
    """`docs` without `text`, with its measures, each rule's vote and the probability `good`."""
    rules = rules or default_rules()
    folder = scratch_folder(docs.sparkSession, "measures")
    voted = measured(docs, text).withColumn("votes", F.array(*(rule.cast("int") for rule in rules.values())))
    voted.write.parquet(folder)
    voted = docs.sparkSession.read.parquet(folder)
    sets = voted.groupBy("votes").count().collect()
    votes = np.array([row["votes"] for row in sets], dtype=np.int64).reshape(-1, len(rules))
    prior, *rates = learn_accuracies(votes, np.array([row["count"] for row in sets], dtype=np.float64))
    odds = F.lit(float(np.log(prior / (1 - prior))))
    for i, (up, down) in enumerate(zip(*vote_odds(*rates), strict=True)):
        odds = odds + F.when(F.col("votes")[i] > 0, float(up)).when(F.col("votes")[i] < 0, float(down)).otherwise(0.0)
    made = {name: F.col(name) for name in MEASURES} | {f"vote_{name}": F.col("votes")[i] for i, name in enumerate(rules)}
    rest = docs.drop(text)
    return voted.select(*unpacked(rest, "given", made | {"good": 1 / (1 + F.exp(-odds))}))
