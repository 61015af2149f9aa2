"""Text quality by co-training on two views of a document.

One classifier sees the content (which words and signs occur), the other only
metadata (source, language, size and layout).  Both start from labelled
documents.  In each round each of them labels the unlabelled documents it is
surest of, and the other one learns from these.  Labelled documents kept aside
calibrate both, in each round too: metadata cannot show that a text is toxic, and
must not be sure that such a text is good.  A last logistic model weighs the two.

Training uses a bounded sample, chosen by a hash of the id: about `labelled`
documents with a label and `unlabelled` without one.  The rarer label gets up to half
of the places, so few bad documents among very many are all learnt from; the odds are
then set back to the true shares.  Every document is scored, on its whole text.

Nulls and odd rows: a null text is an empty one; a null source or language is a
value of its own.  Of several labels for one id the worst counts; null ids and
null labels teach nothing.  With fewer than ten good or ten bad labelled documents
nothing can be learnt: every document scores the share of good ones (1 without any
label).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convolens.llm.words import in_pieces, packed, text_bytes, unpacked

#: Runs of letters (with bytes beyond ASCII), or of signs.
TOKEN = rb"[a-z\x80-\xff]+|[^a-z0-9\s\x80-\xff]+"
#: Bytes of a word's start.
START = 6
MIN_DOCUMENTS = 5
SIGNIFICANT = 4.0
MOST_SHARE = 0.1


def hashed(facts: Iterable[bytes]) -> np.ndarray:
    """Distinct facts as 64-bit hashes, so that a sample of texts stays small."""
    return np.array([xxhash.xxh3_64_intdigest(fact) for fact in set(facts)], dtype=np.uint64).view(np.int64)


def content_features(text: bytes) -> np.ndarray:
    """Words and signs that occur, starts of long words, and how much of the text repeats its commonest word.

    Starts stand for the forms of a word that are too rare to be learnt one by one.
    """
    counts = Counter(re.findall(TOKEN, text.lower()))
    starts = {word[:START] + b"-" for word in counts if len(word) > START}
    uses = [count for word, count in counts.items() if word[:1].isalpha() or word[0] >= 128]
    repeats = (max(uses) - 1) / sum(uses) if uses else 0
    return hashed([*counts, *starts, b"repeats=%d" % round(5 * repeats)])


def metadata_features(text: bytes, source: str | None, lang: str | None) -> np.ndarray:
    """Source, language, and size and layout in coarse steps."""
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    size = max(len(text), 1)
    lower, capitals = int(counts[97:123].sum()), int(counts[65:91].sum())
    signs = size - int(counts[128:].sum()) - lower - capitals - int(counts[48:58].sum() + counts[32] + counts[9:14].sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    shares = {
        "capitals": capitals / max(lower + capitals, 1),
        "signs": signs / size,
        "digits": int(counts[48:58].sum()) / size,
        "gaps": int(counts[32]) / size,
        "repeated": 1 - len(set(lines)) / max(len(lines), 1),
    }
    facts = [f"source={source}", f"lang={lang}", f"size={size.bit_length()}", f"lines={len(lines).bit_length()}"]
    facts += [f"{name}={round(20 * share)}" for name, share in shares.items()]
    return hashed(fact.encode() for fact in facts)


def sigmoid(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


class Linear(NamedTuple):
    """Log odds of good: a constant plus the weights of the features present."""

    bias: float
    features: np.ndarray
    weights: np.ndarray

    def odds(self, found: np.ndarray) -> float:
        if not len(self.features):
            return self.bias
        place = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
        return self.bias + float(self.weights[place[self.features[place] == found]].sum())


def train(features: list[np.ndarray], good: np.ndarray, steps: int = 400) -> Linear:
    """Logistic regression on features that go with the label far more than by chance."""
    rows = np.repeat(np.arange(len(features)), [len(own) for own in features])
    index, columns = np.unique(np.concatenate(features), return_inverse=True)
    there = np.bincount(columns, minlength=len(index))
    share = good.mean()
    there_good = np.bincount(columns, weights=good[rows], minlength=len(index))
    surplus = there_good - there * share
    # Words of many good texts tell how long a text is, not how good.
    usual = there_good > MOST_SHARE * good.sum()
    strong = np.flatnonzero(~usual & (there >= MIN_DOCUMENTS) & (np.abs(surplus) >= SIGNIFICANT * np.sqrt(there * share * (1 - share))))
    place = np.full(len(index), -1)
    place[strong] = np.arange(len(strong))
    used = place[columns] >= 0
    rows, columns = rows[used], place[columns[used]]
    weights, bias = np.zeros(len(strong)), float(np.log(share / (1 - share)))
    moments = np.zeros((2, len(strong) + 1))
    for step in range(1, steps + 1):
        error = sigmoid(bias + np.bincount(rows, weights=weights[columns], minlength=len(good))) - good
        slope = np.append(np.bincount(columns, weights=error[rows], minlength=len(strong)) + 0.1 * weights, error.sum())
        moments = moments * [[0.9], [0.99]] + [0.1 * slope, 0.01 * slope**2]
        move = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Linear(float(bias), index[strong], weights)


def combine(odds: np.ndarray, good: np.ndarray, steps: int = 100) -> np.ndarray:
    """Constant and weight per column of `odds` of a logistic model, by Newton's method."""
    rows = np.column_stack([np.ones(len(odds)), np.clip(odds, -20, 20)])
    weights = np.append(0.0, np.full(odds.shape[1], 1 / odds.shape[1]))
    for _ in range(steps):
        p = sigmoid(rows @ weights)
        slope = rows.T @ (p - good) + 0.01 * weights
        bend = (rows * (p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(len(weights))
        move = np.linalg.solve(bend, slope)
        weights = weights - move * min(1.0, 2.0 / max(np.abs(move).max(), 1e-12))
    return weights


class CoTrained(NamedTuple):
    """Two views, the calibration of each, and the model that weighs them."""

    views: tuple[Linear, Linear]
    calibrations: np.ndarray
    last: np.ndarray

    def scores(self, views: list[list[np.ndarray]]) -> np.ndarray:
        """Columns: probability of good by content, by metadata, and by both."""
        odds = np.array([[view.odds(own) for own in features] for view, features in zip(self.views, views, strict=True)]).reshape(2, -1).T
        single = self.calibrations[:, 0] + self.calibrations[:, 1] * np.clip(odds, -20, 20)
        both = self.last[0] + np.clip(single, -20, 20) @ self.last[1:]
        return sigmoid(np.column_stack([single, both]))


def co_train(
    views: list[list[np.ndarray]], labels: np.ndarray, rounds: int = 3, sure: float = 0.98, drawn: tuple[float, float] = (1.0, 1.0)
) -> CoTrained:
    """`labels`: 1 good, 0 bad, -1 unknown.  Every fifth labelled document is kept aside to calibrate.

    `drawn` is the share of all bad and of all good labelled documents that is here.
    """
    shift = float(np.log(drawn[0] / drawn[1]))
    known = np.flatnonzero(labels >= 0)
    aside, own = known[::5], np.setdiff1d(known, known[::5])
    unknown = np.flatnonzero(labels < 0)
    borrowed = [np.full(len(labels), -1.0), np.full(len(labels), -1.0)]
    truth = labels[aside].astype(float)
    shares = np.array([(labels[own] == value).sum() / drawn[value] for value in (0, 1)])
    shares /= shares.sum()
    for last in [False] * rounds + [True]:
        models = []
        for features, lent in zip(views, borrowed, strict=True):
            rows = np.concatenate([own, np.flatnonzero(lent >= 0)])
            models.append(train([features[i] for i in rows], np.concatenate([labels[own], lent[lent >= 0]]).astype(float)))
        odds = np.array([[model.odds(features[i]) for i in aside] for model, features in zip(models, views, strict=True)]).T
        calibrations = np.array([combine(odds[:, [view]], truth) for view in (0, 1)]) + [shift, 0]
        if last:
            break
        for view, (constant, slope) in enumerate(calibrations):
            p = sigmoid(constant + slope * np.clip([models[view].odds(views[view][i]) for i in unknown], -20, 20))
            other = borrowed[1 - view]
            other[:] = -1
            # As many of each class as the labels have, the surest first.
            for value, chance in ((1, p), (0, 1 - p)):
                most = max(1, int(len(unknown) * shares[value] / 2))
                first = np.argsort(-chance, kind="stable")[:most]
                other[unknown[first[chance[first] >= sure]]] = value
    weighed = combine(calibrations[:, 0] + calibrations[:, 1] * np.clip(odds, -20, 20), truth)
    return CoTrained(tuple(models), calibrations, weighed + [shift, 0, 0])


def training_sample(
    docs: DataFrame, labels: DataFrame, labelled: int, unlabelled: int
) -> tuple[list[list[np.ndarray]], np.ndarray, tuple[float, float]]:
    """Both views' features and the label of a bounded sample of `docs` (doc, text, source, lang).

    The last value is the share of bad and of good labelled documents that was drawn.
    """
    bad = (F.min("quality") < 1) | (F.max("toxic") > 0)
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.when(bad, 0).when((F.min("quality") >= 1) & (F.max("toxic") <= 0), 1).alias("good"))
    known = known.where("good is not null")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000_000)) / 1_000_000_000
    counts = {0: 0, 1: 0} | {row.good: row["count"] for row in known.groupBy("good").count().collect()}
    # What the rarer label leaves of its half goes to the other one.
    drawn = tuple(min(1.0, (labelled - min(counts[1 - value], labelled // 2)) / max(counts[value], 1)) for value in (0, 1))
    chosen = known.where(draw < F.when(F.col("good") == 1, drawn[1]).otherwise(drawn[0]))
    other = F.pmod(F.xxhash64("doc", F.lit(1)), F.lit(1_000_000)) / 1_000_000
    # The labels drawn number about `labelled`, whatever the size of the corpus.
    rows = docs.join(F.broadcast(chosen), F.col("doc") == F.col("doc_id"), "left").where((F.col("good").isNotNull()) | (other < unlabelled / max(docs.count(), 1)))

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            texts = [text.as_py() for text in batch.column(1)]
            meta = [metadata_features(*row) for row in zip(texts, *(c.to_pylist() for c in batch.columns[2:4]), strict=True)]
            found = [pa.array(column, pa.list_(pa.int64())) for column in (list(map(content_features, texts)), meta)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *found, batch.column(4)], names=["doc", "content", "meta", "good"])

    kind = "doc long, content array<long>, meta array<long>, good int"
    found = rows.select("doc", "text", "source", "lang", "good").mapInArrow(task, kind).toArrow().sort_by("doc")
    views = [[own.values.to_numpy() for own in found[name]] for name in ("content", "meta")]
    return views, np.array([-1 if good is None else good for good in found["good"].to_pylist()]), drawn


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    lang: str = "lang",
    labelled: int = 8000,
    unlabelled: int = 4000,
    rounds: int = 3,
) -> DataFrame:
    """`docs` with p_content, p_metadata and p_good, the probability that a document is of use.

    `labels` (doc_id, quality, toxic): good means quality 1 and not toxic.
    """
    columns = [F.col(doc_id).cast("long").alias("doc"), text_bytes(text).alias("text"), F.col(source).cast("string").alias("source"), F.col(lang).cast("string").alias("lang")]
    views, truth, drawn = training_sample(docs.select(*columns), labels, labelled, unlabelled)
    known = truth[truth >= 0]
    learnt = co_train(views, truth, rounds, drawn=drawn) if min((known == 0).sum(), (known == 1).sum()) >= 10 else None
    present = [(known == value).sum() / drawn[value] for value in (0, 1)]
    share = float(present[1] / sum(present)) if len(known) else 1.0
    names = ["p_content", "p_metadata", "p_good"]
    rows = docs.select(packed(docs).alias("given"), *columns[1:])
    schema = rows.select("given", *(F.lit(0.0).alias(name) for name in names)).schema

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            scores = np.full((len(batch), 3), share)
            if learnt:
                texts = [value.as_py() for value in batch.column(1)]
                meta = zip(texts, batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)
                scores = learnt.scores([[content_features(value) for value in texts], [metadata_features(*row) for row in meta]])
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(column) for column in scores.T)], names=["given", *names])

    return rows.mapInArrow(task, schema).select(*unpacked(docs, "given", {name: F.col(name) for name in names}))
