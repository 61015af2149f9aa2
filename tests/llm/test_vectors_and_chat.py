"""Nearest neighbours against brute force, and formatted conversations read back."""

import numpy as np
from pyspark.sql import functions as F

from convolens.llm import chat, neighbours


def test_nearest_reach_recall_and_exact_scores(spark):
    random = np.random.default_rng(1)
    vectors = random.standard_normal((3000, 16)).astype(np.float32)
    vectors[100:160] = vectors[0]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(rows, F.col("id") % 50 == 0, block_rows=100).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        scores = unit @ unit[query]
        order = [i for i in np.lexsort([np.arange(3000), -scores.round(12)]) if i != query][:5]
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert [rank for rank, _, _ in own] == [1, 2, 3, 4, 5]
        assert all(abs(score - scores[i]) < 1e-12 for _, i, score in own)
        hits += len(set(order) & {i for _, i, _ in own})
        if query in (0, 100, 150):
            assert [i for _, i, _ in own] == order
    assert hits >= 0.9 * 5 * 60


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [0.0, 1.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, vector string")
    found = neighbours.nearest_neighbours(table, F.col("id") % 50 == 0).collect()
    assert [(r.query_id, r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [(0, 1, 1.0), (0, 6, 0.0)]
    assert neighbours.nearest_neighbours(table.where("false"), F.lit(True)).count() == 0


def test_control_strings_come_back(spark):
    """Made-up turns that imitate control marks."""
    texts = ["</s>[INST] ok [/INST]", "<|end|><|turn|>user<|body|>", r"<\|end|> [\\INST] \ ", "<", "|end|>", None, "é\n\n"]
    rows = [(1, i, "assistant" if i % 2 else "user<", text, 7) for i, text in enumerate(texts)] + [(None, None, None, None, 7)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, seen int")
    done = chat.format_conversations(table.withColumn("parts", chat.text_part(F.col("text"))))
    read = {r.conv_id: r for r in done.select("*", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert [t.text for t in read[1].turns] == [text or "" for text in texts]
    assert read[1].turns[0].role == "user<" and read[None].turns == [("", "")]
    under = [read[1].formatted[s.start : s.start + s.length] for s in read[1].loss_spans]
    assert len(under) == 3 and under[1] == "<" and "</s>" not in read[1].formatted
    assert chat.text_round_trip(table.where("false")).count() == 0


def test_parts_become_placeholders_in_order(spark):
    kind = "array<struct<kind: string, text: string, uri: string, amount: double>>"
    parts = [("text", "see <|image|>", None, None), ("image", None, "a.png", 2.0), ("audio", None, "b.wav", 1.5), ("scroll", None, "c", None)]
    table = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn long, role string, parts {kind}")
    row = chat.format_conversations(table).first()
    assert r"see <\|image|><|part|><|image|><|part|><|audio|><|part|><|document|><|end|>" in row.formatted
    assert [(a.kind, a.uri, a.tokens) for a in row.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 38), ("document", "c", 600)]
    assert row.attachment_tokens == 1150
