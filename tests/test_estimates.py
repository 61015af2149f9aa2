"""Estimates stay within their stated error bounds; the intent model learns."""

import os

from pyspark.sql import functions as F

from convolens.plans.approx import approx_daily_sessions, approx_duration_quantiles, approx_top_intents
from convolens.plans.intent_model import holdout_accuracy, intent_from_utterance
from convolens.plans.traffic import duration_histogram
from convolens.sources.logs import session_id
from tests.logrows import log_frame


def _logs(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.01", "log_entries.parquet"))


def test_daily_sessions_within_five_percent(spark, data_dir):
    logs = _logs(spark, data_dir)
    exact = logs.select(F.to_date("timestamp").alias("run_date"), session_id(logs).alias("s")).where("s is not null")
    exact = {r.run_date: r.n for r in exact.groupBy("run_date").agg(F.countDistinct("s").alias("n")).collect()}
    est = {r.run_date: r.sessions_estimate for r in approx_daily_sessions(logs).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_duration_quantiles_rank_error(spark, data_dir):
    logs = _logs(spark, data_dir)
    hist = {}
    for r in duration_histogram(logs).collect():
        hist.setdefault(r.canal, []).extend([r.duration_seconds] * r.n)
    for r in approx_duration_quantiles(logs).collect():
        values = sorted(hist[r.canal])
        n = len(values)
        assert r.sessions == n
        for p, v in ((0.5, r.p50_seconds), (0.9, r.p90_seconds), (0.99, r.p99_seconds)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - p * n) for k in ranks) <= max(1, 0.01 * n)


def test_top_intents_cover_frequent_ones(spark, data_dir):
    logs = _logs(spark, data_dir)
    t = logs.where("jsonPayload is not null").select(F.col("jsonPayload.intent_information.intent_name").alias("i"))
    t = t.where("i is not null and i != ''")
    counts = {r.i: r.n for r in t.groupBy("i").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    got = {r.intent_name: r.turns_estimate for r in approx_top_intents(logs).collect()}
    assert len(got) <= 20
    assert all(i in got for i, n in counts.items() if n >= 0.01 * total)
    assert all(counts[i] <= e <= counts[i] + 0.001 * total for i, e in got.items())


def test_top_intents_among_more_than_a_sketch_tracks(spark):
    # Made-up intents: three frequent ones among thousands seen once or twice.
    rare = spark.range(30_000).selectExpr("id", "concat('rare', id % 20000) AS i")
    often = spark.range(9_000).selectExpr("id", "concat('often', id % 3) AS i")
    template = log_frame(spark, [{"entry_id": 1, "timestamp": "2024-01-15 10:00:00", "sessionid": "s", "intent_name": "x"}])
    payload = F.col("jsonPayload").withField("intent_information.intent_name", F.col("i"))
    logs = template.crossJoin(rare.unionByName(often)).withColumn("jsonPayload", payload)
    got = {r.intent_name: r.turns_estimate for r in approx_top_intents(logs).collect()}
    assert len(got) <= 20 and all(3_000 <= got[f"often{i}"] <= 3_039 for i in range(3))
    assert approx_top_intents(template.limit(0)).isEmpty()


def test_intent_model_learns_from_utterances(spark):
    # Made-up utterances whose words point to their intent.
    words = {"saldo": ["saldo", "cuanto", "tengo"], "cita": ["cita", "agendar", "fecha"], "pago": ["pagar", "tarjeta", "pago"]}
    rows = []
    eid = 0
    for intent, ws in words.items():
        for i in range(40):
            eid += 1
            text = " ".join(ws[(i + k) % 3] for k in range(2)) + " por favor"
            rows.append({"entry_id": eid, "timestamp": "2024-01-15 10:00:00", "sessionid": f"s{eid}",
                         "inputTranscript": text, "intent_name": intent if i % 10 else ""})
    logs = log_frame(spark, rows)
    assert holdout_accuracy(logs) >= 0.9
    filled = intent_from_utterance(logs).collect()
    assert len(filled) == 12 and all(r.predicted_intent in words for r in filled)
