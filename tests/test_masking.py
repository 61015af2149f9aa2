"""The masked log shows no personal data and keeps customers apart.  All contact values are made up for the test."""

import os
import re

from convolens.plans.journeys import customer_journeys
from convolens.plans.masking import mask_text, masked_log, publish_masked_log
from convolens.sources.logs import session_id
from tests.logrows import log_frame

TEXTS = {
    "mi correo es ana.lopez@example.com, gracias": "mi correo es [correo] gracias",
    "a@b c@d @": "[correo] [correo] [correo]",
    "curp ABCD010203HDFRRL09.": "curp [curp].",
    "xABCD010203HDFRRL09 abcd010203hdfrrlA1": "xABCD010203HDFRRL09 [curp]",
    "llame al +52 (55) 1234-5678 hoy": "llame al [telefono] hoy",
    "- ) 55 1234 5678 . ": "- ) [telefono] . ",
    "123456789 no, 1234567890 si": "123456789 no, [telefono] si",
    "folio 12345, 67890": "folio 12345, 67890",
    "((((1234567890))))": "[telefono]))))",
    "tel (1)+(2) 3.4.5.6.7.8.9.0x": "tel [telefono]x",
    "": "",
    None: None,
}


def test_texts(spark):
    table = spark.createDataFrame([(text, want) for text, want in TEXTS.items()], "text string, want string")
    for row in table.withColumn("got", mask_text("text")).collect():
        assert row.got == row.want
    long = spark.range(1).selectExpr("repeat('a', 1000000) || ' ' || repeat('(', 100000) || repeat('9 ', 100000) AS text")
    assert long.select(mask_text("text").alias("t")).first().t == "a" * 1_000_000 + " [telefono] "


def test_tokens_keep_sessions_and_customers_apart(spark, scratch):
    rows = [
        {"entry_id": 1, "timestamp": "2024-01-15 10:00:00", "sessionid": "whatsapp:+5215512345678", "correo": "a@x.mx"},
        {"entry_id": 2, "timestamp": "2024-01-16 10:00:00", "sessionid": "whatsapp:+5215512345678"},
        {"entry_id": 3, "timestamp": "2024-01-15 10:00:00", "sessionid": "other", "correo": "a@x.mx"},
        {"entry_id": 4, "timestamp": "2024-01-15 10:00:00", "sessionid": ""},
        {"entry_id": 5, "timestamp": "2024-01-15 10:00:00", "sessionid": None},
    ]
    logs = log_frame(spark, rows)
    got = {r.entry_id: r for r in publish_masked_log(logs, f"{scratch}/masked").collect()}
    assert sorted(got) == [1, 2, 3, 4] and [got[i].canal for i in (1, 3)] == ["whatsapp", "speech"]
    assert len({got[i].session_token for i in got}) == 3 and got[1].session_token == got[2].session_token
    assert len({got[i].customer_token for i in (1, 2, 3)}) == 1 and got[4].customer_token != got[1].customer_token
    # Without the secret, a new copy has other tokens.
    again = {r.entry_id: r for r in publish_masked_log(logs, f"{scratch}/again").collect()}
    assert not {r.session_token for r in again.values()} & {r.session_token for r in got.values()}


def test_whole_log(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        logs = spark.read.parquet(os.path.join(data_dir, folder, "log_entries.parquet"))
        got = masked_log(logs, "secret").collect()
        journeys = {r.sessionid: r.journey_id for r in customer_journeys(logs).collect()}
        sessions = {r.entry_id: r.s for r in logs.select("entry_id", session_id(logs).alias("s")).where("s IS NOT NULL").collect()}
        assert sorted(r.entry_id for r in got) == sorted(sessions)
        for token, of in (("session_token", sessions), ("customer_token", {e: journeys[s] for e, s in sessions.items()})):
            pairs = {(r[token], of[r.entry_id]) for r in got}
            assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
        texts = [t for r in got for t in (r.conversation_log, r.inputTranscript, r.final_response) if t]
        assert not any("@" in t or re.search("[0-9]{10}", t) for t in texts)
