"""Parsing raw JSON export lines."""

import datetime as dt
import json

from pyspark.sql import functions as F

from convolens.plans.ingest import fill_log_gaps, ingest_log_lines, payload_key_profile, quarantine_log_lines, write_ingest
from tests.logrows import log_frame


def _lines(spark, values):
    rows = [(i, "exports/bot-logs/2025/06/01/a.json", i, v) for i, v in enumerate(values, start=1)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, value string")


def _entry(ts, **attrs):
    return {"insertId": "i", "timestamp": ts, "receiveTimestamp": ts, "severity": "INFO",
            "resource": {"labels": {"configuration_name": "line"}},
            "jsonPayload": {"session_attributes": attrs, "intent_information": {"intent_name": "saldo"}}}


def test_ingest_normalises_time_keys_and_leaves(spark):
    # Made-up log lines in the shapes the export produces.
    values = [
        json.dumps(_entry("2025-06-01T00:48:26.250581334Z", sessionid="a")),
        "﻿  " + json.dumps(_entry("2025-06-01T10:00:00-06:00", sessionId="b", botName="Bot")),
        json.dumps(_entry("2025-06-01 12:00:00", sessionid="c", tel1=5512345678, telefonos=["1", "2"])),
    ]
    got = {r.line_id: r for r in ingest_log_lines(_lines(spark, values)).collect()}
    assert got[1].timestamp == dt.datetime(2025, 6, 1, 0, 48, 26, 250581)
    assert got[2].timestamp == dt.datetime(2025, 6, 1, 16, 0, 0)
    assert (got[2].sessionid, got[2].botName) == ("b", "Bot")
    assert got[3].tel1 == "5512345678" and got[3].telefonos == '["1","2"]'
    assert got[1].configuration_name == "line" and got[1].intent_name == "saldo"


def test_quarantine_reasons(spark):
    values = [
        "   ",
        None,
        '{"timestamp": "2025-06-01T00:00:00Z", "jsonPayload": {"a": 1',
        json.dumps({"timestamp": "01/06/2025 10:00"}),
        json.dumps({"severity": "INFO"}),
        json.dumps(_entry("2025-06-01T00:00:00Z")),
        "[1, 2]",
    ]
    got = {r.line_id: r.reason for r in quarantine_log_lines(_lines(spark, values)).collect()}
    assert got == {1: "empty", 2: "empty", 3: "malformed", 4: "bad_timestamp", 5: "bad_timestamp", 7: "malformed"}


def test_lines_must_be_one_object_with_full_timestamps(spark):
    # Made-up lines with something after the object, other quotes, or part of a time.
    good = json.dumps(_entry("2025-06-01T00:00:00Z", sessionid="a"))
    values = [
        good + " trailing", good + good, good.replace('"', "'"), " \ufeff ", json.dumps({"timestamp": "2025-06-01"}),
        json.dumps({"timestamp": "2025-06-01T00:00:00 Europe/Paris"}), good.replace('"receiveTimestamp": "2025-06-01T00:00:00Z"', '"receiveTimestamp": "12:30:00"'),
    ]
    lines = _lines(spark, values)
    got = {r.line_id: r.reason for r in quarantine_log_lines(lines).collect()}
    assert got == {1: "malformed", 2: "malformed", 3: "malformed", 4: "empty", 5: "bad_timestamp", 6: "bad_timestamp"}
    assert [(r.line_id, r.receive_timestamp) for r in ingest_log_lines(lines).collect()] == [(7, None)]


def test_lines_with_more_behind_the_object_or_no_json_are_malformed(spark):
    # Made-up lines that close an array of their own, repeat the object, or hold what JSON does not allow.
    good = json.dumps(_entry("2025-06-01T00:00:00Z", sessionid="a"))
    nan = good.replace('"severity"', '"n": NaN, "severity"')
    values = [good + ",0]", good + "]", good + ",0", good + "," + good, nan, good]
    lines = _lines(spark, values)
    assert {r.line_id: r.reason for r in quarantine_log_lines(lines).collect()} == dict.fromkeys(range(1, 6), "malformed")
    assert [r.line_id for r in ingest_log_lines(lines).collect()] == [6]


def test_log_gaps_are_filled_once(spark, scratch):
    # Made-up lines: a known entry, a new one twice, a platform line, an empty payload, and one without an insert id.
    new = _entry("2025-06-01T00:00:00Z", sessionid="new", Sucursal="12")
    values = [
        {**new, "insertId": "known"}, {**new, "insertId": "new"}, {**new, "insertId": "new", "severity": "ERROR"},
        {"insertId": "platform", "timestamp": "2025-06-01T00:00:01Z", "textPayload": "started"},
        {"insertId": "bare", "timestamp": "2025-06-01T00:00:01Z", "jsonPayload": {}},
        {**new, "insertId": ""},
    ]
    lines = _lines(spark, [*map(json.dumps, values), "{"]).withColumn("line_id", F.col("line_id") + 1000)
    old = log_frame(spark, [{"entry_id": 70, "insert_id": "known", "timestamp": "2025-05-01 00:00:00", "sessionid": "old"}])
    old.write.parquet(f"{scratch}/log")
    found = {r.insert_id: r for r in fill_log_gaps(spark, lines, f"{scratch}/log", f"{scratch}/quarantine").collect()}
    assert {i: (r.line_id, r.severity, r.has_payload, r.sessionid, r.sucursal) for i, r in found.items()} == {
        "new": (1002, "INFO", True, "new", "12"),
        "platform": (1004, None, False, None, None),
        "bare": (1005, None, True, None, None),
    }
    assert found["platform"].textPayload == "started"
    table = spark.read.parquet(f"{scratch}/log")
    assert table.schema == old.schema
    rows = {r.insert_id: r for r in table.collect()}
    assert rows["known"] == old.first() and rows["platform"].jsonPayload is None
    assert [i for i, _ in sorted(rows.items(), key=lambda item: item[1].entry_id)] == ["known", "new", "platform", "bare"]
    assert fill_log_gaps(spark, lines, f"{scratch}/log", f"{scratch}/quarantine").count() == 0
    assert spark.read.parquet(f"{scratch}/log").count() == 4
    assert {(r.line_id, r.reason) for r in spark.read.parquet(f"{scratch}/quarantine").collect()} == {(1006, "no_insert_id")}


def test_key_profile_counts_variants(spark):
    values = [json.dumps(_entry("2025-06-01T00:00:00Z", sessionid="a")),
              json.dumps(_entry("2025-06-01T00:00:00Z", sessionId="b")),
              json.dumps({"timestamp": "2025-06-01T00:00:00Z", "list": [{"k": 1}, [{"deep": 2}]]})]
    got = {r.path: (r.lines, r.variants) for r in payload_key_profile(_lines(spark, values)).collect()}
    assert got["jsonPayload.session_attributes.sessionid"] == (1, 2)
    assert got["jsonPayload.session_attributes.sessionId"] == (1, 2)
    assert got["timestamp"] == (3, 1)
    assert got["list.k"] == (1, 1) and got["list.deep"] == (1, 1)


def test_key_profile_takes_texts_as_texts(spark):
    # Made-up lines: a text that holds JSON, a repeated key and an empty object.
    values = ['{"timestamp": "2025-06-01T00:00:00Z", "note": "{\\"x\\": 1}", "a": {"b": 1}, "a": {"c": {}}}']
    got = {r.path: r.lines for r in payload_key_profile(_lines(spark, values)).collect()}
    assert got == {"timestamp": 1, "note": 1, "a": 1, "a.c": 1}
    assert payload_key_profile(_lines(spark, values).limit(0)).isEmpty()


def test_ingest_writes_the_nested_table_and_the_quarantine(spark, scratch, data_dir):
    # Made-up lines: a turn with fields that no report uses, a platform line without payload, and a broken one.
    turn = _entry("2025-06-01T00:00:00Z", sessionid="a", Sucursal="12", foliocita="F1")
    platform = {"timestamp": "2025-06-01T00:00:01Z", "textPayload": "started", "jsonPayload": None}
    lines = _lines(spark, [json.dumps(turn), json.dumps(platform), "{"])
    flat = write_ingest(lines, f"{scratch}/log", f"{scratch}/quarantine")
    assert sorted(flat.collect()) == sorted(ingest_log_lines(lines).collect())
    table = spark.read.parquet(f"{scratch}/log").orderBy("entry_id")
    first, second = table.collect()
    assert (first.jsonPayload.session_attributes.sucursal, first.jsonPayload.session_attributes.foliocita) == ("12", "F1")
    assert first.jsonPayload.gemini_final_response is None and first.resource.labels.configuration_name == "line"
    assert (second.jsonPayload, second.resource, second.textPayload) == (None, None, "started")
    assert [r.reason for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == ["malformed"]

    def leaves(schema, at=""):
        for field in schema:
            inner = getattr(field.dataType, "fields", None)
            yield from leaves(field.dataType, f"{at}{field.name}.") if inner else [f"{at}{field.name}"]

    logs = spark.read.parquet(f"{data_dir}/sf0.001/log_entries.parquet")
    assert set(leaves(table.schema)) == set(leaves(logs.schema))
