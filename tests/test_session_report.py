"""The session report on a hand-derived case and on edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from convolens.plans.report import session_report, session_report_span
from convolens.schema import REPORT_COLUMNS
from tests.logrows import log_frame

# Twelve made-up turns; every value is invented for the test.
GOLDEN = [
    {"entry_id": 1, "timestamp": "2024-01-15 10:00:00.900", "sessionid": "whatsapp:+5200000001", "configuration_name": "line-a", "intent_name": "", "transactional_or_non_transactional": "non_transactional", "slot_type": "date", "inputTranscript": "hola", "final_response": "menu", "email": "a@example.com"},
    {"entry_id": 2, "timestamp": "2024-01-15 10:00:30", "sessionid": "whatsapp:+5200000001", "configuration_name": "line-b", "intent_name": "saldo", "knowledge_domain": "cuentas", "transactional_or_non_transactional": "non_transactional", "conversation_log": "hola menu", "inputTranscript": "mi saldo", "final_response": "son cien"},
    {"entry_id": 3, "timestamp": "2024-01-15 10:01:05.100", "sessionid": "whatsapp:+5200000001", "configuration_name": "line-a", "intent_name": "asesorEnLinea", "knowledge_domain": "", "inputTranscript": "asesor", "final_response": "ok", "correo_WA": "wa@example.com"},
    {"entry_id": 4, "timestamp": "2024-01-15 11:00:00", "sessionid": "us-east-1:b", "intent_name": "FallbackIntent", "inputTranscript": "eh", "final_response": "que"},
    {"entry_id": 5, "timestamp": "2024-01-15 11:00:10", "sessionid": "us-east-1:b", "intent_name": "", "knowledge_domain": "ayuda", "transactional_or_non_transactional": "non_transactional", "conversation_log": "eh que", "inputTranscript": "otra vez", "final_response": "perdon", "curp": "ID-B"},
    {"entry_id": 6, "timestamp": "2024-01-15 12:00:20", "sessionid": "call-c", "intent_name": "asesorEnLinea", "knowledge_domain": "soporte", "inputTranscript": "bb", "final_response": "yy", "tel1": "5500000006"},
    {"entry_id": 7, "timestamp": "2024-01-15 12:00:00", "sessionid": "call-c", "intent_name": "saldo", "knowledge_domain": "cuentas", "inputTranscript": "aa", "final_response": "xx", "tel1": "5500000007"},
    {"entry_id": 8, "timestamp": "2024-01-15 13:00:00", "sessionid": "us-east-1:whatsapp:d", "slot_type": "", "correo": "", "email": "d@example.com"},
    {"entry_id": 9, "timestamp": "2024-01-15 13:30:00", "intent_name": "saldo", "inputTranscript": "sin sesion"},
    {"entry_id": 10, "timestamp": "2024-01-15 14:00:00", "sessionid": "whatsapp:+5200000005", "inputTranscript": "ab", "final_response": "c", "telefono": ""},
    {"entry_id": 11, "timestamp": "2024-01-15 14:00:00", "sessionid": "whatsapp:+5200000005", "intent_name": "cita", "knowledge_domain": "citas", "inputTranscript": "é😀", "final_response": "d", "tels": "5500000011"},
    {"entry_id": 12, "timestamp": "2024-01-16 00:00:00", "sessionid": "call-c", "intent_name": "cita", "conversation_log": "belongs to the next day"},
]

EXPECTED = [
    {"timestamp": "2024-01-15 14:00:00", "sessionid": "whatsapp:+5200000005", "motivoinicial": "cita", "respuesta": ", user_say: ab, bot_say: c", "transferenciaasesor": "", "canal": "whatsapp", "intentprevio": "citas", "duracion": "00:00:00", "horafinal": "14:00:00", "telefono": "+5200000005"},
    {"timestamp": "2024-01-15 13:00:00", "sessionid": "us-east-1:whatsapp:d", "respuesta": ", user_say: , bot_say: ", "transacciondurantellamada": "transactional", "transferenciaasesor": "", "canal": "whatsapp", "duracion": "00:00:00", "horafinal": "13:00:00", "correo": ""},
    {"timestamp": "2024-01-15 12:00:00", "sessionid": "call-c", "motivoinicial": "asesorEnLinea", "respuesta": ", user_say: bb, bot_say: yy", "nombretransaccion": "asesorEnLinea", "transferenciaasesor": "Si", "canal": "speech", "intentprevio": "soporte", "duracion": "00:00:20", "horafinal": "12:00:20", "telefono": "5500000006"},
    {"timestamp": "2024-01-15 11:00:00", "sessionid": "us-east-1:b", "motivoinicial": "FallbackIntent", "respuesta": "eh que, user_say: otra vez, bot_say: perdon", "transacciondurantellamada": "non_transactional", "nombretransaccion": "", "transferenciaasesor": "", "canal": "text", "intentprevio": "ayuda", "fallbackmessage": "Yes", "duracion": "00:00:10", "horafinal": "11:00:10", "curp": "ID-B"},
    {"timestamp": "2024-01-15 10:00:00.900", "sessionid": "whatsapp:+5200000001", "lineanegocio": "line-b", "motivoinicial": "saldo", "respuesta": "hola menu, user_say: mi saldo, bot_say: son cien", "transacciondurantellamada": "transactional", "nombretransaccion": "saldo", "transferenciaasesor": "", "canal": "whatsapp", "intentprevio": "cuentas", "duracion": "00:01:04", "horafinal": "10:01:05", "correo": "wa@example.com", "telefono": "+5200000001"},
]


def _expected_row(e):
    row = {c: None for c in REPORT_COLUMNS}
    row.update(e)
    row["timestamp"] = dt.datetime.fromisoformat(e["timestamp"])
    row.update({"concluyeenvoice": "No", "__index_level_0__": "0", "year": 2024, "month": 1})
    row["tiempo_por_sesion"] = row["duracion"]
    return row


def test_golden_case(spark):
    got = session_report(log_frame(spark, GOLDEN), "2024-01-15").collect()
    assert [r.asDict() for r in got] == [_expected_row(e) for e in EXPECTED]


@pytest.mark.parametrize("chunk", [1, 30, 900])
def test_golden_case_any_chunk_width(spark, chunk):
    from convolens.plans.report import session_rows
    from convolens.sources.logs import conform_turns, extract_day

    logs = log_frame(spark, GOLDEN)
    turns = conform_turns(extract_day(logs, "2024-01-15"))
    got = session_rows(turns, per_day=True, chunk_seconds=chunk).drop("run_date").orderBy("sessionid")
    want = session_report(logs, "2024-01-15").orderBy("sessionid")
    assert got.collect() == want.collect()


def _one(spark, rows, day="2024-01-15"):
    return session_report(log_frame(spark, rows), day).collect()


def test_long_duration_is_not_wrapped(spark):
    rows = [
        {"entry_id": 1, "timestamp": "2024-01-15 00:00:00", "sessionid": "s"},
        {"entry_id": 2, "timestamp": "2024-01-20 03:04:05", "sessionid": "s"},
    ]
    got = session_report_span(log_frame(spark, rows)).collect()
    assert got[0].duracion == "123:04:05"


def test_repeated_prefix_phone_fallback(spark):
    got = _one(spark, [{"entry_id": 1, "timestamp": "2024-01-15 08:00:00", "sessionid": "whatsapp:whatsapp:1"}])
    assert got[0].telefono == "1"


def test_empty_session_id_is_a_session(spark):
    got = _one(spark, [{"entry_id": 1, "timestamp": "2024-01-15 08:00:00", "sessionid": ""}])
    assert len(got) == 1 and got[0].sessionid == "" and got[0].canal == "speech"


def test_null_payload_is_dropped(spark):
    rows = [
        {"entry_id": 1, "timestamp": "2024-01-15 08:00:00", "_no_payload": True},
        {"entry_id": 2, "timestamp": "2024-01-15 08:00:00", "sessionid": "x"},
    ]
    assert [r.sessionid for r in _one(spark, rows)] == ["x"]


def test_missing_leaf_counts_as_null(spark):
    logs = log_frame(spark, [{"entry_id": 1, "timestamp": "2024-01-15 08:00:00", "sessionid": "x", "inputTranscript": "u", "final_response": "b"}])
    attrs = logs.schema["jsonPayload"].dataType["session_attributes"].dataType
    kept = [f.name for f in attrs.fields if f.name != "conversation_log"]
    narrowed = logs.withColumn(
        "jsonPayload",
        F.col("jsonPayload").withField(
            "session_attributes", F.struct(*[F.col(f"jsonPayload.session_attributes.{n}").alias(n) for n in kept])
        ),
    )
    got = session_report(narrowed, "2024-01-15").collect()
    assert got[0].respuesta == ", user_say: u, bot_say: b"


def test_empty_day_has_all_columns(spark):
    rep = session_report(log_frame(spark, GOLDEN), "2023-01-01")
    assert rep.columns == REPORT_COLUMNS
    assert rep.isEmpty()


def test_same_result_under_any_partitioning(spark):
    logs = log_frame(spark, GOLDEN)
    a = session_report(logs, "2024-01-15").collect()
    b = session_report(logs.repartition(7, "entry_id"), "2024-01-15").collect()
    assert a == b


def test_day_filter_is_pushed_to_scan(spark, scratch, capsys):
    log_frame(spark, GOLDEN).write.parquet(f"{scratch}/logs")
    logs = spark.read.parquet(f"{scratch}/logs")
    capsys.readouterr()
    session_report(logs, "2024-01-15").explain()
    plan = capsys.readouterr().out
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_repeated_deliveries_do_not_change_the_report(spark):
    copies = [dict(r, entry_id=r["entry_id"] + 100) for r in GOLDEN if r["entry_id"] in (1, 3, 6, 7, 11)]
    base = session_report(log_frame(spark, GOLDEN), "2024-01-15").collect()
    doubled = session_report(log_frame(spark, GOLDEN + copies), "2024-01-15").collect()
    assert base == doubled


def test_dashboards_read_only_what_they_show(spark, scratch, capsys):
    from convolens.plans.report import session_report_by_day

    log_frame(spark, GOLDEN).write.parquet(f"{scratch}/logs")
    report = session_report_by_day(spark.read.parquet(f"{scratch}/logs"), extra=("duration_seconds",))
    capsys.readouterr()
    report.groupBy("canal").agg(F.max("duration_seconds")).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Window" not in plan
    assert "conversation_log" not in plan and "intent_name" not in plan
