"""Building nested log entries from flat turn dicts, for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()

ATTRS = [
    "botname", "inputmode", "sessionid", "conversation_log", "inputtranscript", "clavecliente", "curp",
    "telefono", "sucursal", "estado", "foliocita", "correo", "correoElectronico", "correo_WA", "email",
    "numeroCelular", "phoneNumber", "tel1", "telefono1_WA", "telefonos", "tels",
]
FLAT_TO_ATTR = {"botName": "botname", "inputMode": "inputmode", "inputTranscript": "inputtranscript"}
INTENT = ["intent_name", "knowledge_domain", "origin_channel", "transactional_or_non_transactional"]

LOG_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("insert_id", S),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("receiveTimestamp", T.TimestampNTZType()),
        T.StructField("severity", S),
        T.StructField(
            "resource",
            T.StructType(
                [
                    T.StructField("type", S),
                    T.StructField(
                        "labels",
                        T.StructType(
                            [T.StructField(n, S) for n in
                             ["configuration_name", "project_id", "location", "service_name", "revision_name"]]
                        ),
                    ),
                ]
            ),
        ),
        T.StructField(
            "jsonPayload",
            T.StructType(
                [
                    T.StructField("slot_type", S),
                    T.StructField("intent_information", T.StructType([T.StructField(n, S) for n in INTENT])),
                    T.StructField("gemini_final_response", T.StructType([T.StructField("final_response", S)])),
                    T.StructField("session_attributes", T.StructType([T.StructField(n, S) for n in ATTRS])),
                ]
            ),
        ),
        T.StructField("textPayload", S),
    ]
)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def nested(row: dict) -> tuple:
    """A log entry from a flat turn dict; keys absent from the dict are null."""
    attrs = {a: None for a in ATTRS}
    for k, v in row.items():
        a = FLAT_TO_ATTR.get(k, k)
        if a in attrs:
            attrs[a] = v
    payload = None
    if not row.get("_no_payload"):
        payload = (
            row.get("slot_type"),
            tuple(row.get(n) for n in INTENT),
            (row.get("final_response"),),
            tuple(attrs[a] for a in ATTRS),
        )
    when = ts(row["timestamp"])
    received = ts(row["receiveTimestamp"]) if "receiveTimestamp" in row else when
    labels = (row.get("configuration_name"), "p", "l", "svc", row.get("revision_name"))
    return (
        row["entry_id"], row.get("insert_id", f"i{row['entry_id']}"), when, received, "INFO",
        ("cloud_run_revision", labels), payload, None,
    )


def log_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([nested(r) for r in rows], LOG_SCHEMA)
