"""Column names and layouts shared by the whole library.

The report and reporting-table layouts are fixed by the downstream table the
daily job feeds, so they are spelled out here once, in order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Where each working column of a flat turn lives in a nested log entry.
# Names on the left are the flat names; paths on the right are matched
# case-insensitively against the log schema.
TURN_PATHS: list[tuple[str, str]] = [
    ("intent_name", "jsonPayload.intent_information.intent_name"),
    ("knowledge_domain", "jsonPayload.intent_information.knowledge_domain"),
    ("origin_channel", "jsonPayload.intent_information.origin_channel"),
    (
        "transactional_or_non_transactional",
        "jsonPayload.intent_information.transactional_or_non_transactional",
    ),
    ("configuration_name", "resource.labels.configuration_name"),
    ("conversation_log", "jsonPayload.session_attributes.conversation_log"),
    ("inputTranscript", "jsonPayload.session_attributes.inputtranscript"),
    ("final_response", "jsonPayload.gemini_final_response.final_response"),
    ("botName", "jsonPayload.session_attributes.botname"),
    ("inputMode", "jsonPayload.session_attributes.inputmode"),
    ("sessionid", "jsonPayload.session_attributes.sessionid"),
    ("slot_type", "jsonPayload.slot_type"),
    ("curp", "jsonPayload.session_attributes.curp"),
    ("correo", "jsonPayload.session_attributes.correo"),
    ("correoElectronico", "jsonPayload.session_attributes.correoElectronico"),
    ("correo_WA", "jsonPayload.session_attributes.correo_WA"),
    ("email", "jsonPayload.session_attributes.email"),
    ("telefono", "jsonPayload.session_attributes.telefono"),
    ("numeroCelular", "jsonPayload.session_attributes.numeroCelular"),
    ("phoneNumber", "jsonPayload.session_attributes.phoneNumber"),
    ("tel1", "jsonPayload.session_attributes.tel1"),
    ("telefono1_WA", "jsonPayload.session_attributes.telefono1_WA"),
    ("telefonos", "jsonPayload.session_attributes.telefonos"),
    ("tels", "jsonPayload.session_attributes.tels"),
]

# Leaves of a nested log entry that flat turns leave out.
UNUSED_PATHS = [
    "resource.type",
    "resource.labels.project_id",
    "resource.labels.location",
    "resource.labels.service_name",
    "resource.labels.revision_name",
    "jsonPayload.session_attributes.clavecliente",
    "jsonPayload.session_attributes.sucursal",
    "jsonPayload.session_attributes.estado",
    "jsonPayload.session_attributes.foliocita",
    "textPayload",
]

# Further leaves some jobs need beside the working columns.
EXTRA_PATHS: dict[str, str] = {
    "revision_name": "resource.labels.revision_name",
    "service_name": "resource.labels.service_name",
}

TURN_COLUMNS: list[str] = ["entry_id", "timestamp"] + [name for name, _ in TURN_PATHS]

# Contact candidates, highest priority first.
CURP_COLUMNS = ["curp"]
EMAIL_COLUMNS = ["correo", "correoElectronico", "correo_WA", "email"]
PHONE_COLUMNS = [
    "telefono",
    "numeroCelular",
    "phoneNumber",
    "tel1",
    "telefono1_WA",
    "telefonos",
    "tels",
]
CONTACT_COLUMNS = CURP_COLUMNS + EMAIL_COLUMNS + PHONE_COLUMNS

# Session report: one row per session, in published column order.
REPORT_FIELDS: list[tuple[str, T.DataType]] = [
    ("timestamp", T.TimestampNTZType()),
    ("sessionid", T.StringType()),
    ("lineanegocio", T.StringType()),
    ("motivoinicial", T.StringType()),
    ("respuesta", T.StringType()),
    ("transacciondurantellamada", T.StringType()),
    ("nombretransaccion", T.StringType()),
    ("concluyeenvoice", T.StringType()),
    ("transferenciaasesor", T.StringType()),
    ("datollave", T.StringType()),
    ("canal", T.StringType()),
    ("tramiteseleccionado", T.StringType()),
    ("tramiteaccion", T.StringType()),
    ("intentprevio", T.StringType()),
    ("isfallback", T.StringType()),
    ("fallbackmessage", T.StringType()),
    ("isderivacion", T.StringType()),
    ("duracion", T.StringType()),
    ("tiempo_por_sesion", T.StringType()),
    ("horafinal", T.StringType()),
    ("__index_level_0__", T.StringType()),
    ("prestamoend", T.StringType()),
    ("flujoterminado", T.StringType()),
    ("curp", T.StringType()),
    ("correo", T.StringType()),
    ("telefono", T.StringType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
]
REPORT_COLUMNS = [name for name, _ in REPORT_FIELDS]
REPORT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in REPORT_FIELDS])

# Reporting table: 25 text columns, in load order (no contacts).
TARGET_COLUMNS: list[str] = [
    c for c in REPORT_COLUMNS if c not in ("curp", "correo", "telefono")
]
TARGET_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in TARGET_COLUMNS])

# Text of the report columns as read from CSV export objects.
EXPORT_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in REPORT_COLUMNS])

# Intent names the report reacts to.
TRANSFER_INTENT = "asesorEnLinea"
FALLBACK_INTENT = "FallbackIntent"
