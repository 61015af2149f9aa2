"""Shaping session summaries into the 28-column session report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convolens.functions.text import classify_channel, fallback_flag, transfer_flag
from convolens.functions.time import duration_seconds, format_duration, time_of_day
from convolens.schema import REPORT_FIELDS

# Report columns the job always leaves empty, and its fixed markers.
NULL_COLUMNS = (
    "datollave",
    "tramiteseleccionado",
    "tramiteaccion",
    "isfallback",
    "isderivacion",
    "prestamoend",
    "flujoterminado",
)
CONSTANTS = {"concluyeenvoice": "No", "__index_level_0__": "0"}


def report_columns(
    summary: DataFrame,
    keys: Sequence[str] = (),
    intent: str = "intent_value_filled",
    domain: str = "domain_value_filled",
    extra: Sequence[str] = (),
) -> DataFrame:
    """Report rows from a session summary joined with the chosen turn's fills.

    `summary` carries the columns of operators.sessions.session_summary plus
    the filled intent and domain of the chosen turn.  `keys` other than
    sessionid (for example run_date) are kept in front; `extra` names
    summary columns (such as turns) or "duration_seconds" to keep at the end.
    """
    duracion = format_duration(duration_seconds("session_start", "session_end"))
    values = {
        "timestamp": F.col("session_start"),
        "sessionid": F.col("sessionid"),
        "lineanegocio": F.col("chosen_configuration_name"),
        "motivoinicial": F.col(intent),
        "respuesta": F.col("chosen_transcript"),
        "transacciondurantellamada": F.when(F.col("has_slot"), F.lit("transactional")).otherwise(
            F.col("chosen_transactional_or_non_transactional")
        ),
        "nombretransaccion": F.col("chosen_intent_name"),
        "transferenciaasesor": transfer_flag("chosen_intent_name"),
        "canal": classify_channel("sessionid"),
        "intentprevio": F.col(domain),
        "fallbackmessage": fallback_flag(intent),
        "duracion": duracion,
        "tiempo_por_sesion": duracion,
        "horafinal": time_of_day("session_end"),
        "curp": F.col("curp"),
        "correo": F.col("correo"),
        "telefono": F.col("telefono"),
        "year": F.year("session_start"),
        "month": F.month("session_start"),
    }
    for c in NULL_COLUMNS:
        values[c] = F.lit(None)
    for c, v in CONSTANTS.items():
        values[c] = F.lit(v)
    front = [F.col(k) for k in keys if k != "sessionid"]
    back = [
        duration_seconds("session_start", "session_end").alias(c) if c == "duration_seconds" else F.col(c)
        for c in extra
    ]
    return summary.select(*front, *[values[n].cast(t).alias(n) for n, t in REPORT_FIELDS], *back)
