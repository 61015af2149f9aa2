"""Column shaping steps, usable one by one.

conform_turns (sources.logs) does all of these at once for the log table;
these are the same steps as separate DataFrame operators for tables of
other shapes: flatten nested records into dotted columns, strip a prefix,
rename fields, keep the listed columns that exist, and add typed nulls for
the missing ones.  All are single projections that Spark prunes down to the
columns used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Resource paths and the flat names they take.
RESOURCE_FIELDS = {
    "resource.type": "resource_type",
    "resource.labels.configuration_name": "configuration_name",
    "resource.labels.project_id": "project_id",
    "resource.labels.location": "location",
    "resource.labels.service_name": "service_name",
    "resource.labels.revision_name": "revision_name",
}

# Payload paths (after the payload prefix is stripped) and the flat names they take.
PAYLOAD_FIELDS = {
    "intent_information.intent_name": "intent_name",
    "intent_information.knowledge_domain": "knowledge_domain",
    "intent_information.origin_channel": "origin_channel",
    "intent_information.transactional_or_non_transactional": "transactional_or_non_transactional",
    "gemini_final_response.final_response": "final_response",
    "session_attributes.botname": "botName",
    "session_attributes.inputmode": "inputMode",
    "session_attributes.sessionid": "sessionid",
    "session_attributes.conversation_log": "conversation_log",
    "session_attributes.inputtranscript": "inputTranscript",
    "session_attributes.clavecliente": "clavecliente",
    "session_attributes.curp": "curp",
    "session_attributes.telefono": "telefono",
    "session_attributes.sucursal": "sucursal",
    "session_attributes.estado": "estado",
    "session_attributes.foliocita": "foliocita",
    "session_attributes.correo": "correo",
    "session_attributes.correoElectronico": "correoElectronico",
    "session_attributes.correo_WA": "correo_WA",
    "session_attributes.email": "email",
    "session_attributes.numeroCelular": "numeroCelular",
    "session_attributes.phoneNumber": "phoneNumber",
    "session_attributes.tel1": "tel1",
    "session_attributes.telefono1_WA": "telefono1_WA",
    "session_attributes.telefonos": "telefonos",
    "session_attributes.tels": "tels",
}


def _leaves(dtype: T.StructType, path: list[str], col: Column) -> list[tuple[str, Column]]:
    out: list[tuple[str, Column]] = []
    for f in dtype.fields:
        c = col.getField(f.name)
        if isinstance(f.dataType, T.StructType):
            out.extend(_leaves(f.dataType, path + [f.name], c))
        else:
            out.append((".".join(path + [f.name]), c))
    return out


def flatten_structs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replaces each struct column in `cols` by its leaves, named by dotted path.

    A leaf of a null parent is null.  Raises when a leaf name collides with
    an existing column.
    """
    keep = [c for c in df.columns if c not in cols]
    leaves: list[tuple[str, Column]] = []
    for c in cols:
        dtype = df.schema[c].dataType
        if isinstance(dtype, T.StructType):
            leaves.extend(_leaves(dtype, [c], F.col(f"`{c}`")))
    clash = {n for n, _ in leaves} & set(keep)
    if clash:
        raise ValueError(f"flattened names collide with existing columns: {sorted(clash)}")
    return df.select(*[F.col(f"`{c}`") for c in keep], *[c.alias(n) for n, c in leaves])


def strip_column_prefix(df: DataFrame, text: str) -> DataFrame:
    """Removes `text` wherever it occurs in a column name."""
    return df.toDF(*[c.replace(text, "") for c in df.columns])


def rename_fields(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Renames columns by mapping, matching names ignoring case; absent ones are skipped."""
    lowered = {k.lower(): v for k, v in mapping.items()}
    return df.toDF(*[lowered.get(c.lower(), c) for c in df.columns])


def select_existing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The listed columns that exist, in list order."""
    present = set(df.columns)
    return df.select(*[F.col(f"`{c}`") for c in cols if c in present])


def alias_or_null(df: DataFrame, mapping: Mapping[str, str], dtype: str = "string") -> DataFrame:
    """Adds each target column as a copy of its source, or a typed null when the source is absent."""
    present = set(df.columns)
    return df.withColumns(
        {
            target: F.col(f"`{source}`") if source in present else F.lit(None).cast(dtype)
            for target, source in mapping.items()
        }
    )
