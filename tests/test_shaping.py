"""The step-by-step shaping operators agree with the fused flattener."""

from pyspark.sql import functions as F

from convolens.operators.shaping import (
    PAYLOAD_FIELDS,
    RESOURCE_FIELDS,
    alias_or_null,
    flatten_structs,
    rename_fields,
    select_existing,
    strip_column_prefix,
)
from convolens.schema import TURN_COLUMNS
from convolens.sources.logs import conform_turns
from tests.logrows import log_frame
from tests.test_session_report import GOLDEN


def test_steps_equal_fused_flattening(spark):
    logs = log_frame(spark, GOLDEN)
    flat = flatten_structs(logs, ["resource", "jsonPayload"])
    flat = strip_column_prefix(flat, "jsonPayload.")
    flat = rename_fields(rename_fields(flat, RESOURCE_FIELDS), PAYLOAD_FIELDS)
    flat = alias_or_null(flat, {c: c for c in TURN_COLUMNS})
    stepwise = select_existing(flat, TURN_COLUMNS)
    assert sorted(stepwise.collect()) == sorted(conform_turns(logs).select(*TURN_COLUMNS).collect())


def test_flatten_rejects_collisions(spark):
    df = spark.range(1).select(F.struct(F.lit(1).alias("b")).alias("a"), F.lit(2).alias("a.b"))
    try:
        flatten_structs(df, ["a"])
    except ValueError:
        return
    raise AssertionError("collision not detected")


def test_alias_or_null_types(spark):
    df = alias_or_null(spark.range(1).select(F.lit("x").alias("s")), {"t": "s", "u": "missing"})
    row = df.first()
    assert (row.t, row.u) == ("x", None) and dict(df.dtypes)["u"] == "string"
