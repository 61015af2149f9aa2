"""Reading the CSV export objects left in run folders, and recovering stranded runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convolens.plans.load import load_projection
from convolens.plans.target_audit import stranded_runs
from convolens.schema import REPORT_COLUMNS, TARGET_COLUMNS
from convolens.sources.csv_records import csv_records

CONTACT_HEADERS = ("curp", "correo", "telefono")
# The first 24 columns a reader by position expects.
POSITIONAL_HEADER = REPORT_COLUMNS[:20] + ["prestamoend", "flujoterminado", "year", "month"]


def _accepted() -> F.Column:
    return F.col("terminated") & (F.size("fields") == F.size("header"))


def parse_export_files(exports: DataFrame) -> DataFrame:
    """Accepted data records of every export object, mapped by header name to the report columns.

    A record is rejected when its field count differs from the header's, when
    it ends inside an open quote, or when it is the body's last record and no
    line break follows it.
    """
    recs = csv_records(exports).where((F.col("record_no") > 0) & _accepted())
    mapped = []
    for c in REPORT_COLUMNS:
        pos = F.array_position("header", c)
        mapped.append(F.when(pos > 0, F.element_at("fields", pos.cast("int"))).alias(c))
    return recs.select("path", "record_no", *mapped)


def rejected_export_records(exports: DataFrame) -> DataFrame:
    """Data records a parse rejects, with the reason."""
    recs = csv_records(exports).where(F.col("record_no") > 0)
    reason = (
        F.when(~F.col("terminated") & (F.size("fields") == F.size("header")), F.lit("cut_off"))
        .when(~F.col("terminated"), F.lit("open_quote_or_cut_off"))
        .when(F.size("fields") != F.size("header"), F.lit("field_count"))
    )
    return recs.where(~_accepted()).select("path", "record_no", reason.alias("reason"))


def validate_export_files(exports: DataFrame) -> DataFrame:
    """Per export object: header shape, contact columns, record counts, completeness."""
    recs = csv_records(exports)
    data = F.col("record_no") > 0
    per = recs.groupBy("path").agg(
        F.first("header").alias("header"),
        F.count(F.when(data & _accepted(), 1)).alias("records"),
        F.count(F.when(data & ~_accepted(), 1)).alias("rejected"),
        F.max_by("terminated", "record_no").alias("last_terminated"),
    )
    expected = F.array(*[F.lit(c) for c in POSITIONAL_HEADER])
    out = exports.select("path", "run_id").join(per, "path", "left")
    return out.select(
        "path",
        "run_id",
        F.coalesce(F.size("header"), F.lit(0)).cast("int").alias("header_columns"),
        F.coalesce(F.arrays_overlap("header", F.array(*[F.lit(c) for c in CONTACT_HEADERS])), F.lit(False)).alias(
            "has_contacts"
        ),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
        (F.coalesce("last_terminated", F.lit(False)) & (F.coalesce("rejected", F.lit(0)) == 0)).alias("complete"),
        F.coalesce(F.slice("header", 1, 24) == expected, F.lit(False)).alias("positional_ok"),
    )


def stranded_export_rows(ledger: DataFrame, exports: DataFrame) -> DataFrame:
    """Accepted records of recoverable runs' exports, shaped as reporting-table rows plus run_id."""
    runs = stranded_runs(ledger).where("recoverable").select("run_id")
    files = exports.join(runs, "run_id", "left_semi")
    parsed = parse_export_files(files).join(files.select("path", "run_id"), "path")
    return load_projection(parsed, keep=("run_id",)).select(*TARGET_COLUMNS, "run_id")
