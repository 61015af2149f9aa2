"""Splitting CSV text held in a column into records.

Export objects are stored whole in one text cell, so a text is cut into
records, and a record into fields, with regular expressions inside Spark.

Dialect: comma separated, double-quote quoting with doubled quotes inside,
line breaks (LF or CRLF) allowed inside quotes.  An empty unquoted field is
null; a quoted empty field is ''.  A carriage return without a line feed is
part of its field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The repeats are possessive: Java runs those in a loop, without a stack frame per quote.
QUOTED = r'"[^"]*+(?:"|\z)'
RECORD = rf'(?:[^"\r\n]++|{QUOTED}|\r(?!\n))*+(?:\r?\n|\z)'
FIELD = rf',((?:[^",]++|{QUOTED})*+)'
QUOTED_FIELD = r'(?s)^"((?:[^"]++|"")*+)"?(.*)\z'


def _ends(record: Column) -> Column:
    """Whether a line break outside quotes ends the record."""
    quotes = F.length(record) - F.length(F.replace(record, F.lit('"'), F.lit("")))
    return record.endswith("\n") & (quotes % 2 == 0)


def _value(field: Column) -> Column:
    inside = F.replace(F.regexp_extract(field, QUOTED_FIELD, 1), F.lit('""'), F.lit('"'))
    return (
        F.when(field == "", F.lit(None))
        .when(field.startswith('"'), F.concat(inside, F.regexp_extract(field, QUOTED_FIELD, 2)))
        .otherwise(field)
    )


def _fields(record: Column) -> Column:
    text = F.when(_ends(record), F.regexp_replace(record, r"\r?\n\z", "")).otherwise(record)
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), F.lit(1)), _value)


def csv_records(bodies: DataFrame, path: str = "path", body: str = "body") -> DataFrame:
    """One row per record of each body (record_no 0 is the header), with the header beside it.

    `terminated` is false for a last record that no line break follows or
    that ends inside an open quote.  A null or empty body has no records.
    """
    found = F.filter(F.regexp_extract_all(F.col(body), F.lit(RECORD), F.lit(0)), lambda r: r != "")
    texts = bodies.select(F.col(path).alias("path"), found.alias("records"))
    headed = texts.select("path", "records", _fields(F.get("records", F.lit(0))).alias("header"))
    records = headed.select("path", "header", F.posexplode("records").alias("record_no", "record"))
    return records.select(
        "path",
        F.col("record_no").cast("long").alias("record_no"),
        "header",
        _fields(F.col("record")).alias("fields"),
        _ends(F.col("record")).alias("terminated"),
    )
