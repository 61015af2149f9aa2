"""Column functions of the report."""

import datetime as dt

from pyspark.sql import functions as F

from convolens.functions import (
    build_transcript,
    classify_channel,
    duration_seconds,
    fallback_flag,
    format_duration,
    phone_fallback,
    time_of_day,
    transcript_length,
    transfer_flag,
)
from convolens.functions.time import timestamp_text


def test_duration_truncates_the_difference(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 15, 10, 0, 0, 900000), dt.datetime(2024, 1, 15, 10, 0, 2, 100000))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert df.select(duration_seconds("a", "b")).first()[0] == 1


def test_duration_text_hours_unbounded(spark):
    df = spark.createDataFrame([(443045,), (0,), (59,), (3600,)], "s long")
    got = [r[0] for r in df.select(format_duration("s")).collect()]
    assert got == ["123:04:05", "00:00:00", "00:00:59", "01:00:00"]


def test_time_texts(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 5, 123),)], "t timestamp_ntz")
    row = df.select(time_of_day("t"), timestamp_text("t")).first()
    assert row[0] == "02:30:05"
    assert row[1] == "2024-03-10 02:30:05.000123"


def test_channel_rules(spark):
    ids = ["whatsapp:+52", "us-east-1:x", "us-east-1:whatsapp:+52", "call-1", "WHATSAPP:+52", "", "a whatsapp:b"]
    df = spark.createDataFrame([(i,) for i in ids], "s string")
    got = [r[0] for r in df.select(classify_channel("s")).collect()]
    assert got == ["whatsapp", "text", "whatsapp", "speech", "speech", "speech", "whatsapp"]


def test_phone_fallback_starts_with(spark):
    rows = [(None, "whatsapp:+521"), ("", "whatsapp:whatsapp:1"), ("55", "whatsapp:+521"), (None, "us-east-1:whatsapp:+52")]
    df = spark.createDataFrame(rows, "p string, s string")
    got = [r[0] for r in df.select(phone_fallback("p", "s")).collect()]
    assert got == ["+521", "1", "55", None]


def test_transcript_keeps_separators_and_counts_code_points(spark):
    df = spark.createDataFrame([(None, "é😀", None)], "a string, b string, c string")
    t = df.select(build_transcript("a", "b", "c").alias("t"))
    row = t.select("t", transcript_length("t")).first()
    assert row[0] == ", user_say: é😀, bot_say: "
    assert row[1] == len(", user_say: é😀, bot_say: ")


def test_flags(spark):
    df = spark.createDataFrame([("asesorEnLinea",), ("FallbackIntent",), (None,), ("",)], "i string")
    got = df.select(transfer_flag("i"), fallback_flag("i")).collect()
    assert [tuple(r) for r in got] == [("Si", None), ("", "Yes"), ("", None), ("", None)]
    assert df.select(F.count("*")).first()[0] == 4
