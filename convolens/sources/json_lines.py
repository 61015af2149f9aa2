"""Parsing raw JSON export lines into typed log entries.

Each line is parsed with Spark's from_json as a map of key -> raw text, one
nesting level at a time, so key spelling can be matched ignoring case
(from_json against a struct schema would be case-sensitive).  Leaves that
are numbers, arrays or objects come back as their compact JSON text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convolens.schema import TURN_PATHS, UNUSED_PATHS
from convolens.session import ensure_checkpoint_dir

MAP_TYPE = "map<string,string>"
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})?\z"


def clean_line(value: Column) -> Column:
    """The line without a leading byte-order mark and outer white space."""
    return F.regexp_replace(value, r"(?U)^[\s\x{FEFF}]+|\s+\z", "")


def is_one_object(text: Column) -> Column:
    """Whether a text is one complete JSON object and nothing more.

    The parser stops at the end of a first value.  As the first of two elements
    of an array the text has to end there too, and the second one, a hash of the
    text, cannot be part of it.
    """
    mark = F.xxhash64(text).cast("string")
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    both = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>", strict)
    return text.startswith("{") & (F.size(both) == 2) & (F.get(both, 1) == mark)


def as_object(text: Column) -> Column:
    """A JSON object's top-level keys and raw values; null when the text is not an object."""
    return F.when(F.ltrim(text).startswith("{"), F.from_json(text, MAP_TYPE))


def get_ci(obj: Column, key: str) -> Column:
    """Value of `key` in a parsed object, matching the key ignoring case."""
    lowered = key.lower()
    hits = F.map_values(F.map_filter(obj, lambda k, v: F.lower(k) == F.lit(lowered)))
    return F.get(hits, 0)


def path_value(root: Column, path: str) -> Column:
    """Raw text at a dotted path of a parsed object (keys matched ignoring case)."""
    parts = path.split(".")
    obj = root
    for part in parts[:-1]:
        obj = as_object(get_ci(obj, part))
    return get_ci(obj, parts[-1])


def parse_timestamp(text: Column) -> Column:
    """RFC 3339 text (Z, offset or no zone) to a UTC wall time; digits below microseconds dropped.

    Text without a zone is read as UTC (the session zone must be UTC).
    Anything but a full date and time gives null.
    """
    text = F.when(text.rlike(TIMESTAMP_PATTERN), text)
    trimmed = F.regexp_replace(text, r"(\.\d{6})\d+", "$1")
    return trimmed.try_cast("timestamp").cast("timestamp_ntz")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Lines with `obj` (the parsed object or null), `ts` and `reason` (null when accepted).

    The cleaned text and the parsed object are separate projections so that
    each is computed once per line and then referenced by column.
    """
    cleaned = lines.select("*", clean_line(F.col("value")).alias("_clean"))
    parsed = cleaned.select("*", F.when(is_one_object(F.col("_clean")), as_object(F.col("_clean"))).alias("obj"))
    ts_text = get_ci(F.col("obj"), "timestamp")
    with_ts = parsed.select("*", parse_timestamp(ts_text).alias("ts"))
    reason = (
        F.when(F.col("value").isNull() | (F.col("_clean") == ""), F.lit("empty"))
        .when(F.col("obj").isNull(), F.lit("malformed"))
        .when(F.col("ts").isNull(), F.lit("bad_timestamp"))
    )
    return with_ts.select(*lines.columns, "obj", "ts", reason.alias("reason"))


def _tree(paths: list[str]) -> dict:
    """Dotted paths as nested dicts; a leaf holds an empty dict."""
    root: dict = {}
    for path in paths:
        node = root
        for part in path.split("."):
            node = node.setdefault(part, {})
    return root


LAYOUT = _tree([path for _, path in TURN_PATHS] + UNUSED_PATHS)


def judged_lines(lines: DataFrame) -> DataFrame:
    """Every line with its reason for rejection (null when accepted) and its nested log entry.

    `entry_id` is the line's id.  An object that a line lacks, or has as JSON
    null, is null.  Each nested object is parsed once into a column of its
    own, level by level, and its leaves are then read from that column.
    """
    df = parsed_lines(lines)
    parsed = {(): "obj"}

    def parse(node: dict, at: tuple[str, ...]) -> None:
        nonlocal df
        for name, inner in node.items():
            if inner:
                parsed[(*at, name)] = f"_o{len(parsed)}"
                df = df.withColumn(parsed[(*at, name)], as_object(get_ci(F.col(parsed[at]), name)))
                parse(inner, (*at, name))

    def packed(node: dict, at: tuple[str, ...]) -> list[Column]:
        holder = F.col(parsed[at])
        return [
            F.when(F.col(parsed[(*at, name)]).isNotNull(), F.struct(*packed(inner, (*at, name)))).alias(name)
            if inner
            else get_ci(holder, name).alias(name)
            for name, inner in node.items()
        ]

    parse(LAYOUT, ())
    return df.select(
        "file_name",
        "line_no",
        "reason",
        F.col("line_id").alias("entry_id"),
        get_ci(F.col("obj"), "insertId").alias("insert_id"),
        F.col("ts").alias("timestamp"),
        parse_timestamp(get_ci(F.col("obj"), "receiveTimestamp")).alias("receiveTimestamp"),
        get_ci(F.col("obj"), "severity").alias("severity"),
        *packed(LAYOUT, ()),
    )


def log_entries_of(lines: DataFrame) -> DataFrame:
    """Accepted lines in the nested layout of the log table (repeated lines stay)."""
    return accepted_entries(judged_lines(lines))


def accepted_entries(judged: DataFrame) -> DataFrame:
    return judged.where("reason is null").drop("file_name", "line_no", "reason")


def rejected_lines(judged: DataFrame) -> DataFrame:
    """Rejected lines with their reason: empty, malformed or bad_timestamp."""
    return judged.where("reason is not null").select(F.col("entry_id").alias("line_id"), "file_name", "line_no", "reason")


def flat_entries(entries: DataFrame) -> DataFrame:
    """Log entries made by log_entries_of as one flat row per line."""
    return entries.select(
        F.col("entry_id").alias("line_id"),
        "insert_id",
        F.col("receiveTimestamp").alias("receive_timestamp"),
        "severity",
        "timestamp",
        *[F.col(path).alias(name) for name, path in TURN_PATHS],
    )


def ingest_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines as flat typed log entries (repeated lines stay)."""
    return flat_entries(log_entries_of(lines))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines with their reason: empty, malformed or bad_timestamp."""
    return parsed_lines(lines).where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "reason"
    )


def key_paths(lines: DataFrame) -> DataFrame:
    """(line_id, path) for every object key at any depth of accepted lines.

    Paths join keys with '.', spelled as found; array elements add no key,
    and a text that happens to hold JSON is a text.  Walks one nesting level
    per step until no object or array remains; each level is checkpointed, so
    that a line is parsed once.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    accepted = parsed_lines(lines).where(F.col("reason").isNull())
    level = accepted.select(
        "line_id", F.lit(None).cast("string").alias("path"), F.try_parse_json(clean_line(F.col("value"))).alias("v")
    )
    keys = F.map_entries(F.try_variant_get("v", "$", "map<string,variant>"))
    elements = F.transform(
        F.try_variant_get("v", "$", "array<variant>"),
        lambda x: F.struct(F.lit(None).cast("string").alias("key"), x.alias("value")),
    )
    found: list[DataFrame] = []
    while not found or not level.isEmpty():
        inside = level.select("line_id", "path", F.explode(F.coalesce(keys, elements)).alias("e"))
        level = inside.select(
            "line_id",
            F.when(F.col("e.key").isNull(), F.col("path"))
            .when(F.col("path").isNull(), F.col("e.key"))
            .otherwise(F.concat("path", F.lit("."), "e.key"))
            .alias("path"),
            F.col("e.key").isNotNull().alias("is_key"),
            F.col("e.value").alias("v"),
        ).checkpoint()
        found.append(level.where("is_key").select("line_id", "path"))
    return reduce(DataFrame.unionByName, found)
