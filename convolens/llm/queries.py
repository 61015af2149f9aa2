"""The operators applied to a folder of tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convolens.llm import bpe, classifier, language, mixing, neighbours, periods, pieces, rules, sharding, simhash, substrings
from convolens.llm.words import GAP


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest others of every fiftieth embedding."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("id") % 50 == 0)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document, repeats counted."""
    mixed = mixing.mix_sizes(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def quality_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document, whether they fail plain limits, and the verdict of the voting rules."""
    judged = rules.quality(_table(spark, folder, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("good") >= 0.5))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes of each document."""
    return bpe.round_trip_digests(_table(spark, folder, "documents"), bpe.rank_file())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many repeat an earlier passage of 20 words, and a digest of the rest."""
    cleaned = substrings.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), GAP, " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document in a uniform shuffle into 40 shards of equal row counts."""
    placed = sharding.shuffle_into_shards(_table(spark, folder, "documents").select("doc_id", "text"), 40)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the smallest id among those linked to it."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; one in four ids is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    return language.identify(docs, may_teach=~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each document to be of use, by content, by metadata and by both."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    scored = classifier.score_quality(docs, _table(spark, folder, "labels"))
    return scored.select("doc_id", "p_content", "p_metadata", "p_good", (F.col("p_good") >= 0.5).alias("kept"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Count and digest of each document's sentence piece ids, and digest of the text decoded from them."""
    model = pieces.model_file()
    encoded = pieces.encode_documents(_table(spark, folder, "documents").select("doc_id", "text"), model)
    decoded = pieces.decode_documents(encoded.drop("text"), model)
    return decoded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "agrees",
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): its periodic runs of words, the one with most periods, and digests."""
    found = periods.find_runs(docs.select("doc_id", "text"))
    # Most periods first, compared as exact fractions; runs come in order of start and period.
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")

    def better(best: Column, run: Column) -> Column:
        more = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(more, run).otherwise(best)

    top = F.aggregate("runs", none, better)
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("top", top).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("collapsed", F.lit("")), 256).alias("collapsed_sha256"),
    )
