"""From raw documents to token ids: five stages, each over all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convolens.llm import bpe, classifier, mixing, simhash, substrings
from convolens.llm.words import packed, unpacked
from convolens.session import scratch_folder


def keep_useful(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the co-trained quality classifier does not reject."""
    rows = docs.select(packed(docs, "text").alias("given"), "doc_id", "text", "source", "lang")
    scored = classifier.score_quality(rows, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.where(F.col("p_good") >= 0.5).select(*unpacked(docs, "given", {"text": F.col("text")}))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document, or the same one, already has."""
    rows = docs.select(packed(docs, "text").alias("given"), "doc_id", "text")
    cleaned = substrings.remove_repeats(rows)
    return cleaned.select(*unpacked(docs, "given", {"text": F.col("text"), "n_chars": F.length("text").cast("long")}))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their weights."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids, and in place of the text what these decode to."""
    return bpe.encode_documents(docs, bpe.rank_file(), decoded="decoded").drop("text")


STAGES = [
    ("quality classifier", keep_useful),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each writes Parquet, which the next one reads."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
