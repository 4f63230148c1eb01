"""From raw documents to token ids: quality, repeated lines, near duplicates,
benchmark text, tokens.

Each stage takes the documents that the one before it kept, as they were written,
and returns documents with the same columns; the last returns their token ids
and the text decoded from these.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasight.llm import decontamination, line_dedup, near_duplicates, quality, sentencepiece_codec
from terrasight.llm.common import read
from terrasight.sources.storage import checkpoint_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take runs of lines that stand in an earlier document out of the texts, and
    drop documents that have no words left."""
    kept = line_dedup.dedup_lines(docs).select(*docs.columns).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold text of the benchmark in `data_dir`."""
    return decontamination.drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each remaining document, the text decoded from them, and
    whether that is the document's own text. Null counts as the empty text."""
    coded = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("source_text"), sentencepiece_codec.encode_and_decode("text").alias("coded"))
    decoded = coded.select("doc_id", "source_text", "coded.*")
    return decoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "text", (F.col("text") == F.col("source_text")).alias("intact"))


STAGES = [
    ("quality", keep_good_text),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of `data_dir`. Each stage's result is a
    table in a folder of this run, below the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
