"""A training corpus from raw documents: filter, clean, deduplicate, mix and pack.

Each stage takes (spark, docs, base folder) and returns a DataFrame. All but the last return the
columns of ``documents``; ``run`` writes each result as Parquet for the next stage to read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylane.llm import line_dedup, mixing, near_duplicates, packing, quality
from paylane.llm.names import free_name
from paylane.session import Staging


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that no quality rule rejects; null and empty texts go, repeated rows share their fate."""
    return quality.judge_quality(docs).where("rejected_by is null").select(docs.columns)


def line_deduplication(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without lines that spread over many sources; null texts, and sources that are null, change nothing."""
    cleaned = line_dedup.remove_boilerplate(spark, docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_deduplication(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its word shingles.

    Of rows that repeat an id and its text, and of equal texts without an id, one row stays. An id
    with several different texts keeps them all, since nothing tells which of them is meant. Null and
    empty texts are no duplicates of one another.
    """
    staging = Staging(spark, "near_deduplication")
    id_, first, second = (free_name(docs.columns, name) for name in ("repeated_id", "text_hash", "text_hash_2"))
    key = [F.col("doc_id").alias(id_), F.xxhash64("text").alias(first), F.xxhash64(F.lit("text"), "text").alias(second)]
    # Few rows repeat, so only their texts are shuffled and compared.
    repeated = staging.table("repeated", docs.groupBy(*key).count().where("count > 1").drop("count"))
    same = F.col("doc_id").eqNullSafe(F.col(id_)) & (F.xxhash64("text") == F.col(first)) & (F.xxhash64(F.lit("text"), "text") == F.col(second))
    docs = docs.join(repeated, same, "left_anti").union(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
    groups = near_duplicates.near_duplicate_groups(spark, docs, percent=80)
    # Staged, the ids that go have a known size, and a short list is broadcast instead of all texts shuffled.
    gone = staging.table("gone", groups.groupBy("doc_id").agg(F.count("*").alias("texts"), F.bool_or("kept").alias("kept")).where(
        "texts = 1 and not kept").select("doc_id"))
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def source_mixing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """A sample in which no source, language or topic dominates.

    A null source or language is a value of its own. Repeated rows share their fate.
    """
    return mixing.mix_documents(spark, docs).where("chosen").select(docs.columns)


def sequence_packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents' tokens as pieces of full training sequences; a null or empty text is its end mark only."""
    pieces = packing.cut_texts(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.pack_pieces(spark, pieces)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_deduplication", line_deduplication),
    ("near_deduplication", near_deduplication),
    ("source_mixing", source_mixing),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a base folder."""
    staging = Staging(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staging.table(name, stage(spark, docs, base_dir))
    return docs
