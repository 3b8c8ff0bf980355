"""The operators of this package applied to whole tables of a base folder.

Queries that encode texts take the folder of tokenizer files as an argument; it defaults to the
environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from paylane.llm import (archives, line_dedup, main_text, mixing, near_duplicates, packing, quality, secrets, token_counts, url_filter,
                         vector_links)

#: The date that archived pages carry; the page table has none.
CRAWL_TIME = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of texts that share at least 85 % of their word shingles."""
    return near_duplicates.near_duplicate_groups(spark, _table(spark, base_dir, "documents"), percent=85)


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents' tokens, cut into pieces and packed into training sequences of 4,096 tokens."""
    pieces = packing.cut_texts(spark, _table(spark, base_dir, "documents"), _tokenizer(tokenizer_dir, "word_bpe_49k.json"))
    return packing.pack_pieces(spark, pieces)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written as web archives and read back, in the order of the merged capture index."""
    captures = archives.archive_pages(spark, _table(spark, base_dir, "pages"), CRAWL_TIME)
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                           "url_key", "captured_at", "history_range", "history_position")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passwords, keys and other secrets in every document, as spans."""
    return secrets.secret_spans(spark, _table(spark, base_dir, "documents"))


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(spark, _table(spark, base_dir, "documents"), _tokenizer(tokenizer_dir, "byte_bpe_50k.json"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text counts of every document and the verdict of the quality rules."""
    return quality.quality_report(_table(spark, base_dir, "documents"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's chance in a mixture without dominant sources, languages or topics, and the draw."""
    return mixing.mix_documents(spark, _table(spark, base_dir, "documents")).select(
        "doc_id", "source", "lang", "topic", "tokens", "probability", "chosen")


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's host and path with the rule that decides on it, and the verdict."""
    return url_filter.judge_urls(spark, _table(spark, base_dir, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "word")


def documents_without_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that five or more sources have around texts of their own."""
    return line_dedup.remove_boilerplate(spark, _table(spark, base_dir, "documents")).select("doc_id", "text", "n_lines_removed")


def linked_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding with its number of near-equal ones and their connected group."""
    return vector_links.link_vectors(spark, _table(spark, base_dir, "embeddings"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's main text without menus, adverts, comments and markup."""
    return main_text.extract_main_text(_table(spark, base_dir, "pages")).select("page_id", "url", "text", "n_chars")
