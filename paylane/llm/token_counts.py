"""Token counts of whole texts by a two-tier table of piece lengths."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylane.llm.pretokens import CACHE, SPACED, is_plain, special_tokens, tokenizer_file

#: Documents sampled to find frequent pieces, and pieces kept. They decide speed, never a count.
SAMPLE_DOCS, FREQUENT = 2_000, 50_000


def count_tokens(spark: SparkSession, docs: DataFrame, tokenizer_path: str, limit: int = 512,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every text under a byte-level vocabulary, as its tokenizer library counts them.

    Returns per row of ``docs``: the id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``. A null
    text is empty. Ids may be null or repeat. Other columns are not read.

    A text's count is the sum over its pieces. Lengths of frequent pieces, found on a sample, are
    broadcast as a table of at most ``FREQUENT`` entries; a worker encodes other pieces once and keeps
    their lengths in a bounded cache of its own. No piece is shuffled. Texts with characters outside the
    common Latin ones are encoded whole.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    definition = tokenizer_file(spark, tokenizer_path)
    frequent = spark.sparkContext.broadcast(_frequent_lengths(docs, definition))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _lengths(definition.value)
        lengths.update(frequent.value)
        for batch in batches:
            counts = [lengths.of(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n_bytes"], pa.array(counts, pa.int64())],
                                             ["id", "n_bytes", "n_tokens"])

    id_type = docs.schema["id"].dataType.simpleString()
    counted = docs.select("id", F.octet_length("text").cast("long").alias("n_bytes"), "text").mapInArrow(
        count, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


class _Lengths(dict):
    """Tokens per piece: the table of frequent pieces, and what this worker has encoded since."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = special_tokens(definition)

    def __missing__(self, piece: str) -> int:
        length = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(self) < CACHE:
            self[piece] = length
        return length

    def of(self, text: str) -> int:
        if is_plain(text, self.special):
            return sum(map(self.__getitem__, SPACED.findall(text)))
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)


@lru_cache(1)
def _lengths(definition: str) -> _Lengths:
    """One cache for all tasks that a worker process runs."""
    return _Lengths(definition)


def _frequent_lengths(docs: DataFrame, definition) -> dict[str, int]:
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(SPACED.findall(text.as_py()))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                         ["piece", "n"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _lengths(definition.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["piece"], pa.array([lengths[p.as_py()] for p in batch["piece"]], pa.int64())], ["piece", "n"])

    share = min(1.0, SAMPLE_DOCS / max(docs.count(), 1))
    counted = docs.select("text").sample(share, seed=1).mapInArrow(pieces, "piece string, n long")
    top = (counted.groupBy("piece").agg(F.sum("n").alias("n")).where("length(piece) <= 40")
           .orderBy(F.desc("n"), "piece").limit(FREQUENT).select("piece"))
    return {r.piece: r.n for r in top.mapInArrow(encode, "piece string, n long").collect()}
