"""Packing token pieces into training sequences by vector bin packing."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylane.llm.names import free_name
from paylane.llm.pretokens import BARE, CACHE, is_plain, special_tokens, tokenizer_file
from paylane.session import TEXT_BATCHES, Staging, settings

#: Pieces packed together in one task's group, on average. A group wastes at most its last few
#: sequences, out of several hundred.
GROUP = 2_048


def cut_texts(spark: SparkSession, docs: DataFrame, tokenizer_path: str, max_tokens: int = 4096,
              end_id: int = 2, with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts and cut them into pieces of at most ``max_tokens`` tokens.

    A document's tokens are those of its text under a vocabulary with word ends, without special
    ones, then ``end_id``; a null text is empty. Returns per piece: the id, ``start``, ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers), ``doc_tokens`` and, with
    ``with_ids``, those bytes as ``ids``. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    definition = tokenizer_file(spark, tokenizer_path)
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encoded(definition.value)
        end = np.uint32(end_id).astype("<u4").tobytes()
        for batch in batches:
            rows, at = [], []
            for i, text in enumerate(batch["text"]):
                ids = encoded.of(text.as_py()) + end
                for start in range(0, len(ids) // 4, max_tokens):
                    piece = ids[4 * start:4 * (start + max_tokens)]
                    at.append(i)
                    rows.append((start, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece))
            columns = list(zip(*rows)) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(at, pa.int64())), *(pa.array(c, pa.int64()) for c in columns[:4]),
                 *[pa.array(columns[4], pa.binary())] * with_ids], names)

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"id {id_type}, start long, length long, ids_crc32 long, doc_tokens long"
                           + ", ids binary" * with_ids).withColumnRenamed("id", id_col)


class _Encoded(dict):
    """Token ids per piece of text, as bytes."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = special_tokens(definition)

    def __missing__(self, piece: str) -> bytes:
        ids = self._encode(piece)
        if len(self) < CACHE:
            self[piece] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def of(self, text: str) -> bytes:
        if is_plain(text, self.special):
            return b"".join(map(self.__getitem__, BARE.findall(text.lower())))
        return self._encode(text)


@lru_cache(1)
def _encoded(definition: str) -> _Encoded:
    """One cache for all tasks that a worker process runs."""
    return _Encoded(definition)


def pack_pieces(spark: SparkSession, pieces: DataFrame, max_tokens: int = 4096, max_segments: int = 256, max_loss_tokens: int | None = None,
                id_col: str = "doc_id", loss_col: str | None = None) -> DataFrame:
    """Place pieces into sequences that respect three limits at once.

    ``pieces`` has the id, ``start`` and ``length`` of each piece, and may have a column that counts
    its loss-bearing tokens (all of them by default, as in plain documents; only the answers in
    instruction data). A sequence holds at most ``max_tokens`` tokens, ``max_segments`` pieces and
    ``max_loss_tokens`` loss-bearing tokens. A piece that breaks a limit by itself is an error.

    Adds ``sequence_id`` and ``offset`` (the piece's place there, without gaps) to all columns;
    given columns with these names are replaced. Repeated rows are pieces of their own.
    Pieces are dealt into groups of about ``GROUP`` by a hash of id and start; a group's sequences
    are filled one after the other, always with the piece of the largest dot product between its
    demands and the room left, each in shares of the limits. Full pieces are sequences of their own.
    """
    # Staged, the pieces are encoded once, although they are counted first.
    with settings(spark, TEXT_BATCHES):
        pieces = Staging(spark, "packing").table("pieces", pieces.drop("sequence_id", "offset"))
    limits = np.array([max_tokens, max_segments, max_loss_tokens or max_tokens], np.float64)
    loss = F.col(loss_col) if loss_col else F.col("length")
    groups = max(1, -(-pieces.count() // GROUP))
    in_group, bearing = free_name(pieces.columns, "pack_group"), free_name(pieces.columns, "pack_loss")
    keyed = pieces.withColumn(in_group, F.pmod(F.xxhash64(id_col, "start"), F.lit(groups))).withColumn(bearing, loss.cast("long"))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    names = schema.names

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        # A fixed order gives a repeated task the same sequences.
        group = group.sort_values(["length", bearing, id_col, "start"], kind="stable").reset_index(drop=True)
        sequence, offset = fill(group["length"].to_numpy(), group[bearing].to_numpy(), limits)
        first = int(group[in_group].iloc[0]) << 32
        return group.assign(sequence_id=first + sequence, offset=offset)[names]

    return keyed.groupBy(in_group).applyInPandas(pack, schema)


def fill(lengths: np.ndarray, losses: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; equal pieces are taken from a common stack."""
    demands, kind = np.unique(np.stack([lengths, np.ones_like(lengths), losses], axis=1), axis=0, return_inverse=True)
    kind = kind.reshape(-1)
    if len(demands) and (demands > limits).any():
        raise ValueError("a piece is larger than a sequence may be")
    order = np.argsort(kind, kind="stable")
    ends = np.cumsum(np.bincount(kind, minlength=len(demands)))
    left = np.bincount(kind, minlength=len(demands))
    shares = demands / limits
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    placed = number = 0
    while placed < len(lengths):
        room, used = limits.copy(), 0
        while True:
            fits = np.flatnonzero((left > 0) & (demands <= room).all(axis=1))
            if not len(fits):
                break
            best = fits[np.argmax(shares[fits] @ (room / limits))]
            piece = order[ends[best] - left[best]]
            left[best] -= 1
            sequence[piece], offset[piece] = number, used
            used += int(demands[best, 0])
            room -= demands[best]
            placed += 1
        number += 1
    return sequence, offset
