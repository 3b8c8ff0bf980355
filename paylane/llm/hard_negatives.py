"""Hard negatives for training embeddings, by exact products of many vectors packed into wide integers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylane.session import Staging, settings

#: Vectors of one block that is scored at once, and anchors that visit a block together.
BLOCK, ANCHORS = 16_384, 256
#: Components beyond this, once scaled, would overflow 64-bit scores.
LARGEST = 2**24


def mine_hard_negatives(spark: SparkSession, vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label") -> DataFrame:
    """For each anchor and each of its nearest vectors of its own label, the nearest ones of other labels.

    Components are scaled and rounded down to integers, so scores, the inner products, are exact.
    Higher scores come first, then smaller ids. An anchor's positives are its first ``positives``
    other rows of its label. A positive's negatives are the first ``negatives`` rows of other labels
    that score from ``least_percent`` of the positive's score up to that score. Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows without a label or vector, or with a null, non-finite or scaled component beyond 2**24, take
    no part. Vectors of different lengths have no score. Rows that repeat an id count each on its
    own. An anchor without positives or negatives gives no row. Other columns are not read.

    All rows lie in blocks of bounded size, and so do the anchors; every block of anchors visits every
    block of rows, spread over all tasks. A block holds, for each component, the values of all its vectors
    in fields of one wide integer, shifted so that none is negative. One multiplication per component
    of an anchor then scores the whole block, and the fields of the sum are the scores. A block
    returns its few best rows per anchor only.
    """
    staging = Staging(spark, "hard_negatives")
    scaled = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(F.col(vector_col), lambda x: F.coalesce(F.abs(x.cast("double") * scale) <= LARGEST, F.lit(False)))
    # The first condition guards the rounding of what doesn't fit.
    rows = staging.table("rows", vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.when(fits, scaled).alias("v"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor")).withColumn("row", F.monotonically_increasing_id()).where("v is not null"))
    blocks = staging.table("blocks", rows.mapInArrow(lambda batches: _blocks(batches, BLOCK), _BLOCK))
    slots = max(1, min(blocks.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))))
    slot = F.pmod(F.xxhash64("row"), F.lit(slots)).cast("int")

    def visit(name: str, anchors: DataFrame, best, schema: str) -> DataFrame:
        packed = anchors.mapInArrow(lambda batches: _blocks(batches, ANCHORS), _BLOCK).select(
            *(F.col(c).alias(f"{c}_a") for c in _COLUMNS), F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"))
        with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):  # each row is a whole block
            return staging.table(name, blocks.withColumn("slot", slot).join(packed, "slot").drop("slot").mapInArrow(lambda batches: _visit(batches, best), schema))

    anchors = rows.where("anchor")
    none = F.array().cast("array<struct<score:long,row:long,id:long>>")
    near = visit("near", anchors.withColumn("bounds", none), lambda block, anchor, scores: _positives(block, anchor, scores, positives),
                 "anchor long, row long, id long, score long")
    own = near.withColumn("place", F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id", "row"))).where(
        F.col("place") <= positives).groupBy("anchor").agg(F.collect_list(F.struct("score", "row", "id")).alias("bounds"))
    bounded = staging.table("bounded", anchors.join(own.withColumnRenamed("anchor", "row"), "row").select(*anchors.columns, "bounds"))
    found = visit("found", bounded, lambda block, anchor, scores: _negatives(block, anchor, scores, negatives, least_percent),
                  "anchor long, anchor_id long, positive long, positive_id long, positive_score long, row long, id long, score long")
    staging.drop("rows", "blocks", "near", "bounded")
    first = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


_BLOCK = "d int, n int, id binary, label binary, row binary, v binary, bounds array<array<struct<score:long,row:long,id:long>>>"
_COLUMNS = [c.split()[0] for c in _BLOCK.split(", ")]


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Rows of equal vector length in blocks of up to ``size`` rows, sorted by id; components lie side by side."""
    def block(tables: list[pa.Table], d: int) -> pa.RecordBatch:
        table = pa.concat_tables(tables).sort_by([("id", "ascending"), ("row", "ascending")])
        v = np.asarray(table["v"].combine_chunks().flatten(), np.int32).reshape(len(table), d)
        bounds = table["bounds"].to_pylist() if "bounds" in table.column_names else None
        return pa.RecordBatch.from_arrays(
            [pa.array([d], pa.int32()), pa.array([len(table)], pa.int32()), *(pa.array([np.asarray(table[c], np.int64).tobytes()]) for c in ("id", "label", "row")),
             pa.array([np.ascontiguousarray(v.T).tobytes()]), pa.array([bounds], pa.list_(pa.list_(_BOUND)))], _COLUMNS)

    waiting: dict[int, list[pa.Table]] = {}
    for batch in batches:
        whole = pa.Table.from_batches([batch])
        lengths = np.asarray(pc.list_value_length(whole["v"]))
        for d in np.unique(lengths).tolist():
            held = waiting.setdefault(d, [])
            held.append(whole.filter(pa.array(lengths == d)))
            while sum(map(len, held)) >= size:
                table = pa.concat_tables(held)
                yield block([table.slice(0, size)], d)
                held[:] = [table.slice(size)]
    for d, held in waiting.items():
        if sum(map(len, held)):
            yield block(held, d)


_BOUND = pa.struct([("score", pa.int64()), ("row", pa.int64()), ("id", pa.int64())])


class PackedBlock:
    """Vectors whose components stand in fields of wide integers, one integer per component."""

    def __init__(self, v: np.ndarray, largest: int) -> None:
        """``v`` has one row per component; ``largest`` bounds the components of vectors to be scored with it."""
        self.size, self.shift = v.shape[1], int(np.abs(v).max(initial=0))
        most = len(v) * largest * 2 * self.shift  # of any field, so that none spills into the next
        self.field = np.dtype("<u4" if most < 2**32 else "<u8")
        self.wide = [int.from_bytes((row.astype(np.int64) + self.shift).astype(self.field).tobytes(), "little") for row in v]

    def scores(self, anchor: list[int]) -> np.ndarray:
        """Inner products of all vectors with one."""
        more = sum(a * w for a, w in zip(anchor, self.wide) if a > 0)
        less = sum(-a * w for a, w in zip(anchor, self.wide) if a < 0)
        return self._fields(more) - self._fields(less) - self.shift * sum(anchor)

    def _fields(self, total: int) -> np.ndarray:
        return np.frombuffer(total.to_bytes(self.size * self.field.itemsize, "little"), self.field).astype(np.int64)


def _visit(batches: Iterator[pa.RecordBatch], best) -> Iterator[pa.RecordBatch]:
    """What ``best`` finds for each anchor of a block among the rows of another."""
    seen, packed, block = None, None, None
    for batch in batches:
        for pair in batch.to_pylist():
            if pair["d"] != pair["d_a"]:
                continue
            d, own = pair["d"], np.frombuffer(pair["v_a"], np.int32).reshape(pair["d"], pair["n_a"])
            largest = max(int(np.abs(own).max(initial=0)), 1)
            if seen is None or seen[0] != pair["row"] or seen[1] < largest:  # a block often meets several anchor blocks in turn
                packed = PackedBlock(np.frombuffer(pair["v"], np.int32).reshape(d, pair["n"]), largest)
                block = {c: np.frombuffer(pair[c], np.int64) for c in ("id", "label", "row")}
                seen = pair["row"], largest
            ids, labels, rows = (np.frombuffer(pair[f"{c}_a"], np.int64).tolist() for c in ("id", "label", "row"))
            for i, anchor in enumerate(own.T.tolist()):
                about = {"id": ids[i], "label": labels[i], "row": rows[i], "bounds": (pair["bounds_a"] or [[]] * len(ids))[i]}
                yield from best(block, about, packed.scores(anchor))


def _first(scores: np.ndarray, at: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` places of ``at`` with the highest scores; places are in the order of ids, which breaks ties."""
    if len(at) > count:
        least = np.partition(scores[at], len(at) - count)[len(at) - count]
        at = at[scores[at] >= least]
    return at[np.argsort(-scores[at], kind="stable")][:count]


def _positives(block: dict, anchor: dict, scores: np.ndarray, count: int) -> Iterator[pa.RecordBatch]:
    at = _first(scores, np.flatnonzero((block["label"] == anchor["label"]) & (block["row"] != anchor["row"])), count)
    if len(at):
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), anchor["row"])), pa.array(block["row"][at]), pa.array(block["id"][at]), pa.array(scores[at])],
                                         ["anchor", "row", "id", "score"])


def _negatives(block: dict, anchor: dict, scores: np.ndarray, count: int, least_percent: int) -> Iterator[pa.RecordBatch]:
    others = np.flatnonzero(block["label"] != anchor["label"])
    for bound in anchor["bounds"]:
        top = bound["score"]
        at = _first(scores, others[(scores[others] <= top) & (scores[others] >= -(-least_percent * top // 100))], count)
        if len(at):
            fixed = [pa.array(np.full(len(at), x, np.int64)) for x in (anchor["row"], anchor["id"], bound["row"], bound["id"], top)]
            yield pa.RecordBatch.from_arrays([*fixed, pa.array(block["row"][at]), pa.array(block["id"][at]), pa.array(scores[at])], [
                "anchor", "anchor_id", "positive", "positive_id", "positive_score", "row", "id", "score"])
