"""Keyed results of streams whose work per batch follows the batch, however long the stream has run.

:class:`FirstWrites` keeps first-write-wins keys in a state store; :class:`LatestRows` keeps the newest
row of each key as a log with compacted snapshots.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylane.session import list_folder, path_exists, settings

ROCKSDB = {"spark.sql.streaming.stateStore.providerClass":
           "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def run_until_done(writer, checkpoint: str) -> None:
    """Start a stream with an available-now trigger and wait until it has consumed all input."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def write_once(rows: DataFrame, path: str) -> None:
    """Write a batch's output unless an earlier try completed it, so that files never change under a reader."""
    if not path_exists(rows.sparkSession, f"{path}/_SUCCESS"):
        rows.write.mode("overwrite").parquet(path)


class FirstWrites:
    """Keys that only their first write may take, over all batches and what was held before.

    Each batch offers at most one candidate per key. A second stream over the offered keys drops those
    seen before; its state, in RocksDB, holds the keys and never expires. Keys held before
    the stream began are offered first of all, once, so no batch reads them again.
    """

    def __init__(self, spark: SparkSession, path: str, checkpoint: str, keys: dict[str, str]) -> None:
        """``keys`` maps key columns to their SQL types."""
        self.spark, self.path, self.checkpoint, self.keys = spark, path, checkpoint, keys
        self.schema = ", ".join(f"{name} {kind}" for name, kind in keys.items()) + ", batch long"

    def begin(self, held: DataFrame) -> None:
        """Take the keys held before the stream; does nothing after a restart."""
        if not path_exists(self.spark, f"{self.path}/begun/_SUCCESS"):
            write_once(held.select(*self.keys).distinct(), f"{self.path}/offered/batch=-1")
            self.settle(lambda taken, trigger: None)
            write_once(self.spark.range(1), f"{self.path}/begun")

    def offer(self, candidates: DataFrame, batch: int) -> None:
        """Offer a batch's candidates, one row per key."""
        write_once(candidates.select(*self.keys), f"{self.path}/offered/batch={batch}")

    def settle(self, use: Callable[[DataFrame, int], None]) -> None:
        """Admit all keys offered since; ``use`` gets each trigger's admitted keys with their batch."""
        offered = self.spark.readStream.schema(self.schema).parquet(f"{self.path}/offered")

        def save(fresh: DataFrame, trigger: int) -> None:
            path = f"{self.path}/admitted/trigger={trigger}"
            fresh.where("batch >= 0").write.mode("overwrite").parquet(path)
            use(self.spark.read.schema(self.schema).parquet(path), trigger)

        with settings(self.spark, ROCKSDB):
            run_until_done(offered.dropDuplicates(list(self.keys)).writeStream.foreachBatch(save), f"{self.checkpoint}/keys")

    def admitted(self) -> DataFrame:
        """All admitted keys with the batch that brought them."""
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/admitted/*")


class LatestRows:
    """The newest row of every key, kept as one file set per batch and a snapshot of all earlier ones.

    After batches 1, 2, 4, 8 ... the snapshot and all batches since are merged into a new snapshot. So a
    row is rewritten a few times only, and the current rows are those of one snapshot and of no more
    batches than it covers.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | T.StructType, keys: list[str], order: list[str]) -> None:
        """The row with the greatest ``order`` columns is a key's newest."""
        self.spark, self.path, self.schema, self.keys, self.order = spark, path, schema, keys, order

    def newest(self, rows: DataFrame) -> DataFrame:
        """One row per key; a hot key sends one row per task."""
        rest = [c for c in rows.columns if c not in (*self.keys, *self.order)]
        last = F.max(F.struct(*self.order, *rest)).alias("last")
        return rows.groupBy(*self.keys).agg(last).select(*self.keys, "last.*").select(*rows.columns)

    def write(self, rows: DataFrame, batch: int) -> None:
        """Add a batch; a replayed one, which must run whole to restore its stream's state, replaces its own files."""
        self.newest(rows).write.mode("overwrite").parquet(f"{self.path}/batches/{batch}")
        if batch & (batch + 1) == 0:
            write_once(self.newest(self._read(batch)), f"{self.path}/snapshots/{batch}")

    def current(self) -> DataFrame:
        """The newest row of every key after the last batch written."""
        return self.newest(self._read(max((int(name) for name in list_folder(self.spark, f"{self.path}/batches")), default=-1)))

    def _read(self, batch: int) -> DataFrame:
        known = [b for b in ((1 << i) - 1 for i in range(batch.bit_length() + 1)) if b <= batch
                 and path_exists(self.spark, f"{self.path}/snapshots/{b}/_SUCCESS")]
        base = known[-1] if known else -1
        paths = [f"{self.path}/snapshots/{base}"] * bool(known) + [f"{self.path}/batches/{b}" for b in range(base + 1, batch + 1)]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)
