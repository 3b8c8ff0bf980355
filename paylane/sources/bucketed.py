"""Payment stores bucketed by their key, so that an insert never moves what is stored already.

A plain folder of Parquet files says nothing about where a key lies: checking new ids against it
shuffles all stored ids, each time. A bucketed table keeps each id in the bucket of its hash. Spark
then shuffles the new rows alone to these buckets, and the cost of an insert's shuffle follows the new
rows and not the store's age.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class BucketedStore:
    """A table of Parquet files at ``path``, bucketed by ``key``, under ``name`` in the session's catalog.

    The bucket count is fixed when the store is made. Choose it so that a bucket fits a task when the
    store has grown to its full size.
    """

    name: str
    path: str
    buckets: int
    key: str = "payment_id"

    def create(self, rows: DataFrame) -> None:
        """Make the store from ``rows``; a table that has the name already is an error."""
        self._write(rows, "errorifexists")

    def append(self, rows: DataFrame) -> None:
        """Add rows, one file per bucket. Spark commits them together or not at all."""
        self._write(rows, "append")

    def attach(self, spark: SparkSession, schema: StructType) -> None:
        """Name a store that an earlier session made, where the catalog didn't outlive that session."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE {self.name} ({columns}) USING parquet CLUSTERED BY (`{self.key}`) "
                  f"INTO {self.buckets} BUCKETS LOCATION '{self.path}'")

    def read(self, spark: SparkSession) -> DataFrame:
        """The store's rows as of now."""
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name)

    def _write(self, rows: DataFrame, mode: str) -> None:
        (rows.repartition(self.buckets, self.key).write.mode(mode).format("parquet").option("path", self.path)
         .bucketBy(self.buckets, self.key).saveAsTable(self.name))
