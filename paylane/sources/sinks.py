"""Writers for the tables a job produces.

Writes go to Parquet (or CSV/JSON for exports) with explicit modes.  A job
that must survive lost executors and replays writes each output to its own
folder with ``overwrite`` so a retried write replaces, never duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "append", partitions: int | None = None) -> None:
    """Append a frame to a relational table over JDBC.

    ``partitions`` bounds the number of concurrent connections (one per
    partition writing).  The table's primary key still applies on the
    database side; the key rules of :mod:`paylane.operators.stores` decide
    which rows are sent.
    """
    out = df.coalesce(partitions) if partitions else df
    out.write.mode(mode).jdbc(url, table, properties=properties or {})


def truncate_jdbc(spark, url: str, table: str, schema: DataFrame,
                  properties: dict[str, str] | None = None) -> None:
    """Empty a JDBC table and keep its definition (a full-refresh load's first step)."""
    (spark.createDataFrame([], schema.schema).write.mode("overwrite")
     .option("truncate", "true").jdbc(url, table, properties=properties or {}))
