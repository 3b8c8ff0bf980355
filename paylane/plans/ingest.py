"""Feed ingest: raw JSON messages to a typed payments table and a quarantine.

The checked feed is staged once in the shared folder; the valid table (typed
payment columns) and the quarantine (raw body and error codes) are written
from there, so every feed row is parsed once.  A lost executor costs the tasks
it ran, not a second parse, and each output is written with overwrite, so a
retried write lands every row in exactly one output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylane.schema import PAYMENT_COLUMNS
from paylane.session import Staging
from paylane.sources import feed

RESULT_COLUMNS = ["seq", "payment_id", "type", "amount", "currency", "created_at", "errors", "valid"]
QUARANTINE_COLUMNS = ["seq", "received_at", "source", "body", "errors", "payment_id", "type",
                      "amount", "currency", "created_at"]


def write_checked(feed_rows: DataFrame, run_time: dt.datetime, valid_path: str,
                  quarantine_path: str) -> None:
    """Parse and check a feed batch once; write the valid and quarantine tables."""
    staging = Staging(feed_rows.sparkSession, "feed_ingest")
    checked = staging.table("checked", feed.ingest(feed_rows, run_time))
    try:
        checked.filter("valid").select(*PAYMENT_COLUMNS).write.mode("overwrite").parquet(valid_path)
        (checked.filter(~F.col("valid")).select(*QUARANTINE_COLUMNS)
         .write.mode("overwrite").parquet(quarantine_path))
    finally:
        staging.drop("checked")


def ingest_payment_feed(spark: SparkSession, feed_rows: DataFrame, out_dir: str,
                        run_time: dt.datetime) -> DataFrame:
    """Ingest a feed batch under ``out_dir``; one result row per feed row."""
    write_checked(feed_rows, run_time, f"{out_dir}/valid", f"{out_dir}/quarantine")
    valid = spark.read.parquet(f"{out_dir}/valid").select(
        "seq", "payment_id", "type", "amount", "currency", "created_at",
        F.array().cast("array<string>").alias("errors"), F.lit(True).alias("valid"))
    bad = spark.read.parquet(f"{out_dir}/quarantine").select(
        "seq", "payment_id", "type", "amount", "currency", "created_at", "errors",
        F.lit(False).alias("valid"))
    return valid.unionByName(bad)
