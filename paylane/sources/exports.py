"""Exports named by run stamp: timing rows as CSV, statistics as one JSON document.

Both ``performance_data_<stamp>.csv`` and ``performance_stats_<stamp>.json`` are single files, for
tools that read no folders. One task writes each, row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylane.functions.columns import nan_to_null
from paylane.operators import stats
from paylane.session import write_single_file

STAMP_FORMAT = "%Y%m%d_%H%M%S"
TIMING_CSV_COLUMNS = ["payment_type", "router_type", "database", "db_persistence_time_ms",
                      "kafka_time_ms", "total_time_ms"]
TIMING_CSV_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in TIMING_CSV_COLUMNS[:3]]
    + [T.StructField(c, T.DoubleType()) for c in TIMING_CSV_COLUMNS[3:]])


def run_stamp(when: dt.datetime | None = None) -> str:
    return (when or dt.datetime.now(dt.timezone.utc)).strftime(STAMP_FORMAT)


def write_timings_csv(processor_rows: DataFrame, out_dir: str, stamp: str) -> str:
    """Write processor timing rows as one CSV file with a header; NaN and null as empty fields.

    Empty text is quoted, so it isn't taken for null.
    """
    path = f"{out_dir.rstrip('/')}/performance_data_{stamp}.csv"
    rows = processor_rows.select(*[nan_to_null(F.col(c)).alias(c) if c.endswith("_ms") else F.col(c)
                                   for c in TIMING_CSV_COLUMNS])
    return write_single_file(rows, path, "csv", header="true", escape='"', emptyValue='""',
                             ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")


def read_timings_csv(spark: SparkSession, path: str) -> DataFrame:
    # Fields without quotes and text become this value, and then null; quoted empty ones stay.
    missing = "\x00"
    return spark.read.schema(TIMING_CSV_SCHEMA).options(header="true", multiLine="true", escape='"', nullValue=missing).csv(path)


# Statistic names of each section of the statistics document.
SECTION_STATS = {
    "summary": ["total_payments", "avg_total_ms", "p95_total_ms", "avg_db_ms", "avg_router_ms"],
    "by_payment_type": ["count", "avg_total_ms", "p95_total_ms"],
    "by_database": ["count", "avg_db_ms", "p95_db_ms"],
}


def _long(df: DataFrame, section: str, key: str | None) -> DataFrame:
    entries = [F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("value"))
               for s in SECTION_STATS[section]]
    group = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(F.lit(section).alias("section"), group.alias("group_key"),
                     F.inline(F.array(*entries)))


def stats_rows(t: DataFrame) -> DataFrame:
    """The statistics document flattened to ``(section, group_key, stat, value)``."""
    return (_long(stats.overall_stats(t), "summary", None)
            .unionByName(_long(stats.total_latency_by_type(t), "by_payment_type", "payment_type"))
            .unionByName(_long(stats.persistence_latency_by_database(t), "by_database", "database")))


def _stat_map(filter_section: str) -> Column:
    pick = F.col("section") == F.lit(filter_section)
    return F.map_from_entries(F.filter(F.collect_list(F.when(pick, F.struct("group_key", "stats"))),
                                       lambda x: x.isNotNull()))


def write_stats_json(t: DataFrame, out_dir: str, stamp: str) -> str:
    """Write one JSON document: summary, by_payment_type, by_database and timestamp."""
    path = f"{out_dir.rstrip('/')}/performance_stats_{stamp}.json"
    rows = stats_rows(t)
    per_group = rows.groupBy("section", "group_key").agg(
        F.map_from_entries(F.collect_list(F.struct("stat", "value"))).alias("stats"))
    summary = F.first(F.when(F.col("section") == F.lit("summary"), F.col("stats")), ignorenulls=True)
    doc = per_group.withColumn("group_key", F.coalesce("group_key", F.lit(""))).agg(
        summary.alias("summary"),
        _stat_map("by_payment_type").alias("by_payment_type"),
        _stat_map("by_database").alias("by_database"),
        F.lit(stamp).alias("timestamp"))
    return write_single_file(doc, path, "json")


STATS_DOC_SCHEMA = T.StructType([
    T.StructField("summary", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("by_payment_type", T.MapType(T.StringType(), T.MapType(T.StringType(), T.DoubleType()))),
    T.StructField("by_database", T.MapType(T.StringType(), T.MapType(T.StringType(), T.DoubleType()))),
    T.StructField("timestamp", T.StringType()),
])


def read_stats_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a statistics document back as ``(section, group_key, stat, value)`` rows."""
    doc = spark.read.schema(STATS_DOC_SCHEMA).json(path)
    summary = doc.select(F.lit("summary").alias("section"), F.lit(None).cast("string").alias("group_key"),
                         F.explode("summary").alias("stat", "value"))

    def nested(section: str) -> DataFrame:
        groups = doc.select(F.explode(section).alias("group_key", "m"))
        return groups.select(F.lit(section).alias("section"), "group_key",
                             F.explode("m").alias("stat", "value"))
    return summary.unionByName(nested("by_payment_type")).unionByName(nested("by_database"))
