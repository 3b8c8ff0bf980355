"""Readers for the payment tables, each with an explicit schema.

Tables are Parquet files or folders named ``<name>.parquet`` under one base
folder.  Reading with an explicit schema keeps types stable and lets Catalyst
prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paylane.schema import PAYMENT_SCHEMA

S, D, L, TS, NTZ = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, d, True) for n, d in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "payments": PAYMENT_SCHEMA,
    "payment_feed": _struct(("seq", L), ("received_at", TS), ("source", S), ("body", S)),
    "topic_messages": _struct(("topic", S), ("key", S), ("value", S),
                              ("kafka_partition", T.IntegerType()), ("kafka_offset", L),
                              ("published_at", TS)),
    "payment_rows": _struct(("payment_id", S), ("type", S), ("amount", T.DecimalType(20, 2)),
                            ("currency", S), ("status", S), ("created_at", NTZ),
                            ("metadata", S), ("data", S)),
    "payment_docs": _struct(("payment_id", S), ("type", S), ("doc", S), ("object_id", S)),
    "kv_entries": _struct(("key", S), ("value", S), ("seq", L), ("written_at", TS)),
    "routing_log": _struct(("payment_id", S), ("payment_type", S), ("route", S),
                           ("route_status", S), ("started_at", TS), ("flush_started_at", TS),
                           ("ended_at", TS), ("error", S)),
    "storage_log": _struct(("payment_id", S), ("database", S), ("started_at", TS),
                           ("ended_at", TS), ("error", S)),
    "harness_timings": _struct(("payment_type", S), ("database_type", S), ("router_type", S),
                               ("total_time_ms", D), ("persistence_time", D),
                               ("router_processing_time", D)),
    "processor_timings": _struct(("payment_type", S), ("router_type", S), ("database", S),
                                 ("db_persistence_time_ms", D), ("kafka_time_ms", D),
                                 ("total_time_ms", D)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Creation times are naive UTC wall times and instants are converted to
    them, so every job assumes a UTC session; the table readers set it.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one named table from ``base_dir`` with its explicit schema (in a UTC session)."""
    ensure_utc(spark)
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
