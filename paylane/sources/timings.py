"""Timing tables: two recorded layouts mapped onto one layout of named measures.

Layout H comes from the load-test harness, layout P from the processor.  Both
become ``payment_type, route, database, db_ms, router_ms, total_ms`` with NaN
read as null.  The layouts time different spans (H's total includes storage,
P's total is routing only), so statistics never pool rows of both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylane.functions.columns import nan_to_null

MEASURES = ("db", "router", "total")
MEASURE_COLUMNS = {"db": "db_ms", "router": "router_ms", "total": "total_ms"}

# Source column of each common column, per layout.
LAYOUTS = {
    "H": {"payment_type": "payment_type", "route": "router_type", "database": "database_type",
          "db_ms": "persistence_time", "router_ms": "router_processing_time",
          "total_ms": "total_time_ms"},
    "P": {"payment_type": "payment_type", "route": "router_type", "database": "database",
          "db_ms": "db_persistence_time_ms", "router_ms": "kafka_time_ms",
          "total_ms": "total_time_ms"},
}
COMMON_COLUMNS = ["payment_type", "route", "database", "db_ms", "router_ms", "total_ms"]


def to_common(df: DataFrame, layout: str) -> DataFrame:
    """Rename one layout's columns to the common layout; NaN becomes null."""
    mapping = LAYOUTS[layout]
    cols = []
    for name in COMMON_COLUMNS:
        src = F.col(mapping[name])
        cols.append((nan_to_null(src) if name.endswith("_ms") else src).alias(name))
    return df.select(*cols)


def harness(df: DataFrame) -> DataFrame:
    return to_common(df, "H")


def processor(df: DataFrame) -> DataFrame:
    return to_common(df, "P")


def load_timings(harness_rows: DataFrame, processor_rows: DataFrame) -> DataFrame:
    """Rows of both layouts in the common layout, tagged 'H' or 'P'."""
    h = harness(harness_rows).withColumn("layout", F.lit("H"))
    p = processor(processor_rows).withColumn("layout", F.lit("P"))
    return h.unionByName(p).select("layout", *COMMON_COLUMNS)


def mask_slow(df: DataFrame, columns: list[str], cap: float = 100.0) -> DataFrame:
    """Null each listed value above ``cap`` (or NaN) on its own; rows are kept."""
    return df.withColumns({c: F.when(F.col(c) <= F.lit(cap), F.col(c)) for c in columns})
