"""Report documents: the load-run metrics document and the full latency report.

Both are long tables ``(section, group_key, measure, stat, value)`` built
from the statistics operators, so a report is a union of small aggregates
and can be written as one Parquet table partitioned by section.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylane.functions.columns import round_half_even
from paylane.operators import boxes, stats, summaries

REPORT_COLUMNS = ["section", "group_key", "measure", "stat", "value"]


def to_long(df: DataFrame, section: str, key: str | None, stat_cols: list[str],
            measure_col: str | None = None) -> DataFrame:
    """Flatten a statistics table into report rows."""
    group = F.col(key).cast("string") if key else F.lit(None).cast("string")
    measure = F.col(measure_col) if measure_col else F.lit(None).cast("string")
    entries = [F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("value")) for s in stat_cols]
    return df.select(F.lit(section).alias("section"), group.alias("group_key"),
                     measure.alias("measure"), F.inline(F.array(*entries)))


def run_metrics(t: DataFrame, duration_s: float) -> DataFrame:
    """Run summary of a harness timing table.

    ``errors`` counts rows without a total latency (the harness records no
    failure flag); the duration is the caller's.
    """
    return t.agg(
        F.count(F.lit(1)).alias("total_payments"),
        F.count_if(F.col("total_ms").isNull()).alias("errors"),
        F.coalesce(F.avg("total_ms"), F.lit(0.0)).alias("avg_total_ms"),
        F.lit(float(duration_s)).alias("total_duration_s"))


def metrics_report(t: DataFrame, duration_s: float = 0.0) -> DataFrame:
    """Run summary, per-type latency metrics and per-store persistence metrics."""
    return (to_long(run_metrics(t, duration_s), "summary", None,
                    ["total_payments", "errors", "avg_total_ms", "total_duration_s"])
            .unionByName(to_long(stats.metrics_by_type(t), "metrics_by_type", "payment_type",
                                 ["count", "avg_total_ms", "avg_db_ms", "avg_router_ms", "p50", "p95", "p99"]))
            .unionByName(to_long(stats.metrics_by_database(t), "metrics_by_database", "database",
                                 ["count", "avg_db_ms"])))


def timing_report(t: DataFrame, cap: float = 100.0) -> DataFrame:
    """Distributions, slow shares, summaries and box data of a harness timing table.

    All sections but the slow shares read one table of statistics (:mod:`paylane.operators.summaries`):
    each of its rows gives the entries of every section that it belongs to.
    """
    row = summaries.latency_summaries(t, cap)
    whole, by_type, by_store, by_route = (F.col("dimension") == d for d in (summaries.WHOLE, "payment_type", "database", "route"))
    capped, measure = F.col("capped"), F.col("measure")
    dist = _entries("distribution_by_", {s: s for s in ["count", "mean", "median", "std", "min", "max", "p95"]}, 2)
    summ = _entries("summary_by_", {"count": "timed", "mean": "mean", "median": "median", "p95": "p95"}, 2)
    box = {c: f"box_{c}" for c in boxes.BOX_COLUMNS} | {"n": "count", "mean": "mean"}
    own_box = (by_store & (measure == "db")) | (by_type & (measure == "total")) | (by_route & (measure == "router"))
    found = F.flatten(F.array(
        _where(whole, _entries("headline", {"total_payments": "rows", "avg_total_ms": "mean", "p95_total_ms": "p95"})),
        _where(~capped & (by_type | by_store), dist),
        _where(~capped & (by_type | by_route), summ),
        _where(capped, _entries("box_capped", box)),
        _where(~capped & own_box, _entries("box_by_dimension", box))))
    return row.select(F.inline(found)).select(*REPORT_COLUMNS).unionByName(
        to_long(stats.slow_share(t, cap), "slow_share", None, ["slow_count", "non_null", "slow_pct"], "measure"))


def _where(condition: Column, entries: Column) -> Column:
    return F.when(condition, entries).otherwise(F.slice(entries, 1, 0))


def _entries(section: str, columns: dict[str, str], digits: int | None = None) -> Column:
    """Report entries of one row of latency summaries: ``columns`` maps each statistic to its column.

    A section named ``..._by_`` ends with the row's dimension. Values are rounded half to even to
    ``digits``; without digits, missing ones are 0.
    """
    boxed, headline = section.startswith("box"), section == "headline"
    name = F.lit(section)
    if section.endswith("_by_"):
        name = F.concat(name, F.when(F.col("dimension") == "payment_type", "type").otherwise(F.col("dimension")))
    group = F.concat_ws(":", "dimension", "group_key") if boxed else F.when(F.lit(not headline), F.col("group_key"))
    out = []
    for stat, column in columns.items():
        value = F.col(column).cast("double")
        if digits is None:
            value = F.coalesce(value, F.lit(0.0))
        elif stat != "count":
            value = round_half_even(value, digits)
        out.append(F.struct(name.alias("section"), group.alias("group_key"),
                            F.when(F.lit(not headline), F.col("measure")).alias("measure"),
                            F.lit(stat).alias("stat"), value.alias("value")))
    return F.array(*out)
