"""Latency statistics of several groupings from one ranked table.

A report needs medians, percentiles and boxes by type, store and route, each with and without slow
values. Ranking the rows once per grouping would repeat the most expensive step. Here each row is
stacked once per grouping and measure, equal values of a group are counted, and one range-partitioned
table of these counts gives all ranks and whiskers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylane.operators import boxes, ranks
from paylane.sources.timings import MEASURE_COLUMNS

#: The dimension of the one group that holds every row.
WHOLE = "whole"
GROUPS = {WHOLE: ["total"], "payment_type": ["db", "router", "total"], "database": ["db", "total"], "route": ["router", "total"]}
CAPPED = {"payment_type": ["db", "router", "total"], "database": ["db", "total"]}
KEYS = ["dimension", "group_key", "measure", "capped"]


def latency_summaries(t: DataFrame, cap: float) -> DataFrame:
    """One row per dimension, group, measure and ``capped`` (values above ``cap`` left out).

    Columns: ``rows``; ``timed`` (rows with a total latency); count, mean, std, min, max of the
    measure; median and p95 with linear interpolation; and the box's quartiles and whiskers. Groups
    with a null key are left out. The group of all rows is there even if ``t`` is empty.
    """
    stacked = _stack(t, cap)
    value = F.col("value")
    base = stacked.groupBy(*KEYS).agg(
        F.count("present").alias("rows"), F.count("total_ms").alias("timed"), F.count(value).alias("count"), F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"), F.min(value).alias("min"), F.max(value).alias("max"))
    placed = ranks.placed_counts(stacked, KEYS, ["value"])
    orders = ranks.covered_ranks(placed).groupBy(ranks.GROUP).agg(
        ranks.interpolated("value", 50.0).alias("median"), ranks.interpolated("value", 95.0).alias("p95"),
        *[ranks.value_at("value", f).alias(f"box_{q}") for q, f in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))])
    reach = boxes.WHISKER_IQR * (F.col("box_q3") - F.col("box_q1"))
    boxed = placed.join(orders, ranks.GROUP).groupBy(ranks.GROUP, *orders.columns[1:]).agg(
        F.min(F.when(value >= F.col("box_q1") - reach, value)).alias("box_lower_whisker"),
        F.max(F.when(value <= F.col("box_q3") + reach, value)).alias("box_upper_whisker"))
    return base.withColumn(ranks.GROUP, ranks.group_key(KEYS)).join(boxed, ranks.GROUP, "left").drop(ranks.GROUP)


def _stack(t: DataFrame, cap: float) -> DataFrame:
    entries = []
    for capped, groups in ((False, GROUPS), (True, CAPPED)):
        for dimension, measures in groups.items():
            for measure in measures:
                value = F.col(MEASURE_COLUMNS[measure]).cast("double")
                entries.append(F.struct(
                    F.lit(dimension).alias("dimension"), (F.lit("") if dimension == WHOLE else F.col(dimension).cast("string")).alias("group_key"),
                    F.lit(measure).alias("measure"), F.lit(capped).alias("capped"),
                    (F.when(value <= F.lit(cap), value) if capped else value).alias("value"),
                    F.col("total_ms").cast("double").alias("total_ms"), F.lit(True).alias("present")))
    nothing = t.sparkSession.range(1).select(
        F.lit(WHOLE).alias("dimension"), F.lit("").alias("group_key"), F.lit("total").alias("measure"), F.lit(False).alias("capped"),
        *[F.lit(None).cast(kind).alias(c) for c, kind in (("value", "double"), ("total_ms", "double"), ("present", "boolean"))])
    return t.select(F.inline(F.array(*entries))).where("group_key is not null").unionByName(nothing)
