"""Box-plot statistics: rank quartiles, whiskers and outliers per group.

Over a group's sorted non-null values ``v[0..n-1]`` the quartiles are the
values at 0-based index ``floor(n*p)`` (not interpolated).
Whiskers are the outermost values within 1.5 IQR of the quartiles
(inclusive); outliers lie strictly outside them, which is the same as lying
strictly outside the fences ``q1 - 1.5*IQR`` and ``q3 + 1.5*IQR``.  An empty
group gives zeros.

The work is two aggregations: quartiles, count and mean per group, then the
whiskers as conditional minimum and maximum after joining the per-group
fences back to the values.  The fence table has one row per group and is
counted first: up to ``BROADCAST_GROUPS`` rows it is broadcast and the values
stay where they are; beyond that it is joined by a shuffle with skew splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylane.operators import ranks
from paylane.sources.timings import MEASURE_COLUMNS

WHISKER_IQR = 1.5
#: Most groups whose fences are broadcast.
BROADCAST_GROUPS = 100_000
BOX_COLUMNS = ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "mean"]


def _not_null(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def quartiles(values: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Per group: n, mean and the rank quartiles of ``value`` (nulls skipped)."""
    base = (values.groupBy(*keys).agg(F.count(value).alias("n"), F.avg(value).alias("mean"))
            .withColumn(ranks.GROUP, ranks.group_key(keys)))
    return base.join(ranks.rank_quartiles(values, keys, value), ranks.GROUP, "left").drop(ranks.GROUP)


def fences(quarts: DataFrame, keys: list[str]) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return quarts.select(*keys, (F.col("q1") - WHISKER_IQR * iqr).alias("low_fence"),
                         (F.col("q3") + WHISKER_IQR * iqr).alias("high_fence"))


def _fenced(values: DataFrame, quarts: DataFrame, keys: list[str]) -> DataFrame:
    """Values with the fences of their group; ``quarts`` is a checkpointed table."""
    limits = fences(quarts, keys)
    return values.join(F.broadcast(limits) if quarts.count() <= BROADCAST_GROUPS else limits, keys)


def box_stats(df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Box statistics of ``value`` per group of ``keys`` (null keys dropped)."""
    values = df.filter(_not_null(keys)).select(*keys, value)
    quarts = quartiles(values, keys, value).checkpoint()
    v = F.col(value)
    whiskers = (_fenced(values.filter(v.isNotNull()), quarts, keys)
                .groupBy(*keys)
                .agg(F.min(F.when(v >= F.col("low_fence"), v)).alias("lower_whisker"),
                     F.max(F.when(v <= F.col("high_fence"), v)).alias("upper_whisker")))
    zero = F.lit(0.0)
    joined = quarts.join(whiskers, keys, "left")
    return joined.select(
        *keys,
        F.col("n"),
        *[F.coalesce(F.col(c), zero).alias(c)
          for c in ["q1", "median", "q3", "lower_whisker", "upper_whisker", "mean"]])


def outlier_rows(df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Every row whose value lies strictly outside its group's whiskers, with its ``side``."""
    rows = df.filter(_not_null(keys))
    v = F.col(value)
    fenced = _fenced(rows.filter(v.isNotNull()), quartiles(rows, keys, value).checkpoint(), keys)
    side = F.when(v < F.col("low_fence"), F.lit("low")).when(v > F.col("high_fence"), F.lit("high"))
    return fenced.select(*df.columns, side.alias("side")).filter(F.col("side").isNotNull())


def box_outliers(df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Every value strictly outside its group's whiskers, with its side.

    Duplicates are kept: one output row per qualifying input row.
    """
    return outlier_rows(df.select(*keys, value), keys, value).withColumnRenamed(value, "value")


def stack_measures(t: DataFrame, plan: list[tuple[str, str]]) -> DataFrame:
    """Rows ``(dimension, group_key, measure, value)`` for each (dimension, measure).

    ``plan`` pairs a grouping column of the common layout with a measure
    name; every input row gives one output row per pair.
    """
    entries = [F.struct(F.lit(dim).alias("dimension"),
                        F.col(dim).cast("string").alias("group_key"),
                        F.lit(m).alias("measure"),
                        F.col(MEASURE_COLUMNS[m]).alias("value"))
               for dim, m in plan]
    return t.select(F.inline(F.array(*entries)))


def box_by_dimension(t: DataFrame) -> DataFrame:
    """Boxes of db by database, total by payment type, router by route."""
    stacked = stack_measures(t, [("database", "db"), ("payment_type", "total"), ("route", "router")])
    keys = ["dimension", "group_key", "measure"]
    return box_stats(stacked, keys).select(*keys, *BOX_COLUMNS)


def box_capped(t: DataFrame, cap: float = 100.0) -> DataFrame:
    """Boxes after hiding values above ``cap``: three measures by type, total and db by database."""
    capped = t.withColumns({c: F.when(F.col(c) <= F.lit(cap), F.col(c))
                            for c in MEASURE_COLUMNS.values()})
    plan = [("payment_type", "db"), ("payment_type", "router"), ("payment_type", "total"),
            ("database", "total"), ("database", "db")]
    keys = ["dimension", "group_key", "measure"]
    return box_stats(stack_measures(capped, plan), keys).select(*keys, *BOX_COLUMNS)
