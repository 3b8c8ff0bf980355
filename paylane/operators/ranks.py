"""Exact order statistics for groups of any size, in one way at every size.

Spark's exact ``percentile`` aggregate keeps the distinct values of a group in one task. Here no
task ever holds a group:

1. Count the rows per (group, column, value). Equal values become one row, however many there are.
2. Range-partition these counts by group, column and value, so a hot group spreads over many
   partitions, and checkpoint them: every later step sees the same partitions.
3. Sum the counts per partition and group. A running sum over this small table, and another inside
   each partition, give the ranks that each value covers.
4. One aggregation picks the values at the wanted ranks.

Percentiles with linear interpolation take the values at ``floor`` and ``ceil`` of ``(n-1)*p/100``;
box quartiles take rank ``floor(n*p)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylane.session import checkpoint_dir

GROUP, COLUMN, PART = "__group", "__column", "__part"


def group_key(keys: list[str]) -> Column:
    """One non-null text key per group; null key values stay distinct from any text."""
    if not keys:
        return F.lit("")
    return F.to_json(F.struct(*[F.col(k) for k in keys]))


def placed_counts(df: DataFrame, keys: list[str], columns: list[str], partitions: int | None = None) -> DataFrame:
    """Rows per (group, column, value), range-partitioned, with the partition's number."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = df.select(group_key(keys).alias(GROUP), F.inline(F.array(*[
        F.struct(F.lit(c).alias(COLUMN), F.col(c).cast("double").alias("value")) for c in columns])))
    counts = values.where("value is not null").groupBy(GROUP, COLUMN, "value").agg(F.count("*").alias("rows"))
    return counts.repartitionByRange(n, GROUP, COLUMN, "value").withColumn(PART, F.spark_partition_id()).checkpoint()


def value_ranks(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Distinct values per group and column with the 0-based ranks ``low <= rank < high`` they cover.

    ``n`` is the number of non-null values of the group's column.
    """
    return covered_ranks(placed_counts(df, keys, columns))


def covered_ranks(placed: DataFrame) -> DataFrame:
    """:func:`value_ranks` of a table made by :func:`placed_counts`."""
    whole = Window.partitionBy(GROUP, COLUMN)
    before = whole.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(GROUP, COLUMN, PART).agg(F.sum("rows").alias("rows")).select(
        GROUP, COLUMN, PART, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"),
        F.sum("rows").over(whole).alias("n"))
    inside = Window.partitionBy(GROUP, COLUMN, PART).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    high = F.col("first") + F.col("upto")
    return placed.withColumn("upto", F.sum("rows").over(inside)).join(parts, [GROUP, COLUMN, PART]).select(
        GROUP, COLUMN, "value", "n", (high - F.col("rows")).alias("low"), high.alias("high"))


def _at(column: str, rank: Column) -> Column:
    """The column's value at a rank, as an aggregate over :func:`value_ranks`."""
    here = (F.col(COLUMN) == column) & (F.col("low") <= rank) & (rank < F.col("high"))
    return F.max(F.when(here, F.col("value")))


def value_at(column: str, fraction: float) -> Column:
    """The column's value at 0-based rank ``floor(n*fraction)``, as an aggregate over :func:`value_ranks`."""
    return _at(column, F.floor(F.col("n") * F.lit(fraction)))


def interpolated(column: str, p: float) -> Column:
    """The column's percentile ``p`` (0..100) with linear interpolation, as an aggregate over :func:`value_ranks`."""
    place = (F.col("n") - 1) * F.lit(p) / 100.0
    low, high = _at(column, F.floor(place)), _at(column, F.ceil(place))
    share = F.max(F.when(F.col(COLUMN) == column, place - F.floor(place)))
    return low + (high - low) * share


def exact_percentiles(df: DataFrame, keys: list[str], percentiles: list[tuple[str, str, float]]) -> DataFrame:
    """Per group: each ``(name, column, rank 0..100)`` with linear interpolation, null when empty.

    Groups whose values are all null are absent. Rows are keyed by :data:`GROUP`.
    """
    found = value_ranks(df, keys, list(dict.fromkeys(c for _, c, _ in percentiles)))
    return found.groupBy(GROUP).agg(*[interpolated(column, p).alias(name) for name, column, p in percentiles])


def rank_quartiles(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group: the values at 0-based ranks floor(n/4), floor(n/2) and floor(3n/4)."""
    return value_ranks(df, keys, [value]).groupBy(GROUP).agg(
        value_at(value, 0.25).alias("q1"), value_at(value, 0.5).alias("median"), value_at(value, 0.75).alias("q3"))
