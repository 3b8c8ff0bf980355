"""Latency statistics over timing tables in the common layout.

One helper, :func:`measure_stats`, backs every grouped table: it runs a single
hash aggregation over the groups computing every statistic of every measure
(partial aggregation before the shuffle, one final aggregation after), then
stacks the wide result into one row per group and measure.

Percentiles are exact with linear interpolation at 0-based position
``(n-1)*p/100``, the NumPy and pandas default; ``std`` is the sample standard
deviation.  :mod:`paylane.operators.ranks` finds percentiles without gathering
a group in one task.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylane.functions.columns import round_half_even
from paylane.operators import ranks
from paylane.sources.timings import MEASURE_COLUMNS


STAT_FUNCTIONS = {
    "count": lambda c: F.count(c),
    "mean": F.avg,
    "std": F.stddev_samp,
    "min": F.min,
    "max": F.max,
}
# Named percentiles: output column -> percentile rank in 0..100.
SIX_PERCENTILES = {"p25": 25.0, "p50": 50.0, "p75": 75.0, "p90": 90.0, "p95": 95.0, "p99": 99.0}


def measure_stats(df: DataFrame, keys: list[str], measures: list[str],
                  stats: list[str], percentiles: dict[str, float] | None = None,
                  order: list[str] | None = None, drop_null_keys: bool = True,
                  digits: int | None = None, count_measure: str | None = None) -> DataFrame:
    """Statistics of each measure per group, one row per (group, measure).

    ``measures`` are names of the common layout ('db', 'router', 'total').
    ``order`` lists the output statistic columns in order (default: ``stats``
    then the percentile names).  ``count_measure`` makes ``count`` the number
    of non-null values of that measure on every row of a group.  Values
    (except counts) are rounded half to even to ``digits`` when given.
    """
    percentiles = percentiles or {}
    if drop_null_keys and keys:
        df = df.filter(_all_not_null(keys))
    aggs: list[Column] = []
    pcts: list[tuple[str, str, float]] = []
    for m in measures:
        col = F.col(MEASURE_COLUMNS[m])
        for stat in stats:
            if stat == "count" and count_measure:
                continue
            aggs.append(STAT_FUNCTIONS[stat](col).alias(f"{m}__{stat}"))
        pcts += [(f"{m}__{name}", MEASURE_COLUMNS[m], p) for name, p in percentiles.items()]
    if count_measure and "count" in stats:
        aggs.append(F.count(F.col(MEASURE_COLUMNS[count_measure])).alias("__count"))
    wide = grouped(df, keys, aggs, pcts)

    names = order or (list(stats) + list(percentiles))
    rows = []
    for m in measures:
        fields = {}
        for s in stats:
            fields[s] = F.col("__count") if (s == "count" and count_measure) else F.col(f"{m}__{s}")
        for name in percentiles:
            fields[name] = F.col(f"{m}__{name}")
        out = []
        for name in names:
            value = fields[name]
            if digits is not None and name != "count":
                value = round_half_even(value, digits)
            out.append(value.alias(name))
        rows.append(F.struct(F.lit(m).alias("measure"), *out))
    return wide.select(*keys, F.inline(F.array(*rows)))


def grouped(df: DataFrame, keys: list[str], aggs: list[Column],
            percentiles: list[tuple[str, str, float]]) -> DataFrame:
    """Per group of ``keys``: the named aggregates and percentiles.

    ``percentiles`` lists ``(output name, value column, rank 0..100)``.  Every
    group present in ``df`` appears, with null percentiles when its values
    are all null.
    """
    base = df.groupBy(*keys).agg(*(aggs or [F.count(F.lit(1)).alias("__rows")]))
    if percentiles:
        found = ranks.exact_percentiles(df, keys, percentiles)
        base = base.withColumn(ranks.GROUP, ranks.group_key(keys)).join(found, ranks.GROUP, "left")
    return base.drop(ranks.GROUP, "__rows")


def _all_not_null(keys: list[str]) -> Column:
    cond = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        cond = cond & F.col(k).isNotNull()
    return cond


# --- run metrics (harness layout) -------------------------------------------

def metrics_by_type(t: DataFrame) -> DataFrame:
    """Per type (null its own group): count, means, and p50/p95/p99 of total."""
    zero = F.lit(0.0)
    agg = grouped(t, ["payment_type"], [
        F.count(F.lit(1)).alias("count"),
        F.coalesce(F.avg("total_ms"), zero).alias("avg_total_ms"),
        F.coalesce(F.avg("db_ms"), zero).alias("avg_db_ms"),
        F.coalesce(F.avg("router_ms"), zero).alias("avg_router_ms")],
        [("p50", "total_ms", 50.0), ("p95", "total_ms", 95.0), ("p99", "total_ms", 99.0)])
    return agg.select("payment_type", "count", "avg_total_ms", "avg_db_ms", "avg_router_ms",
                      *[F.coalesce(F.col(n), zero).alias(n) for n in ["p50", "p95", "p99"]])


def metrics_by_database(t: DataFrame) -> DataFrame:
    """Per database label (null its own group): rows and mean db latency."""
    return t.groupBy("database").agg(
        F.count(F.lit(1)).alias("count"),
        F.coalesce(F.avg("db_ms"), F.lit(0.0)).alias("avg_db_ms"))


# --- analyzer tables (processor layout) -------------------------------------

def stats_by(t: DataFrame, keys: list[str]) -> DataFrame:
    """Count, mean, std, min, max of each measure per group; 2 decimals."""
    return measure_stats(t, keys, ["db", "router", "total"],
                         ["count", "mean", "std", "min", "max"], digits=2)


def percentiles_by(t: DataFrame, keys: list[str]) -> DataFrame:
    """Six exact percentiles of each measure per group; 2 decimals."""
    return measure_stats(t, keys, ["db", "router", "total"], [], SIX_PERCENTILES, digits=2)


def overall_stats(t: DataFrame) -> DataFrame:
    """One row: rows, mean and p95 of total, mean db and router (null when none)."""
    out = grouped(t, [], [F.count(F.lit(1)).alias("total_payments"), F.avg("total_ms").alias("avg_total_ms"),
                          F.avg("db_ms").alias("avg_db_ms"), F.avg("router_ms").alias("avg_router_ms")],
                  [("p95_total_ms", "total_ms", 95.0)])
    return out.select("total_payments", "avg_total_ms", "p95_total_ms", "avg_db_ms", "avg_router_ms")


def total_latency_by_type(t: DataFrame) -> DataFrame:
    """Per type: rows, mean and p95 of total (null when none)."""
    return grouped(t, ["payment_type"], [F.count(F.lit(1)).alias("count"), F.avg("total_ms").alias("avg_total_ms")],
                   [("p95_total_ms", "total_ms", 95.0)])


def persistence_latency_by_database(t: DataFrame) -> DataFrame:
    """Per database: rows, mean and p95 of db (null when none)."""
    return grouped(t, ["database"], [F.count(F.lit(1)).alias("count"), F.avg("db_ms").alias("avg_db_ms")],
                   [("p95_db_ms", "db_ms", 95.0)])


def dataset_overview(t: DataFrame) -> DataFrame:
    """Row count and the sorted distinct types, databases and routes.

    Each label column is made distinct by its own partial aggregation before
    the lists are joined, so only distinct labels reach the final task.
    """
    def labels(col: str) -> Column:
        return F.array_join(F.sort_array(F.collect_set(col)), ", ")
    return t.agg(
        F.count(F.lit(1)).alias("total_records"),
        labels("payment_type").alias("payment_types"),
        labels("database").alias("databases"),
        labels("route").alias("routes"))


# --- report tables (harness layout) -----------------------------------------

DISTRIBUTION_STATS = ["count", "mean", "median", "std", "min", "max", "p95"]


def distribution_by_type(t: DataFrame) -> DataFrame:
    """Per type and measure: count, mean, median, std, min, max, p95; 2 decimals."""
    return measure_stats(t, ["payment_type"], ["db", "router", "total"],
                         ["count", "mean", "std", "min", "max"],
                         {"median": 50.0, "p95": 95.0}, order=DISTRIBUTION_STATS, digits=2)


def distribution_by_database(t: DataFrame) -> DataFrame:
    """Per database label, for total and db: the distribution statistics."""
    return measure_stats(t, ["database"], ["total", "db"],
                         ["count", "mean", "std", "min", "max"],
                         {"median": 50.0, "p95": 95.0}, order=DISTRIBUTION_STATS, digits=2)


def slow_share(t: DataFrame, cap: float = 100.0) -> DataFrame:
    """Per measure: values above ``cap``, non-null values, and their share."""
    aggs = []
    for m in ("db", "router", "total"):
        c = F.col(MEASURE_COLUMNS[m])
        aggs += [F.count_if(c > F.lit(cap)).alias(f"{m}__slow"), F.count(c).alias(f"{m}__n")]
    wide = t.agg(*aggs)
    rows = []
    for m in ("db", "router", "total"):
        slow, n = F.col(f"{m}__slow"), F.col(f"{m}__n")
        pct = F.when(n == 0, F.lit(0.0)).otherwise(round_half_even(slow * 100.0 / n, 1))
        rows.append(F.struct(F.lit(m).alias("measure"), slow.alias("slow_count"),
                             n.alias("non_null"), pct.alias("slow_pct")))
    return wide.select(F.inline(F.array(*rows)))


def headline_stats(t: DataFrame) -> DataFrame:
    """Timed payments, mean and p95 of total (0 when none)."""
    zero = F.lit(0.0)
    out = grouped(t, [], [F.count(F.lit(1)).alias("total_payments"),
                          F.coalesce(F.avg("total_ms"), zero).alias("avg_total_ms")],
                  [("p95_total_ms", "total_ms", 95.0)])
    return out.select("total_payments", "avg_total_ms", F.coalesce("p95_total_ms", zero).alias("p95_total_ms"))


def summary_by_type(t: DataFrame) -> DataFrame:
    """Per type and measure: non-null total count; mean, median, p95; 2 decimals."""
    return measure_stats(t, ["payment_type"], ["db", "router", "total"], ["count", "mean"],
                         {"median": 50.0, "p95": 95.0}, digits=2, count_measure="total")


def summary_by_route(t: DataFrame) -> DataFrame:
    """Per route and measure (total, router): as :func:`summary_by_type`."""
    return measure_stats(t, ["route"], ["total", "router"], ["count", "mean"],
                         {"median": 50.0, "p95": 95.0}, digits=2, count_measure="total")


def exact_percentile(t: DataFrame, ps: list[float], measure: str = "total") -> DataFrame:
    """One row per distinct rank p: the interpolated percentile, 0 when empty."""
    distinct = sorted({float(p) for p in ps})
    for p in distinct:
        if not 0.0 <= p <= 100.0:
            raise ValueError(f"percentile rank {p} is outside 0..100")
    col = MEASURE_COLUMNS[measure]
    wide = grouped(t, [], [], [(f"p{i}", col, p) for i, p in enumerate(distinct)])
    rows = [F.struct(F.lit(p).alias("p"), F.coalesce(F.col(f"p{i}"), F.lit(0.0)).alias("value"))
            for i, p in enumerate(distinct)]
    return wide.select(F.inline(F.array(*rows)))


def route_grid(t: DataFrame) -> DataFrame:
    """Per route (null its own group): count, total mean/median/p95, share of rows.

    The share needs the grand total; it is taken with a window over the
    already aggregated rows (one per route), never over the input.
    """
    per_route = grouped(t, ["route"], [F.count(F.lit(1)).alias("count"), F.avg("total_ms").alias("mean")],
                        [("median", "total_ms", 50.0), ("p95", "total_ms", 95.0)])
    everything = Window.partitionBy()
    ordered = Window.orderBy(F.col("route").asc_nulls_last())
    return per_route.select(
        "route",
        F.row_number().over(ordered).cast("int").alias("row_order"),
        "count", "mean", "median", "p95",
        (F.col("count") * 100.0 / F.sum("count").over(everything)).alias("pct"))


DATABASE_ORDER = ("postgres", "mongodb", "redis")


def type_database_grid(t: DataFrame) -> DataFrame:
    """Per (type, database) present: db mean, median, p95, in display order."""
    cells = grouped(t, ["payment_type", "database"], [F.avg("db_ms").alias("mean")],
                    [("median", "db_ms", 50.0), ("p95", "db_ms", 95.0)])
    position = F.array_position(F.array(*[F.lit(d) for d in DATABASE_ORDER]), F.col("database"))
    rank = F.when(position > 0, position).otherwise(F.lit(len(DATABASE_ORDER) + 1))
    ordered = Window.orderBy(F.col("payment_type").asc_nulls_last(), rank,
                             F.col("database").asc_nulls_last())
    return cells.select(
        "payment_type", "database",
        F.row_number().over(ordered).cast("int").alias("row_order"),
        "mean", "median", "p95")


def approx_latency_percentiles(t: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per type: approximate p50, p95, p99 of total with rank error ``1/accuracy``.

    ``percentile_approx`` keeps a bounded sketch per group, so memory does not
    grow with the data.
    """
    approx = F.percentile_approx(F.col("total_ms"), [0.5, 0.95, 0.99], accuracy)
    agg = t.groupBy("payment_type").agg(F.count("total_ms").alias("n"), approx.alias("pct"))
    return agg.select("payment_type", "n",
                      *[F.col("pct")[i].alias(n) for i, n in enumerate(["p50", "p95", "p99"])])
