"""Sort-based order statistics: exact, null-key safe, and spread across tasks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylane.operators import ranks


@pytest.fixture(scope="module")
def skewed(spark):
    # One group holds a third of the rows, all with the same value; one group key is null.
    return spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT"))
        .when(F.col("id") % 7 == 0, F.lit(None).cast("string"))
        .otherwise(F.concat(F.lit("g"), (F.col("id") % 5).cast("string"))).alias("g"),
        F.when(F.col("id") % 3 == 0, F.lit(100.0))
        .when(F.col("id") % 11 == 0, F.lit(None).cast("double"))
        .otherwise((F.col("id") * 37 % 1000).cast("double") / 8).alias("v"))


def test_exact_percentiles_match_numpy(spark, skewed):
    wanted = {"p0": 0.0, "p25": 25.0, "p95": 95.0, "p100": 100.0}
    both = skewed.withColumn("w", -F.col("v") / 3)
    found = ranks.exact_percentiles(both, ["g"], [(f"{c}_{n}", c, p) for c in ("v", "w") for n, p in wanted.items()])
    got = {r[ranks.GROUP]: r for r in found.collect()}
    values: dict = {}
    for r in both.withColumn("key", ranks.group_key(["g"])).collect():
        if r.v is not None:
            values.setdefault(r.key, []).append((r.v, r.w))
    assert set(got) == set(values)
    for g, vals in values.items():
        for i, c in enumerate(("v", "w")):
            for name, p in wanted.items():
                assert got[g][f"{c}_{name}"] == pytest.approx(float(np.percentile([v[i] for v in vals], p)), abs=1e-9)


def test_rank_quartiles_follow_the_box_rule(spark, skewed):
    got = {r[ranks.GROUP]: r for r in ranks.rank_quartiles(skewed, ["g"], "v").collect()}
    values: dict = {}
    for r in skewed.withColumn("key", ranks.group_key(["g"])).where("v is not null").collect():
        values.setdefault(r.key, []).append(r.v)
    assert set(got) == set(values)
    for g, v in values.items():
        v, n = sorted(v), len(v)
        assert (got[g].q1, got[g].median, got[g].q3) == (v[n // 4], v[n // 2], v[(3 * n) // 4])


def test_hot_group_is_spread_over_partitions(spark):
    hot = spark.range(40000).select(F.lit("HOT").alias("g"), (F.col("id") * 7919 % 40000).cast("double").alias("v"))
    sizes = [r["count"] for r in ranks.placed_counts(hot, ["g"], ["v"], partitions=12).groupBy(ranks.PART).count().collect()]
    assert len(sizes) == 12 and max(sizes) < 2 * (sum(sizes) / len(sizes))
