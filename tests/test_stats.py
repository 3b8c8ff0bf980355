"""Statistics boundary cases, checked against NumPy and the box rule by hand."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paylane.operators import boxes, stats
from paylane.session import settings as spark_settings


def timings(spark, values, key="A"):
    values = [None if v is None else float(v) for v in values]
    rows = [(key, "r", "postgres", v, v, v) for v in values]
    return spark.createDataFrame(
        rows, "payment_type string, route string, database string, db_ms double, router_ms double, total_ms double")


BOX_CASES = [
    ([7.0], (7, 7, 7, 7, 7, 7)),
    ([1.0, 2.0, 3.0, 4.0], (2, 3, 4, 1, 4, 2.5)),
    ([1.0, 2, 3, 4, 5, 6, 7, 13], (3, 5, 7, 1, 13, 5.125)),
    ([1.0, 2, 3, 4, 5, 6, 7, 100], (3, 5, 7, 1, 7, 16)),
]


@pytest.mark.parametrize("values,expected", BOX_CASES)
def test_box_stats_cases(spark, values, expected):
    df = timings(spark, values).selectExpr("payment_type", "total_ms AS value")
    r = boxes.box_stats(df, ["payment_type"]).first()
    assert (r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker, r.mean) == pytest.approx(expected)


def test_box_empty_group_is_zero(spark):
    df = timings(spark, [None, None]).selectExpr("payment_type", "total_ms AS value")
    r = boxes.box_stats(df, ["payment_type"]).first()
    assert r.n == 0 and (r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker, r.mean) == (0, 0, 0, 0, 0, 0)


def test_box_outliers_keep_duplicates(spark):
    df = timings(spark, [1.0, 2, 3, 4, 5, 6, 7, 100, 100]).selectExpr("payment_type", "total_ms AS value")
    out = boxes.box_outliers(df, ["payment_type"]).collect()
    assert sorted((r.value, r.side) for r in out) == [(100.0, "high"), (100.0, "high")]


@pytest.mark.parametrize("values,expected", [
    ([], [0, 0, 0]), ([7.0], [7, 7, 7]), ([1.0, 2, 3, 4], [1.75, 2.5, 3.85]),
    ([1.0, 2, 3, 4, 5, 6, 7, 13], [2.75, 4.5, 10.9]), ([1.0, 2, 3, 4, 5, 6, 7, 100], [2.75, 4.5, 67.45]),
])
def test_exact_percentile_cases(spark, values, expected):
    df = timings(spark, values) if values else timings(spark, [None])
    got = {r.p: r.value for r in stats.exact_percentile(df, [25, 50, 95, 50]).collect()}
    assert sorted(got) == [25.0, 50.0, 95.0]
    assert [got[25.0], got[50.0], got[95.0]] == pytest.approx(expected)


def test_slow_share_example(spark):
    df = timings(spark, [50.0, 100.0, 100.01, None])
    got = {r.measure: r for r in stats.slow_share(df).collect()}
    assert (got["total"].slow_count, got["total"].non_null, got["total"].slow_pct) == (1, 3, 33.3)


def test_slow_share_empty_is_zero(spark):
    got = stats.slow_share(timings(spark, [None])).collect()
    assert all(r.slow_pct == 0.0 and r.non_null == 0 for r in got)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=1e4, allow_nan=False), min_size=1, max_size=40))
def test_grouped_stats_match_numpy(spark, values):
    df = timings(spark, values)
    r = {x.measure: x for x in stats.distribution_by_type(df).collect()}["total"]
    a = np.array(values)

    def r2(x):
        return float(np.round(np.round(x * 1e8) / 1e6) / 100)
    assert r["count"] == len(values)
    assert r.mean == pytest.approx(r2(a.mean()), abs=0.011)
    assert r.median == pytest.approx(r2(np.percentile(a, 50)), abs=0.011)
    assert r.p95 == pytest.approx(r2(np.percentile(a, 95)), abs=0.011)
    assert r.min == pytest.approx(r2(a.min())) and r.max == pytest.approx(r2(a.max()))
    if len(values) == 1:
        assert r.std is None
    else:
        assert r.std == pytest.approx(r2(a.std(ddof=1)), abs=0.011)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.floats(min_value=-1e3, max_value=1e3, allow_nan=False), min_size=1, max_size=60))
def test_box_rule_matches_definition(spark, values):
    df = timings(spark, values).selectExpr("payment_type", "total_ms AS value")
    r = boxes.box_stats(df, ["payment_type"]).first()
    v = sorted(values)
    n = len(v)
    q1, med, q3 = v[n // 4], v[n // 2], v[(3 * n) // 4]
    iqr = q3 - q1
    lo = min(x for x in v if x >= q1 - 1.5 * iqr)
    hi = max(x for x in v if x <= q3 + 1.5 * iqr)
    assert (r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker) == pytest.approx((q1, med, q3, lo, hi))
    assert r.mean == pytest.approx(sum(v) / n, abs=1e-9)


def test_approx_percentiles_within_rank_bound(spark, sf001):
    from paylane.sources.tables import read_table
    from paylane.sources.timings import processor
    t = processor(read_table(spark, sf001, "processor_timings"))
    approx = {r.payment_type: r for r in stats.approx_latency_percentiles(t).collect()}
    values = {}
    for r in t.select("payment_type", "total_ms").collect():
        if r.total_ms is not None:
            values.setdefault(r.payment_type, []).append(r.total_ms)
    for key, vals in values.items():
        v = sorted(vals)
        n = len(v)
        for p, got in ((50, approx[key].p50), (95, approx[key].p95), (99, approx[key].p99)):
            lo = max(1, math.ceil((p - 1) * n / 100))
            hi = min(n, math.ceil((p + 1) * n / 100))
            assert v[lo - 1] <= got <= v[hi - 1], (key, p, got)
        assert approx[key].n == n


def test_box_fences_join_without_moving_values(spark):
    df = spark.range(1000).select(F.when(F.col("id") % 3 > 0, "a").otherwise("b").alias("payment_type"),
                                  F.when(F.col("id") == 7, 1e6).otherwise(F.col("id") % 10).cast("double").alias("value"))
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        out = boxes.box_outliers(df, ["payment_type"])
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert [tuple(r) for r in out.collect()] == [("a", 1e6, "high")]
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_box_fences_of_many_groups_join_by_shuffle(spark, monkeypatch):
    df = spark.range(1000).select((F.col("id") % 4).cast("string").alias("payment_type"), F.col("id").cast("double").alias("value"))
    few = boxes.box_stats(df, ["payment_type"]).orderBy("payment_type").collect()
    monkeypatch.setattr(boxes, "BROADCAST_GROUPS", 3)
    assert boxes.box_stats(df, ["payment_type"]).orderBy("payment_type").collect() == few
