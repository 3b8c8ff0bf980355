"""The latency report: every section against the operator that makes it alone, with one ranked table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paylane.operators import boxes, ranks, stats
from paylane.plans import reports
from paylane.sources.tables import read_table
from paylane.sources.timings import harness

DIST = ["count", "mean", "median", "std", "min", "max", "p95"]
SUMMARY = ["count", "mean", "median", "p95"]


def as_dict(rows) -> dict:
    found = {(r.section, r.group_key, r.measure, r.stat): r.value for r in rows}
    assert len(found) == len(rows)
    return found


def each_alone(t) -> dict:
    def boxed(df):
        return df.withColumn("group_key", F.concat_ws(":", "dimension", "group_key"))
    parts = [
        (stats.headline_stats(t), "headline", None, ["total_payments", "avg_total_ms", "p95_total_ms"], None),
        (stats.distribution_by_type(t), "distribution_by_type", "payment_type", DIST, "measure"),
        (stats.distribution_by_database(t), "distribution_by_database", "database", DIST, "measure"),
        (stats.slow_share(t), "slow_share", None, ["slow_count", "non_null", "slow_pct"], "measure"),
        (stats.summary_by_type(t), "summary_by_type", "payment_type", SUMMARY, "measure"),
        (stats.summary_by_route(t), "summary_by_route", "route", SUMMARY, "measure"),
        (boxed(boxes.box_capped(t)), "box_capped", "group_key", boxes.BOX_COLUMNS, "measure"),
        (boxed(boxes.box_by_dimension(t)), "box_by_dimension", "group_key", boxes.BOX_COLUMNS, "measure"),
    ]
    return as_dict([r for part in parts for r in reports.to_long(*part).collect()])


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_report_equals_its_sections_made_alone(spark, request, folder):
    t = harness(read_table(spark, request.getfixturevalue(folder), "harness_timings"))
    got, expected = as_dict(reports.timing_report(t).collect()), each_alone(t)
    assert set(got) == set(expected)
    for key, value in expected.items():
        assert got[key] == (None if value is None else pytest.approx(value, abs=1e-9 if key[0].startswith("box") else 0.0101)), key


def test_report_of_an_empty_table(spark, sf0001):
    t = harness(read_table(spark, sf0001, "harness_timings")).limit(0)
    got = as_dict(reports.timing_report(t).collect())
    assert set(got.values()) == {0.0} and {k[0] for k in got} == {"headline", "slow_share"}


def test_report_ranks_rows_once(spark, sf0001, monkeypatch):
    calls, place = [], ranks.placed_counts
    monkeypatch.setattr(ranks, "placed_counts", lambda *a, **k: calls.append(a) or place(*a, **k))
    reports.timing_report(harness(read_table(spark, sf0001, "harness_timings")))
    assert len(calls) == 1
