"""Monitoring reports: feed lateness by brute force, and hourly windows of a stream."""

from __future__ import annotations

import datetime as dt
import json

from test_feed import iso

from paylane.operators import monitoring
from paylane.sources.tables import TABLE_SCHEMAS, read_table
from paylane.streaming import streams


def test_feed_lateness_matches_brute_force(spark, sf001):
    feed = read_table(spark, sf001, "payment_feed")
    got = {r.source: r for r in monitoring.feed_lateness(feed, 3600.0).collect()}
    expected: dict[str, list] = {}
    counts: dict[str, int] = {}
    for r in feed.collect():
        counts[r.source] = counts.get(r.source, 0) + 1
        try:
            doc = json.loads(r.body)
        except ValueError:
            continue
        if not (r.body.lstrip().startswith("{") and isinstance(doc, dict)):
            continue
        text = doc.get("created_at")
        created = iso(text) if isinstance(text, str) else None
        if created is not None:
            received = r.received_at.replace(tzinfo=None) if r.received_at.tzinfo else r.received_at
            expected.setdefault(r.source, []).append((received - created).total_seconds())
    for source, row in got.items():
        lags = expected.get(source, [])
        assert row.messages == counts[source] and row.timed == len(lags)
        assert row.late == sum(1 for x in lags if x > 3600.0)
        assert abs(row.max_lateness_s - max(lags)) < 1e-6


def test_hourly_stream_equals_the_batch_for_any_split(spark, sf0001, tmp_path):
    payments = spark.read.schema(TABLE_SCHEMAS["payments"]).parquet(f"{sf0001}/payments.parquet")
    folder = str(tmp_path / "in")
    payments.repartition(6).write.parquet(folder)  # every file has payments of all days
    stream = spark.readStream.schema(TABLE_SCHEMAS["payments"]).option("maxFilesPerTrigger", 1).parquet(folder)
    got = streams.stream_hourly_route_volume(spark, stream, str(tmp_path / "out"), str(tmp_path / "ck")).collect()

    def rows(found):
        return sorted((r.window_start, r.route, r.payments, round(r.amount or 0, 2) if abs(r.amount or 0) < 1e12 else None) for r in found)
    assert rows(got) == rows(monitoring.windowed_route_volume(payments).collect())
