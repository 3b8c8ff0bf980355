"""Store contents, recovery and run trends against plain Python over the same tables."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from paylane.operators import logs, stores
from paylane.plans import jobs
from paylane.sources.tables import TABLE_SCHEMAS, read_table

COMPARED = ["amount", "currency", "status", "type"]


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def rows(spark, base, name):
    return read_table(spark, base, name).collect()


def key(value):
    """Values that are the same for the stores: NaN equals itself, numbers compare by size."""
    return "nan" if isinstance(value, float) and math.isnan(value) else float(value) if isinstance(value, Decimal) else value


def order(m):
    return m.published_at, m.topic, m.kafka_partition, m.kafka_offset


def test_unified_stores_of_unreadable_values(spark):
    from paylane.operators.contents import unify_stores
    none = spark.createDataFrame([], TABLE_SCHEMAS["payment_rows"])
    docs = spark.createDataFrame([("a", None, "no json", "1"), ("b", "ACH", '{"amount": "5", "status": 7, "payment_id": "x"}', "2")], TABLE_SCHEMAS["payment_docs"])
    kv = spark.createDataFrame([("payment:b", '{"amount": NaN}', 1, None), ("session:b", "{}", 2, None)], TABLE_SCHEMAS["kv_entries"])
    got = {(r.store, r.payment_id): (key(r.amount), r.status, r.copies) for r in unify_stores(none, docs, kv).collect()}
    assert got == {("mongodb", "a"): (None, None, 1), ("mongodb", "b"): (5.0, None, 2), ("redis", "b"): ("nan", None, 2)}


def relational_amount(p):
    """The amount that the relational store would keep, or None if it refuses the payment."""
    amount = p["amount"]
    limits = [(p["payment_id"], 255), (p["type"], 50), (p["currency"], 10), (p["status"] or "pending" if p["status"] is None else p["status"], 50)]
    if amount is None or not math.isfinite(amount) or any(v is None or len(v) > n for v, n in limits):
        return None
    rounded = Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**18 else None


def test_store_comparison(spark, base, tmp_path):
    sent = defaultdict(list)
    for p in sorted(rows(spark, base, "payments"), key=lambda p: p.seq):
        sent[p.payment_id].append(p.asDict())
    want = {}
    for payment, ps in sent.items():
        first = next((p for p in ps if relational_amount(p) is not None), None)
        held = [ps[0], ps[-1]] + ([first | {"amount": relational_amount(first), "status": first["status"] or ("pending" if first["status"] is None else "")}] if first else [])
        differing = [f for f in COMPARED if len({key(h[f]) for h in held}) > 1]
        if differing or not first:
            want[payment] = (first is not None, differing, relational_amount(first) if first else None, key(ps[0]["amount"]), key(ps[-1]["amount"]))
    got = {r.payment_id: (r.in_relational, r.differing, r.relational_amount, key(r.document_amount), key(r.key_value_amount))
           for r in jobs.compare_store_contents(spark, base, out_dir=str(tmp_path)).collect()}
    assert got == want and want


def test_dead_letters_get_a_second_chance(spark, base, tmp_path):
    letters = {r.seq: r.cause for r in jobs.dead_letters(spark, base).collect()}
    checked = {r.seq: r for r in jobs.ingest_payment_feed(spark, base).collect()}
    got = jobs.retry_dead_letters(spark, base, out_dir=str(tmp_path)).collect()
    assert {r.seq: (r.cause, r.payment_id, r.errors, r.recovered) for r in got} == {
        s: (cause, checked[s].payment_id, checked[s].errors, checked[s].valid) for s, cause in letters.items()}
    assert {r.cause for r in got if r.recovered} <= {"amount_invalid"}
    assert all((r.route is None) == (not r.recovered) for r in got)
    sent = spark.read.parquet(f"{tmp_path}/topics").collect()
    assert sorted((m.topic, m.key) for m in sent) == sorted((r.topic, r.payment_id) for r in got if r.topic)


def timed_payments(spark, base):
    """Per payment, the routing start and the total of its first completed lines, in milliseconds."""
    def first(lines):
        found = {}
        for r in lines:
            found[r.payment_id] = min(found.get(r.payment_id, (r.started_at, r.ended_at)), (r.started_at, r.ended_at))
        return found
    routed = first(r for r in rows(spark, base, "routing_log") if r.route_status != "error" and r.ended_at)
    written = first(r for r in rows(spark, base, "storage_log") if r.error is None)
    return {p: (routed[p][0], sum((b - a).total_seconds() * 1e3 for a, b in (routed[p], written[p]))) for p in routed.keys() & written.keys()}


def test_latency_trend(spark, base):
    hours, failures = defaultdict(list), Counter()
    for start, total in timed_payments(spark, base).values():
        hours[start.replace(minute=0, second=0, microsecond=0)].append(total)
    failed = {r for r in rows(spark, base, "routing_log") if r.route_status == "error"} | {r for r in rows(spark, base, "storage_log") if r.error is not None}
    failures.update(r.started_at.replace(minute=0, second=0, microsecond=0) for r in failed)
    got = {r.hour: r for r in jobs.latency_trend(spark, base).collect()}
    assert got.keys() == hours.keys() | failures.keys()
    for hour, r in got.items():
        assert (r.payments, r.failures) == (len(hours[hour]), failures[hour])
        if hours[hour]:
            assert [r.avg_total_ms, r.p95_total_ms] == pytest.approx([np.mean(hours[hour]), np.percentile(hours[hour], 95)])


def test_sketches_stand_for_any_range_of_hours(spark, sf001):
    totals = np.sort([t for _, t in timed_payments(spark, sf001).values()])
    sketches = logs.latency_sketches(logs.hourly_totals(read_table(spark, sf001, "routing_log"), read_table(spark, sf001, "storage_log")))
    found = logs.sketched_percentiles(sketches, [50.0, 95.0]).first().percentiles
    ranks = np.searchsorted(totals, found) / len(totals)
    assert abs(ranks - [0.5, 0.95]).max() < 0.03


def test_write_outliers(spark, base):
    writes = defaultdict(list)
    for r in {(r.payment_id, r.database, r.started_at, r.ended_at) for r in rows(spark, base, "storage_log") if r.error is None}:
        writes[r[1]].append(((r[3] - r[2]).total_seconds() * 1e6, r))
    want = set()
    for database, found in writes.items():
        v = sorted(round(t) for t, _ in found)
        q1, q3 = v[len(v) // 4], v[3 * len(v) // 4]
        want |= {(*r, round(t) / 1000, "low" if t < q1 else "high") for t, r in found if round(t) < q1 - 1.5 * (q3 - q1) or round(t) > q3 + 1.5 * (q3 - q1)}
    got = [tuple(r) for r in jobs.store_write_outliers(spark, base).collect()]
    assert len(got) == len(want) and set(got) == want and want
