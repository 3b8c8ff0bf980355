"""Routing boundary cases: thresholds, currencies, unknown types and dead letters."""

from __future__ import annotations

import json

import pytest

from paylane.operators import messages, routing
from paylane.schema import PAYMENT_SCHEMA
from paylane.sources.tables import TABLE_SCHEMAS


def payments(spark, rows):
    """Typed payments from dicts; unspecified fields are null."""
    names = PAYMENT_SCHEMA.fieldNames()
    data = []
    for i, r in enumerate(rows):
        full = {n: None for n in names}
        full.update({"payment_id": f"P{i}", "seq": i})
        full.update(r)
        data.append(tuple(full[n] for n in names))
    return spark.createDataFrame(data, PAYMENT_SCHEMA)


CASES = [
    ({"type": "SWIFT", "amount": 1_000_000.0}, "normal-swift", "normal-payments"),
    ({"type": "SWIFT", "amount": 1_000_000.01}, "high-value-swift", "high-value-payments"),
    ({"type": "ACH", "amount": 25_000.0}, "normal-ach", "normal-payments"),
    ({"type": "ACH", "amount": 25_000.01}, "high-value-ach", "high-value-payments"),
    ({"type": "SEPA", "amount": 50_000.0}, "normal-sepa", "normal-payments"),
    ({"type": "SEPA", "amount": 50_000.01}, "high-value-sepa", "high-value-payments"),
    ({"type": "WIRE", "amount": 100_000.0}, "normal-wire", "normal-payments"),
    ({"type": "WIRE", "amount": 100_000.01}, "high-value-wire", "high-value-payments"),
    ({"type": "RTP", "amount": 100_000.0}, "normal-rtp", "rtp-payments"),
    ({"type": "RTP", "amount": 100_000.01}, "rejected-rtp", None),
    ({"type": "RTP", "amount": 100_000.01, "payment_id": None}, "rejected-rtp", None),
    ({"type": "CRYPTO", "currency": "BTC"}, "major-crypto", "major-crypto-payments"),
    ({"type": "CRYPTO", "currency": "eth"}, "major-crypto", "major-crypto-payments"),
    ({"type": "CRYPTO", "currency": "SOL"}, "alt-crypto", "alt-crypto-payments"),
    ({"type": "CRYPTO", "currency": " BTC"}, "alt-crypto", "alt-crypto-payments"),
    ({"type": "CRYPTO", "currency": None}, "alt-crypto", "alt-crypto-payments"),
    ({"type": "ACH", "amount": None}, "normal-ach", "normal-payments"),
    ({"type": "ACH", "amount": -5.0}, "normal-ach", "normal-payments"),
    ({"type": "ACH", "amount": float("nan")}, "normal-ach", "normal-payments"),
    ({"type": "SWIFT", "amount": float("nan")}, "normal-swift", "normal-payments"),
    ({"type": "CARD", "amount": None}, "card", "card-payments"),
    ({"type": "CARD", "payment_id": None}, "error", "error-payments"),
    ({"type": "swift"}, "unknown", "unknown-payments"),
    ({"type": "CHECK"}, "unknown", "unknown-payments"),
    ({"type": None}, "unknown", "unknown-payments"),
    ({"type": None, "payment_id": None}, "error", "error-payments"),
]


def test_route_boundaries(spark):
    df = payments(spark, [c[0] for c in CASES])
    got = {r.seq: r for r in routing.route_payments(df).collect()}
    for i, (_, route, topic) in enumerate(CASES):
        assert (got[i].route, got[i].topic) == (route, topic), (CASES[i], got[i])
    statuses = {got[i].route: got[i].route_status for i in got}
    assert statuses["rejected-rtp"] == "rejected"
    assert statuses["unknown"] == "unknown"
    assert statuses["error"] == "error"
    assert statuses["card"] == "processing"
    assert {got[i].reason for i in got if got[i].route == "rejected-rtp"} == {"Amount exceeds RTP limit"}


def test_every_row_gets_exactly_one_route(spark, sf001):
    from paylane.sources.tables import read_table
    p = read_table(spark, sf001, "payments")
    routed = routing.route_payments(p)
    assert routed.count() == p.count()
    assert routed.filter("route IS NULL").count() == 0


def feed(spark, bodies):
    rows = [(i, None, "API", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["payment_feed"])


def test_dead_letter_causes(spark):
    # Made-up feed bodies for the test.
    bodies = [
        '{"payment_id": "a", "type": "ACH", "amount": null}',
        '{"payment_id": "b", "type": "ACH", "amount": "5"}',
        '{"payment_id": "c", "type": "CRYPTO", "currency": null}',
        '{"payment_id": "d", "type": "CARD", "amount": null}',
        '{"type": "CARD", "amount": 3}',
        '{"type": "RTP", "amount": 100000.01}',
        '{"type": "RTP", "amount": 100000}',
        '{"payment_id": null, "type": "ACH", "amount": 3}',
        '{"payment_id": "e", "type": "ACH"}',
        '{"payment_id": "f", "type": "CRYPTO"}',
        '{"payment_id": "g", "type": "ACH", "amount": 3',
        '[1, 2]',
        '{"payment_id": "h", "type": "SWIFT", "amount": NaN}',
    ]
    got = {r.seq: r for r in messages.feed_dead_letters(feed(spark, bodies)).collect()}
    assert got[0].cause == "amount_invalid" and got[0].key == "a"
    assert got[1].cause == "amount_invalid"
    assert got[2].cause == "currency_invalid"
    assert 3 not in got
    assert got[4].cause == "no_id" and got[4].key == "unknown"
    assert 5 not in got
    assert got[6].cause == "no_id"
    assert 7 not in got
    assert 8 not in got and 9 not in got
    assert got[10].cause == "body_json" and got[11].cause == "body_json"
    assert 12 not in got
    for r in got.values():
        assert r.topic == "error-payments"
        letter = json.loads(r.value)
        assert set(letter) == {"payment", "error"}
    assert json.loads(got[0].value)["payment"]["payment_id"] == "a"
    assert json.loads(got[10].value)["payment"] == bodies[10]


@pytest.mark.parametrize("amount,route", [(1_000_000.0, "normal-swift"), (1_000_000.01, "high-value-swift")])
def test_threshold_ignores_currency(spark, amount, route):
    df = payments(spark, [{"type": "SWIFT", "amount": amount, "currency": "JPY"}])
    assert routing.route_payments(df).first().route == route
