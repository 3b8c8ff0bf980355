"""Generated payments: valid, one per seq, unique ids, independent of partitioning."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from paylane.operators import validation
from paylane.sources import generate


@pytest.mark.parametrize("profile", ["default", "realistic"])
def test_generated_rows_are_valid_and_stable(spark, profile):
    seqs = spark.range(0, 3000).selectExpr("id AS seq").union(spark.range(0, 100).selectExpr("id AS seq"))
    one = generate.generate_payments(seqs.repartition(1), seed=7, profile=profile)
    many = generate.generate_payments(seqs.repartition(13), seed=7, profile=profile)
    a = sorted(tuple(r) for r in one.collect())
    b = sorted(tuple(r) for r in many.collect())
    assert a == b and len(a) == 3000
    assert one.select("payment_id").distinct().count() == 3000
    checked = validation.validate_payments(validation.apply_defaults(one, dt.datetime(2026, 3, 9)))
    assert checked.filter("NOT valid").count() == 0
    assert {r.type for r in one.select("type").distinct().collect()} == set(validation.PAYMENT_TYPES)


def test_realistic_domains(spark):
    rows = generate.generate_payments(spark.range(0, 2000).selectExpr("id AS seq"), profile="realistic").collect()
    for r in rows:
        if r.type == "CRYPTO":
            assert 0.0001 <= r.amount <= 10 and r.currency in ("BTC", "ETH", "USDC", "USDT")
            assert round(r.amount, 8) == r.amount
        elif r.type == "SEPA":
            assert r.currency == "EUR" and r.iban.startswith("DE") and len(r.iban) == 22
        else:
            assert round(r.amount, 2) == r.amount
        assert set(json.loads(r.metadata)) == {"source_system", "customer_type", "processing_priority", "purpose"}


def test_type_selection(spark):
    seqs = spark.range(0, 500).selectExpr("id AS seq")
    got = generate.generate_payments(seqs, types=["ACH", "bogus"])
    assert {r.type for r in got.select("type").distinct().collect()} == {"ACH"}
    with pytest.raises(ValueError):
        generate.generate_payments(seqs, types=["bogus"])
