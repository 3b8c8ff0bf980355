"""Messages: every payment type survives an encode and decode round trip."""

from __future__ import annotations

import datetime as dt
import json
import math

from paylane.operators import messages, routing
from paylane.plans import jobs
from paylane.schema import PAYMENT_TYPES, own_fields
from paylane.sources.tables import read_table

COMMON = ["payment_id", "type", "amount", "currency", "created_at", "status", "metadata", "database"]


def test_round_trip_all_types(spark, sf001):
    p = read_table(spark, sf001, "payments")
    rows = {r.seq: r for r in p.collect()}
    encoded = messages.encode_messages(p).collect()
    seen = set()
    for m in encoded:
        r = rows[m.seq]
        doc = json.loads(m.value)
        own = own_fields(r.type) if r.type in PAYMENT_TYPES else []
        assert set(doc) == set(COMMON) | set(own), (r.type, sorted(doc))
        for name in set(doc) - {"created_at", "metadata"}:
            want, have = r[name], doc[name]
            if isinstance(want, float):
                if math.isnan(want):
                    assert have == "NaN"
                else:
                    assert math.isclose(float(have), want, rel_tol=1e-15)
            else:
                assert have == want, (name, have, want)
        if r.created_at is not None:
            assert dt.datetime.fromisoformat(doc["created_at"]) == r.created_at
        if r.metadata is not None:
            try:
                assert doc["metadata"] == json.loads(r.metadata)
            except ValueError:
                assert doc["metadata"] is None
        assert m.key == (r.payment_id if r.payment_id is not None else "unknown")
        seen.add(r.type)
    assert set(PAYMENT_TYPES) <= seen


def test_exclude_drops_fields(spark, sf001):
    p = read_table(spark, sf001, "payments").filter("type = 'CARD'").limit(5)
    for m in messages.encode_messages(p, exclude=("card_number", "cvv")).collect():
        doc = json.loads(m.value)
        assert "card_number" not in doc and "cvv" not in doc and "card_holder" in doc


def test_published_messages_read_back(spark, sf001, tmp_path):
    out = str(tmp_path / "pub")
    published = jobs.publish_messages(spark, sf001, out_dir=out)
    routed = routing.route_payments(read_table(spark, sf001, "payments"))
    assert published.count() == routed.filter("topic IS NOT NULL").count()
    log = published.withColumn("kafka_partition", published.key.isNull().cast("int")).withColumn(
        "kafka_offset", published.key.isNull().cast("bigint"))
    decoded = messages.read_messages(log)
    assert decoded.filter("payment_id IS NULL AND NOT dead_letter").count() == 0


def test_read_messages_topics_and_dead_letters(spark, sf001):
    log = read_table(spark, sf001, "topic_messages")
    only = messages.read_messages(log, ["card-payments"]).collect()
    assert only and all(r.topic == "card-payments" and not r.dead_letter for r in only)
    dead = messages.read_messages(log, ["error-payments"]).collect()
    assert all(r.dead_letter and r.error is not None for r in dead)
    raw = {(r.topic, r.kafka_partition, r.kafka_offset): json.loads(r.value)
           for r in log.filter("topic = 'error-payments'").collect()}
    for r in dead:
        payment = raw[(r.topic, r.kafka_partition, r.kafka_offset)]["payment"]
        pid = payment.get("payment_id")
        assert r.payment_id == (pid if isinstance(pid, str) else None)
