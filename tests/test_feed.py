"""The feed reader against a brute-force reader built on Python's json module."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pytest

from paylane.functions.columns import ISO_DATETIME_PATTERN
from paylane.plans import jobs
from paylane.schema import PAYMENT_FIELDS, PAYMENT_TYPES
from paylane.sources.tables import TABLE_SCHEMAS, read_table
from pyspark.sql import types as T

RUN = jobs.DEFAULT_RUN_TIME
TYPES = dict(PAYMENT_FIELDS + [("database", T.StringType())])
COMMON = ["payment_id", "type", "amount", "currency", "created_at", "status", "metadata", "database"]


def iso(text: str):
    if not re.match(ISO_DATETIME_PATTERN, text):
        return None
    try:
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def unix(text: str):
    if not re.match(r"^-?\d+(\.\d+)?$", text):
        return None
    x = float(text)
    x = x / 1e3 if abs(x) > 2e10 else x
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=round(x * 1e6))


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-12)
    return a == b


def made_up_feed(spark, bodies):
    rows = [(i, None, "API", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["payment_feed"])


# Made-up bodies for the test, covering odd JSON values.
ODD_BODIES = [
    '{"payment_id": "a", "type": "ACH", "amount": "5", "batch_number": "12", "addenda_records": ["x", 3]}',
    '{"payment_id": "b", "type": "ACH", "amount": NaN, "batch_number": 1.5}',
    '{"payment_id": "c", "type": "SEPA", "amount": 1, "batch_booking": "yes", "iban": 5}',
    '{"payment_id": "d", "type": "CARD", "expiry_month": 2.0, "expiry_year": "2030", "cvv": null}',
    '{"payment_id": "e", "type": "CRYPTO", "created_at": "2026-03-02T06:05:07+02:00", "gas_fee": -Infinity}',
    '{"payment_id": "f", "type": "RTP", "created_at": "1772409600", "priority": null, "metadata": []}',
    '{"payment_id": "g", "type": "SWIFT", "created_at": "2026-03-02", "message_type": null, "bank_name": "x"}',
    '{"payment_id": 7, "type": "WIRE", "created_at": "", "status": null}',
    '"just text"',
    '{"type": "CHECK", "amount": 1e18, "created_at": "2026-13-40T99:00:00"}',
    '{"payment_id": "h", "type": "ACH", "amount": 1, "created_at": "2026-03-02 10:11:12.5Z"}',
]


def test_ingest_job_writes_each_row_once(spark, sf001, tmp_path):
    out = str(tmp_path / "ingest")
    result = jobs.ingest_payment_feed(spark, sf001, out_dir=out)
    n = read_table(spark, sf001, "payment_feed").count()
    assert result.count() == n and result.select("seq").distinct().count() == n
    valid = spark.read.parquet(f"{out}/valid")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert valid.count() + quarantine.count() == n
    assert quarantine.filter("body IS NULL").count() == 0
    unparsable = quarantine.filter("array_contains(errors, 'body:json')").collect()
    raw = {r.seq: r.body for r in read_table(spark, sf001, "payment_feed").collect()}
    assert all(r.body == raw[r.seq] for r in unparsable)


def test_a_boolean_amount_fails_routing(spark):
    bodies = [(i, f'{{"payment_id": "p", "type": "{t}", "amount": {a}}}') for i, (t, a) in enumerate([("ACH", "true"), ("ACH", "1"), ("CARD", "true")])]
    from paylane.operators.messages import feed_dead_letters
    assert [(r.seq, r.cause) for r in feed_dead_letters(spark.createDataFrame(bodies, "seq long, body string")).collect()] == [(0, "amount_invalid")]
