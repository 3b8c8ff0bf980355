"""Validation boundary cases: every rule has a passing and a failing row."""

from __future__ import annotations

import datetime as dt

from test_routing import payments

from paylane.operators import validation

RUN = dt.datetime(2026, 3, 9)

# A made-up card payment for the test (the number and CVV are not real).
CARD_OK = {"type": "CARD", "amount": 5.0, "currency": "USD", "card_number": "4" * 16,
           "expiry_month": 1, "expiry_year": 2024, "cvv": "123", "card_type": "VISA",
           "card_holder": "H", "billing_address": "A"}


def codes(spark, rows):
    df = validation.apply_defaults(payments(spark, rows), RUN)
    return [r.errors for r in validation.validate_payments(df).orderBy("seq").collect()]


def test_common_and_currency(spark):
    base = {"type": "SEPA", "iban": "x", "bic": "y", "sepa_type": "SCT", "currency": "EUR"}
    got = codes(spark, [
        {**base, "amount": 0.0001},
        {**base, "amount": 0.0}, {**base, "amount": -1.0}, {**base, "amount": float("nan")},
        {**base, "amount": None},
        {**base, "amount": 1.0, "currency": "zzz"},
        {**base, "amount": 1.0, "currency": "US"},
        {**base, "amount": 1.0, "currency": "USDC"},
        {**base, "amount": 1.0, "payment_id": None},
        {**base, "amount": 1.0, "payment_id": ""},
    ])
    assert got[0] == []
    assert got[1] == got[2] == got[3] == ["amount:not_positive"]
    assert got[4] == ["amount:missing"]
    assert got[5] == []
    assert got[6] == got[7] == ["currency:length"]
    assert got[8] == ["payment_id:missing"]
    assert got[9] == []


def test_crypto_currency_lengths(spark):
    base = {"type": "CRYPTO", "amount": 1.0, "network": "ETH", "wallet_address": "0x1"}
    got = codes(spark, [{**base, "currency": "abc"}, {**base, "currency": "a" * 10},
                        {**base, "currency": "ab"}, {**base, "currency": "a" * 11}])
    assert got == [[], [], ["currency:length"], ["currency:length"]]


def test_card_rules(spark):
    got = codes(spark, [
        CARD_OK,
        {**CARD_OK, "card_number": "x" * 15},
        {**CARD_OK, "card_number": "4" * 14},
        {**CARD_OK, "card_number": "4" * 17},
        {**CARD_OK, "cvv": "1234"}, {**CARD_OK, "cvv": "12"}, {**CARD_OK, "cvv": "12345"},
        {**CARD_OK, "expiry_month": 12}, {**CARD_OK, "expiry_month": 0}, {**CARD_OK, "expiry_month": 13},
        {**CARD_OK, "expiry_year": 2023},
        {**CARD_OK, "card_type": "MASTERCARD"}, {**CARD_OK, "card_type": "visa"},
        {**CARD_OK, "card_type": "OTHER"},
        {**CARD_OK, "card_holder": None, "billing_address": None},
    ])
    assert got[0] == [] and got[1] == []
    assert got[2] == got[3] == ["card_number:length"]
    assert got[4] == [] and got[5] == got[6] == ["cvv:length"]
    assert got[7] == [] and got[8] == got[9] == ["expiry_month:range"]
    assert got[10] == ["expiry_year:range"]
    assert got[11] == [] and got[12] == got[13] == ["card_type:value"]
    assert got[14] == ["billing_address:missing", "card_holder:missing"]


def test_required_fields_and_defaults(spark):
    got = codes(spark, [
        {"type": "SWIFT", "amount": 1.0, "currency": "USD", "swift_code": "", "sender_bic": "",
         "receiver_bic": ""},
        {"type": "SWIFT", "amount": 1.0, "currency": "USD"},
        {"type": "RTP", "amount": 1.0, "currency": "USD", "clearing_system": "ANY"},
        {"type": "ACH", "amount": 1.0, "currency": "USD", "routing_number": "1", "account_number": "2",
         "sec_code": "PPD", "addenda_records": ["a", None]},
        {"type": "ACH", "amount": 1.0, "currency": "USD", "routing_number": "1", "account_number": "2",
         "sec_code": "PPD", "addenda_records": []},
        {"type": "CHECK", "amount": 1.0, "currency": "x"},
    ])
    assert got[0] == []
    assert got[1] == ["receiver_bic:missing", "sender_bic:missing", "swift_code:missing"]
    assert got[2] == []
    assert got[3] == ["addenda_records:type"]
    assert got[4] == []
    assert got[5] == ["type:unknown"]


def test_defaults_are_type_specific(spark):
    df = validation.apply_defaults(payments(spark, [
        {"type": "SWIFT"}, {"type": "RTP"}, {"type": "SEPA"}, {"type": "swift"},
        {"type": "RTP", "priority": ""}]), RUN)
    rows = df.orderBy("seq").collect()
    assert (rows[0].message_type, rows[0].settlement_method) == ("MT103", "COVR")
    assert (rows[1].priority, rows[1].settlement_method) == ("HIGH", "REAL_TIME")
    assert rows[2].batch_booking is False
    assert rows[3].message_type is None and rows[3].settlement_method is None
    assert rows[4].priority == ""
    assert all(r.status == "RECEIVED" and r.metadata == "{}" and r.created_at == RUN for r in rows)


def test_select_types(spark, sf001):
    from paylane.sources.tables import read_table
    p = read_table(spark, sf001, "payments")
    assert validation.select_types(p, ["ACH", "nope"]).filter("type <> 'ACH'").count() == 0
    assert validation.select_types(p, []).count() == validation.select_types(p, None).count()
    try:
        validation.select_types(p, ["ach", "CHECK"])
    except ValueError:
        pass
    else:
        raise AssertionError("a request of only unsupported types must fail")
