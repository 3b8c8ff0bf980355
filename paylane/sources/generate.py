"""Synthetic valid payments, one per input sequence number.

Every random draw hashes ``(seed, seq, draw name)`` with ``xxhash64``, so a
row's values depend only on its seq and the parameters: the output is the
same however the input is partitioned or re-run after a lost task.  Two
profiles are available:

* ``default``: uniform type, amount 100-10,000 unrounded, USD/EUR/GBP (crypto
  BTC/ETH/SOL), empty metadata and the simple field domains of a load test;
* ``realistic``: per-type amount ranges and currencies, amounts rounded to
  cents (8 decimals for crypto) and four metadata attributes.

Every generated row passes validation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylane.operators.validation import select_types
from paylane.schema import PAYMENT_COLUMNS, PAYMENT_TYPES, field_type

_SCALE = float(2 ** 53)


class Draws:
    """Deterministic uniform draws keyed by name for one row."""

    def __init__(self, seed: int, seq: Column):
        self.seed = seed
        self.seq = seq

    def uniform(self, name: str) -> Column:
        """A double in [0, 1)."""
        h = F.xxhash64(F.lit(self.seed), self.seq, F.lit(name))
        return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_SCALE)

    def between(self, name: str, lo: float, hi: float) -> Column:
        return F.lit(lo) + self.uniform(name) * F.lit(hi - lo)

    def integer(self, name: str, lo: int, hi: int) -> Column:
        """An integer in [lo, hi], both inclusive."""
        return (F.lit(lo) + F.floor(self.uniform(name) * F.lit(hi - lo + 1))).cast("bigint")

    def choice(self, name: str, options: list) -> Column:
        idx = F.floor(self.uniform(name) * F.lit(len(options))).cast("int") + F.lit(1)
        return F.element_at(F.array(*[F.lit(o) for o in options]), idx)

    def digits(self, name: str, n: int) -> Column:
        """``n`` random decimal digits, leading zeros allowed."""
        parts, left, i = [], n, 0
        while left > 0:
            k = min(left, 9)
            parts.append(F.lpad(self.integer(f"{name}.{i}", 0, 10 ** k - 1).cast("string"), k, "0"))
            left, i = left - k, i + 1
        return F.concat(*parts)

    def number_text(self, name: str, lo: int, hi: int) -> Column:
        return self.integer(name, lo, hi).cast("string")


def _uuid(seed: int, seq: Column) -> Column:
    h = F.md5(F.concat_ws(":", F.lit("payment"), F.lit(str(seed)), seq.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def _default_fields(d: Draws) -> dict[str, dict[str, Column]]:
    """Own fields of each type in the default profile."""
    return {
        "SWIFT": {
            "swift_code": F.concat(F.lit("SWIFT"), d.number_text("swift_code", 10000, 99999)),
            "sender_bic": F.concat(F.lit("BIC"), d.number_text("sender_bic", 10000, 99999)),
            "receiver_bic": F.concat(F.lit("BIC"), d.number_text("receiver_bic", 10000, 99999)),
            "correspondent_bank": F.concat(F.lit("BANK"), d.number_text("correspondent_bank", 100, 999)),
            "message_type": F.lit("MT103"),
            "settlement_method": F.lit("COVR"),
        },
        "ACH": {
            "routing_number": d.number_text("routing_number", 100000000, 999999999),
            "account_number": d.number_text("account_number", 10000000, 99999999),
            "sec_code": d.choice("sec_code", ["PPD", "CCD", "WEB"]),
            "batch_number": d.integer("batch_number", 1, 9999),
            "company_entry_description": F.lit("PAYMENT"),
        },
        "SEPA": {
            "iban": F.concat(F.lit("EU"), d.number_text("iban", 1000000000, 9999999999)),
            "bic": F.concat(F.lit("BIC"), d.number_text("bic", 10000, 99999)),
            "sepa_type": d.choice("sepa_type", ["SCT", "SDD"]),
            "mandate_reference": F.concat(F.lit("MNDT"), d.number_text("mandate_reference", 1000, 9999)),
            "creditor_id": F.concat(F.lit("CRED"), d.number_text("creditor_id", 1000, 9999)),
            "batch_booking": d.choice("batch_booking", [True, False]),
        },
        "WIRE": {
            "account_number": d.number_text("account_number", 10000000, 99999999),
            "routing_number": d.number_text("routing_number", 100000000, 999999999),
            # Bank names of the load-test profile.
            "bank_name": F.concat(F.lit("Bank of "), d.choice("bank_name", ["America", "Europe", "Asia"])),
            "beneficiary_name": F.concat(F.lit("Beneficiary "), d.number_text("beneficiary_name", 1000, 9999)),
            "reference_number": F.concat(F.lit("REF"), d.number_text("reference_number", 10000, 99999)),
        },
        "CRYPTO": {
            "wallet_address": F.concat(F.lit("0x"), F.lower(F.hex(d.integer("wallet_address", 1000000000, 9999999999)))),
            "network": d.choice("network", ["Mainnet", "Testnet"]),
            "gas_fee": d.between("gas_fee", 0.001, 0.1),
            "confirmation_blocks": d.integer("confirmation_blocks", 1, 12),
        },
        "RTP": {
            "clearing_system": d.choice("clearing_system", ["TCH", "FedNow"]),
            "priority": d.choice("priority", ["HIGH", "NORMAL"]),
            "purpose_code": d.choice("purpose_code", ["CASH", "CORT", "GDDS"]),
            "settlement_method": F.lit("REAL_TIME"),
        },
        "CARD": _card_fields(d),
    }


def _card_fields(d: Draws) -> dict[str, Column]:
    return {
        "card_number": d.digits("card_number", 16),
        "expiry_month": d.integer("expiry_month", 1, 12),
        "expiry_year": d.integer("expiry_year", 2024, 2030),
        "cvv": d.number_text("cvv", 100, 999),
        "card_type": d.choice("card_type", ["VISA", "MASTERCARD", "AMEX"]),
        "card_holder": F.concat(F.lit("Holder "), d.number_text("card_holder", 1000, 9999)),
        "billing_address": F.concat(F.lit("Address "), d.number_text("billing_address", 1000, 9999)),
    }


def _realistic_fields(d: Draws) -> dict[str, dict[str, Column]]:
    """Own fields of each type in the realistic profile."""
    return {
        "SWIFT": {
            "swift_code": F.concat(F.lit("SWIFT"), d.number_text("swift_code", 1000, 9999)),
            "sender_bic": F.concat(F.lit("BIC"), d.number_text("sender_bic", 1000, 9999)),
            "receiver_bic": F.concat(F.lit("BIC"), d.number_text("receiver_bic", 1000, 9999)),
            "message_type": F.lit("MT103"),
            "settlement_method": F.lit("COVR"),
        },
        "ACH": {
            "routing_number": d.number_text("routing_number", 100000000, 999999999),
            "account_number": d.number_text("account_number", 10000000, 99999999),
            "sec_code": d.choice("sec_code", ["PPD", "CCD", "WEB"]),
        },
        "WIRE": {
            "routing_number": d.number_text("routing_number", 100000000, 999999999),
            "account_number": d.number_text("account_number", 10000000, 99999999),
            "bank_name": F.concat(F.lit("BANK"), d.number_text("bank_name", 100, 999)),
        },
        "SEPA": {
            "iban": F.concat(F.lit("DE"), d.number_text("iban.hi", 1000000000, 9999999999),
                             d.digits("iban.lo", 10)),
            # A fixed eight-letter bank identifier followed by three digits.
            "bic": F.concat(F.lit("DEUTDEFF"), d.number_text("bic", 100, 999)),
            "sepa_type": d.choice("sepa_type", ["SCT", "SDD"]),
            "batch_booking": F.lit(False),
        },
        "RTP": {
            "clearing_system": d.choice("clearing_system", ["TCH", "FED"]),
            "priority": F.lit("HIGH"),
            "settlement_method": F.lit("REAL_TIME"),
        },
        "CRYPTO": {
            "network": d.choice("network", ["ETH", "BTC"]),
            "wallet_address": F.concat(F.lit("0x"), F.lower(F.hex(d.integer("wallet_address", 0, 9999999999999999)))),
            "gas_fee": F.round(d.between("gas_fee", 0.001, 0.1), 6),
        },
        "CARD": _card_fields(d),
    }


# Amount ranges of the realistic profile; other types use the fallback.
REALISTIC_AMOUNTS = {
    "SWIFT": (10000.0, 10000000.0),
    "ACH": (100.0, 50000.0),
    "WIRE": (5000.0, 1000000.0),
    "SEPA": (100.0, 100000.0),
    "RTP": (1.0, 100000.0),
    "CRYPTO": (0.0001, 10.0),
}
REALISTIC_FALLBACK_AMOUNT = (1000.0, 100000.0)
FIAT = ["USD", "EUR", "GBP", "CHF", "JPY"]
REALISTIC_CURRENCY = {"SEPA": ["EUR"], "ACH": ["USD"], "CRYPTO": ["BTC", "ETH", "USDC", "USDT"],
                      "RTP": ["USD"]}
METADATA_CHOICES = {
    "source_system": ["API", "WEB", "MOBILE", "BATCH"],
    "customer_type": ["RETAIL", "CORPORATE", "INSTITUTIONAL"],
    "processing_priority": ["HIGH", "NORMAL", "LOW"],
    "purpose": ["COMMERCIAL", "PERSONAL", "SALARY", "INVESTMENT"],
}


def _by_type(t: Column, values: dict[str, Column], default: Column | None = None) -> Column:
    expr = None
    for ptype, v in values.items():
        expr = F.when(t == F.lit(ptype), v) if expr is None else expr.when(t == F.lit(ptype), v)
    return expr.otherwise(default) if default is not None else expr


def generate_payments(seqs: DataFrame, seed: int = 0, types: list[str] | None = None,
                      profile: str = "default",
                      run_time: dt.datetime = dt.datetime(2026, 3, 9)) -> DataFrame:
    """One valid payment per distinct ``seq`` of ``seqs``.

    ``types`` restricts the drawn types (unsupported names are ignored; a
    request with none supported is an error).
    """
    wanted = [t for t in (types or []) if t in PAYMENT_TYPES]
    if types and not wanted:
        raise ValueError(f"no supported payment type among {list(types)!r}")
    chosen = wanted or list(PAYMENT_TYPES)
    base = seqs.select("seq").filter(F.col("seq").isNotNull()).distinct()
    d = Draws(seed, F.col("seq"))
    t = d.choice("type", chosen)
    rows = base.withColumn("type", t)
    t = F.col("type")
    if profile == "default":
        amount = d.between("amount", 100.0, 10000.0)
        currency = F.when(t == F.lit("CRYPTO"), d.choice("crypto_currency", ["BTC", "ETH", "SOL"])) \
            .otherwise(d.choice("currency", ["USD", "EUR", "GBP"]))
        metadata = F.lit("{}")
        fields = _default_fields(d)
    elif profile == "realistic":
        amount = None
        for ptype in PAYMENT_TYPES:
            lo, hi = REALISTIC_AMOUNTS.get(ptype, REALISTIC_FALLBACK_AMOUNT)
            digits = 8 if ptype == "CRYPTO" else 2
            v = F.round(d.between("amount", lo, hi), digits)
            amount = F.when(t == F.lit(ptype), v) if amount is None else amount.when(t == F.lit(ptype), v)
        currency = _by_type(t, {p: d.choice("currency", c) for p, c in REALISTIC_CURRENCY.items()},
                            d.choice("currency", FIAT))
        metadata = F.to_json(F.struct(*[d.choice(f"metadata.{k}", v).alias(k)
                                        for k, v in METADATA_CHOICES.items()]))
        fields = _realistic_fields(d)
    else:
        raise ValueError(f"unknown profile {profile!r}")

    values: dict[str, Column] = {
        "payment_id": _uuid(seed, F.col("seq")),
        "amount": amount,
        "currency": currency,
        "created_at": F.lit(run_time).cast("timestamp_ntz"),
        "status": F.lit("RECEIVED"),
        "metadata": metadata,
        "database": d.choice("database", ["postgres", "mongodb", "redis"]),
    }
    own: dict[str, dict[str, Column]] = {}
    for ptype, spec in fields.items():
        for name, col in spec.items():
            own.setdefault(name, {})[ptype] = col
    for name, per_type in own.items():
        values[name] = _by_type(t, per_type)
    cols = []
    for name in PAYMENT_COLUMNS:
        if name in ("seq", "type"):
            cols.append(F.col(name))
        elif name in values:
            cols.append(values[name].cast(field_type(name)).alias(name))
        else:
            cols.append(F.lit(None).cast(field_type(name)).alias(name))
    return select_types(rows.select(*cols), chosen)
