"""Validation: model defaults and rule codes, reported all together per row.

Each rule contributes a ``field:rule`` code when it fails; a row's ``errors``
is the sorted distinct array of its codes, so every failure of a row is
reported at once and a failing row never stops the others.  Everything is a
column expression: validation never shuffles.

On typed tables a null counts as absent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylane.functions.columns import sorted_codes
from paylane.schema import (CARD_BRANDS, CARD_MIN_YEAR, COMMON_DEFAULTS, PAYMENT_TYPES,
                            REQUIRED_FIELDS, TYPE_DEFAULTS)

FIAT_CURRENCY_LENGTH = 3
CRYPTO_CURRENCY_LENGTHS = (3, 10)


def apply_defaults(payments: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Fill null fields with the model defaults; all columns are kept.

    Common defaults apply to every row (``created_at`` becomes ``run_time``);
    type defaults only to rows of that exact type.  Empty strings stay.
    """
    t = F.col("type")
    changes: dict[str, Column] = {
        "created_at": F.coalesce(F.col("created_at"), F.lit(run_time).cast("timestamp_ntz")),
    }
    for field, value in COMMON_DEFAULTS.items():
        changes[field] = F.coalesce(F.col(field), F.lit(value))
    by_field: dict[str, list[tuple[str, object]]] = {}
    for ptype, defaults in TYPE_DEFAULTS.items():
        for field, value in defaults.items():
            by_field.setdefault(field, []).append((ptype, value))
    for field, pairs in by_field.items():
        default = None
        for ptype, value in pairs:
            default = (F.when(t == F.lit(ptype), F.lit(value)) if default is None
                       else default.when(t == F.lit(ptype), F.lit(value)))
        changes[field] = F.coalesce(F.col(field), default)
    return payments.withColumns(changes)


def _missing(field: str) -> Column:
    return F.when(F.col(field).isNull(), F.lit(f"{field}:missing"))


def common_codes() -> list[Column]:
    """Id present; amount present and strictly positive (NaN is not)."""
    amount = F.col("amount")
    return [
        _missing("payment_id"),
        _missing("amount"),
        F.when(amount.isNotNull() & ((amount <= F.lit(0.0)) | F.isnan(amount)),
               F.lit("amount:not_positive")),
    ]


def currency_codes() -> list[Column]:
    """Currency length: exactly 3 characters, 3 to 10 for crypto."""
    cur, t = F.col("currency"), F.col("type")
    n = F.length(cur)
    lo, hi = CRYPTO_CURRENCY_LENGTHS
    bad = F.when(t == F.lit("CRYPTO"), ~n.between(lo, hi)).otherwise(n != F.lit(FIAT_CURRENCY_LENGTH))
    return [_missing("currency"), F.when(cur.isNotNull() & bad, F.lit("currency:length"))]


def type_codes(payment_type: str) -> list[Column]:
    """The rule set of one payment type (required fields and value rules)."""
    codes = [_missing(f) for f in REQUIRED_FIELDS[payment_type]]
    if payment_type == "ACH":
        codes.append(F.when(F.exists(F.col("addenda_records"), lambda x: x.isNull()),
                            F.lit("addenda_records:type")))
    if payment_type == "CARD":
        number, cvv = F.col("card_number"), F.col("cvv")
        month, year, brand = F.col("expiry_month"), F.col("expiry_year"), F.col("card_type")
        codes += [
            F.when(number.isNotNull() & ~F.length(number).between(15, 16), F.lit("card_number:length")),
            F.when(cvv.isNotNull() & ~F.length(cvv).between(3, 4), F.lit("cvv:length")),
            F.when(month.isNotNull() & ~month.between(1, 12), F.lit("expiry_month:range")),
            F.when(year.isNotNull() & (year < F.lit(CARD_MIN_YEAR)), F.lit("expiry_year:range")),
            F.when(brand.isNotNull() & ~brand.isin(*CARD_BRANDS), F.lit("card_type:value")),
        ]
    return codes


def payment_codes() -> list[Column]:
    """Every rule: common, currency and the row's own type rules."""
    t = F.col("type")
    known = t.isin(*PAYMENT_TYPES)
    codes = list(common_codes())
    codes += [F.when(known, c) for c in currency_codes()]
    for ptype in PAYMENT_TYPES:
        codes += [F.when(t == F.lit(ptype), c) for c in type_codes(ptype)]
    codes.append(F.when(t.isNull() | ~known, F.lit("type:unknown")))
    return codes


def with_errors(payments: DataFrame) -> DataFrame:
    """Add ``errors`` (sorted distinct codes) and ``valid``."""
    return (payments.withColumn("errors", sorted_codes(*payment_codes()))
            .withColumn("valid", F.size("errors") == F.lit(0)))


def validate_payments(payments: DataFrame) -> DataFrame:
    return with_errors(payments).select("seq", "payment_id", "type", "errors", "valid")


def validate_common(payments: DataFrame) -> DataFrame:
    return payments.select("seq", "payment_id", "type",
                           sorted_codes(*common_codes()).alias("errors"))


def validate_currency(payments: DataFrame) -> DataFrame:
    return (payments.filter(F.col("type").isin(*PAYMENT_TYPES))
            .select("seq", "payment_id", "type", sorted_codes(*currency_codes()).alias("errors")))


def validate_type(payments: DataFrame, payment_type: str) -> DataFrame:
    """Rows of one exact type with the codes of that type's rule set."""
    return (payments.filter(F.col("type") == F.lit(payment_type))
            .select("seq", "payment_id", "type", sorted_codes(*type_codes(payment_type)).alias("errors")))


def select_types(payments: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Rows whose type is exactly one of the requested supported names.

    Unsupported names are ignored and an empty request means all seven; a
    request naming only unsupported types is an error.
    """
    wanted = [t for t in (types or []) if t in PAYMENT_TYPES]
    if types and not wanted:
        raise ValueError(f"no supported payment type among {list(types)!r}")
    return payments.filter(F.col("type").isin(*(wanted or PAYMENT_TYPES)))


def split_sides(payments: DataFrame) -> DataFrame:
    """Every payment column plus ``errors`` and ``side`` ('valid' or 'quarantine')."""
    checked = with_errors(payments)
    side = F.when(F.col("valid"), F.lit("valid")).otherwise(F.lit("quarantine"))
    return checked.withColumn("side", side).drop("valid")


def quarantine_summary(payments: DataFrame) -> DataFrame:
    """Failing rows per (type, error code); partial aggregation before the shuffle."""
    exploded = with_errors(payments).select("type", F.explode("errors").alias("code"))
    return exploded.groupBy("type", "code").agg(F.count(F.lit(1)).alias("rows"))
