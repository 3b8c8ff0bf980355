"""Payment data model: one flat schema for the seven payment types.

A payment is a tagged union keyed by ``type``.  Spark holds it as one flat row:
seven common columns, the type-specific columns (null on rows of other types)
and two control columns, ``database`` (the store selector) and ``seq`` (the
submission order, which decides "first" and "last" writes).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven supported payment type names, matched exactly (case-sensitive).
PAYMENT_TYPES = ("SWIFT", "ACH", "SEPA", "WIRE", "CRYPTO", "RTP", "CARD")

# Types whose routing depends on an amount threshold, with that threshold.
# Amounts strictly above the threshold take the high-value route.
AMOUNT_THRESHOLDS = {
    "SWIFT": 1_000_000.0,
    "ACH": 25_000.0,
    "SEPA": 50_000.0,
    "WIRE": 100_000.0,
}
RTP_LIMIT = 100_000.0

COMMON_FIELDS = [
    ("payment_id", T.StringType()),
    ("type", T.StringType()),
    ("amount", T.DoubleType()),
    ("currency", T.StringType()),
    ("created_at", T.TimestampNTZType()),
    ("status", T.StringType()),
    ("metadata", T.StringType()),
]

# Own fields of each type, in model order.
TYPE_FIELDS: dict[str, list[tuple[str, T.DataType]]] = {
    "SWIFT": [
        ("swift_code", T.StringType()),
        ("sender_bic", T.StringType()),
        ("receiver_bic", T.StringType()),
        ("correspondent_bank", T.StringType()),
        ("message_type", T.StringType()),
        ("settlement_method", T.StringType()),
    ],
    "ACH": [
        ("routing_number", T.StringType()),
        ("account_number", T.StringType()),
        ("sec_code", T.StringType()),
        ("addenda_records", T.ArrayType(T.StringType())),
        ("batch_number", T.LongType()),
        ("company_entry_description", T.StringType()),
    ],
    "WIRE": [
        ("routing_number", T.StringType()),
        ("account_number", T.StringType()),
        ("bank_name", T.StringType()),
        ("intermediary_bank", T.StringType()),
        ("beneficiary_name", T.StringType()),
        ("reference_number", T.StringType()),
    ],
    "SEPA": [
        ("iban", T.StringType()),
        ("bic", T.StringType()),
        ("sepa_type", T.StringType()),
        ("mandate_reference", T.StringType()),
        ("creditor_id", T.StringType()),
        ("batch_booking", T.BooleanType()),
    ],
    "RTP": [
        ("clearing_system", T.StringType()),
        ("priority", T.StringType()),
        ("purpose_code", T.StringType()),
        ("settlement_method", T.StringType()),
    ],
    "CRYPTO": [
        ("network", T.StringType()),
        ("wallet_address", T.StringType()),
        ("gas_fee", T.DoubleType()),
        ("confirmation_blocks", T.LongType()),
    ],
    "CARD": [
        ("card_number", T.StringType()),
        ("expiry_month", T.LongType()),
        ("expiry_year", T.LongType()),
        ("cvv", T.StringType()),
        ("card_type", T.StringType()),
        ("card_holder", T.StringType()),
        ("billing_address", T.StringType()),
    ],
}

# Required own fields of each type (no default; null fails validation).
REQUIRED_FIELDS = {
    "SWIFT": ["swift_code", "sender_bic", "receiver_bic"],
    "ACH": ["routing_number", "account_number", "sec_code"],
    "WIRE": ["routing_number", "account_number", "bank_name"],
    "SEPA": ["iban", "bic", "sepa_type"],
    "RTP": ["clearing_system", "priority", "settlement_method"],
    "CRYPTO": ["network", "wallet_address"],
    "CARD": ["card_number", "expiry_month", "expiry_year", "cvv", "card_type",
             "card_holder", "billing_address"],
}

# Model defaults that apply to every type: field -> literal.  ``created_at``
# defaults to the run time, which is a parameter of the operators.
COMMON_DEFAULTS = {"status": "RECEIVED", "metadata": "{}"}

# Type-specific non-null defaults: type -> {field: literal}.
TYPE_DEFAULTS = {
    "SWIFT": {"message_type": "MT103", "settlement_method": "COVR"},
    "RTP": {"priority": "HIGH", "settlement_method": "REAL_TIME"},
    "SEPA": {"batch_booking": False},
}

# Fields that may hold an explicit null (their default is null or they are
# optional in the model).  An explicit null anywhere else is an error.
NULLABLE_FIELDS = {
    "SWIFT": {"correspondent_bank", "message_type", "settlement_method"},
    "ACH": {"addenda_records", "batch_number", "company_entry_description"},
    "WIRE": {"intermediary_bank", "beneficiary_name", "reference_number"},
    "SEPA": {"mandate_reference", "creditor_id", "batch_booking"},
    "RTP": {"purpose_code"},
    "CRYPTO": {"gas_fee", "confirmation_blocks"},
    "CARD": set(),
}

# Card brands accepted by the card rule, matched exactly.
CARD_BRANDS = ("VISA", "MASTERCARD", "AMEX")
CARD_MIN_YEAR = 2024

# Store names and the label that selects each; anything else is relational.
STORES = ("postgres", "mongodb", "redis")


def _ordered_type_columns() -> list[tuple[str, T.DataType]]:
    seen: dict[str, T.DataType] = {}
    for t in PAYMENT_TYPES_IN_TABLE_ORDER:
        for name, dtype in TYPE_FIELDS[t]:
            seen.setdefault(name, dtype)
    return list(seen.items())


# Table order of the type-specific columns (shared names appear once).
PAYMENT_TYPES_IN_TABLE_ORDER = ("SWIFT", "ACH", "WIRE", "SEPA", "RTP", "CRYPTO", "CARD")
TYPE_COLUMNS = _ordered_type_columns()
# Shared names (routing_number, account_number, settlement_method) appear once, at
# their first owner's position.
TYPE_COLUMN_NAMES = [n for n, _ in TYPE_COLUMNS]

PAYMENT_FIELDS = COMMON_FIELDS + TYPE_COLUMNS
PAYMENT_COLUMNS = [n for n, _ in PAYMENT_FIELDS] + ["database", "seq"]

PAYMENT_SCHEMA = T.StructType(
    [T.StructField(n, d, True) for n, d in PAYMENT_FIELDS]
    + [T.StructField("database", T.StringType(), True),
       T.StructField("seq", T.LongType(), True)]
)


def own_fields(payment_type: str) -> list[str]:
    """Names of the own fields of one payment type, in model order."""
    return [n for n, _ in TYPE_FIELDS[payment_type]]


def field_type(name: str) -> T.DataType:
    return dict(PAYMENT_FIELDS + [("database", T.StringType()), ("seq", T.LongType())])[name]


def owner_types(field: str) -> list[str]:
    """Types that own a type-specific field."""
    return [t for t in PAYMENT_TYPES if field in own_fields(t)]
