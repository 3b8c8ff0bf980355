"""Messages: payments as keyed JSON on their routed topic, and dead letters.

A message is ``(topic, key, value)``, the shape Spark's Kafka sink takes.
The key is the payment id (``unknown`` when absent) and the value is the
payment as JSON: the common fields, ``database`` and the own fields of the
payment's exact type, nulls kept, ``created_at`` as ISO text and
``metadata`` embedded as a JSON object.  A routing failure publishes a dead
letter ``{"payment": ..., "error": ...}`` on ``error-payments``; a rejected
real-time payment publishes nothing.

Encoding is one ``CASE`` over the seven types with one ``to_json`` per
branch, so each row builds only its own document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylane.functions.columns import (UNIX_SECONDS_PATTERN, iso_text, keep_where, parse_iso_utc,
                                       parse_unix_seconds)
from paylane.operators import routing
from paylane.schema import PAYMENT_TYPES, own_fields
from paylane.sources.feed import parse_feed

COMMON_KEYS = ["payment_id", "type", "amount", "currency", "created_at", "status", "metadata",
               "database"]
JSON_OPTIONS = {"ignoreNullFields": "false"}


def _field(name: str) -> Column:
    if name == "created_at":
        return iso_text(F.col("created_at")).alias(name)
    return F.col(name).alias(name)


def metadata_object() -> Column:
    """The row's metadata text when it is a JSON object, else null."""
    m = F.col("metadata")
    return F.when(F.ltrim(m).startswith("{") & F.try_parse_json(m).isNotNull(), F.trim(m))


def payment_json(exclude: tuple[str, ...] = ()) -> Column:
    """The payment of each row as JSON text with the fields of its own type.

    ``metadata`` is already JSON object text; it is checked once and spliced
    in as the first member instead of being parsed and written again.
    """
    meta = F.coalesce(metadata_object(), F.lit("null"))

    def doc(names: list[str]) -> Column:
        kept = [n for n in names if n not in exclude]
        body = F.to_json(F.struct(*[_field(n) for n in kept if n != "metadata"]), JSON_OPTIONS)
        if "metadata" not in kept:
            return body
        return F.concat(F.lit('{"metadata":'), meta, F.lit(","), body.substr(F.lit(2), F.length(body)))
    t = F.col("type")
    expr = None
    for ptype in PAYMENT_TYPES:
        names = COMMON_KEYS[:7] + own_fields(ptype) + ["database"]
        branch = doc(names)
        expr = F.when(t == F.lit(ptype), branch) if expr is None else expr.when(t == F.lit(ptype), branch)
    return expr.otherwise(doc(COMMON_KEYS))


def json_string(text: Column) -> Column:
    """Text as a JSON string literal, quotes and escapes included."""
    wrapped = F.to_json(F.array(text))
    return wrapped.substr(F.lit(2), F.length(wrapped) - 2)


def dead_letter_json(payment: Column, error: Column) -> Column:
    """``{"payment": <payment JSON>, "error": <text>}`` from JSON text and an error."""
    return F.concat(F.lit('{"payment": '), payment, F.lit(', "error": '), json_string(error),
                    F.lit("}"))


def error_text(cause: Column) -> Column:
    expr = F.lit(None).cast("string")
    for c, text in routing.ERROR_TEXT.items():
        expr = F.when(cause == F.lit(c), F.lit(text)).otherwise(expr)
    return expr


def encode_messages(payments: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """One message per payment: routed topic (null for a rejected RTP), key, value."""
    routed = routing.with_route(payments)
    return routed.select("seq", "topic",
                         F.coalesce(F.col("payment_id"), F.lit("unknown")).alias("key"),
                         payment_json(exclude).alias("value"))


def outgoing_messages(payments: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Messages to publish: routed payments, with dead letters wrapped; no rejected RTPs."""
    routed = routing.with_route(payments)
    value = payment_json(exclude)
    wrapped = F.when(F.col("route") == F.lit("error"),
                     dead_letter_json(value, error_text(F.col("route_cause")))).otherwise(value)
    return (routed.filter(F.col("topic").isNotNull())
            .select("seq", "topic", F.coalesce(F.col("payment_id"), F.lit("unknown")).alias("key"),
                    wrapped.alias("value")))


def feed_cause() -> Column:
    """Why a parsed feed row fails routing, or null.

    Causes, in order: ``body_json`` (not a JSON object); ``amount_invalid``
    (a thresholded type whose amount key holds null or a non-number);
    ``currency_invalid`` (crypto whose currency key holds null or a
    non-string); ``no_id`` (no payment_id key, unless a rejected RTP).
    """
    amount_invalid = F.col("amount_present") & ~F.col("amount_number")
    currency_invalid = F.col("currency_present") & ~F.col("currency_text")
    doc_type = F.col("type")
    doc_amount = F.when(F.col("amount_number"), F.col("amount"))
    cause = routing.error_cause(doc_type, doc_amount, F.col("id_present"),
                                amount_invalid, currency_invalid)
    return F.when(~F.col("parsed"), F.lit("body_json")).otherwise(cause)


def feed_dead_letters(feed: DataFrame) -> DataFrame:
    """Dead letters for raw feed messages that fail routing, one per failing row, for each :func:`feed_cause`."""
    p = parse_feed(feed)
    raw_id = F.get_json_object(F.col("body"), "$.payment_id")
    key = (F.when(~F.col("id_present"), F.lit("unknown"))
           .otherwise(F.coalesce(F.col("payment_id"), raw_id)))
    original = F.when(F.col("parsed"), F.trim(F.col("body"))).otherwise(json_string(F.col("body")))
    staged = p.withColumn("cause", feed_cause())
    c = F.col("cause")
    return staged.select(keep_where(
        c.isNotNull(), F.col("seq"), key.alias("key"), F.lit(routing.ERROR_TOPIC).alias("topic"),
        c.alias("cause"), dead_letter_json(original, error_text(c)).alias("value")))


def _json_number(v: Column) -> Column:
    """A JSON number, or numeric text, as a double; null otherwise."""
    kind = F.schema_of_variant(v)
    text = F.when(kind == "STRING", F.try_variant_get(v, "$", "string"))
    numeric = kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$")
    numeric_text = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$|^\s*[+-]?(NaN|Infinity)\s*$"
    return (F.when(numeric, F.try_variant_get(v, "$", "double"))
            .when(text.rlike(numeric_text), F.trim(text).try_cast("double")))


def _json_text(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


MESSAGE_FIELDS = ["payment_id", "type", "amount", "currency", "created_at"]


def read_messages(messages: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Decode published messages of the listed topics (all by default), dead letters included.

    Each value is read once by ``from_json`` into variants of the payment
    fields, plus the ``payment`` and ``error`` members of a dead letter.
    """
    chosen = messages.filter(F.col("topic").isin(*topics)) if topics else messages
    schema = ", ".join(f"`{n}` variant" for n in MESSAGE_FIELDS + ["payment", "error"])
    staged = chosen.withColumn("__read", F.from_json(F.col("value"), schema)).withColumn(
        "dead_letter", F.col("topic") == F.lit(routing.ERROR_TOPIC))
    dead = F.col("dead_letter")

    def get(name: str) -> Column:
        return F.when(dead, F.variant_get(F.col("__read.payment"), f"$.{name}", "variant")) \
            .otherwise(F.col(f"__read.{name}"))

    staged = staged.select("topic", "kafka_partition", "kafka_offset", "key", "dead_letter",
                           *[get(n).alias(f"__v_{n}") for n in MESSAGE_FIELDS],
                           F.when(dead, F.col("__read.error")).alias("__v_error"))
    created_text = _json_text(F.col("__v_created_at"))
    created = F.coalesce(parse_iso_utc(created_text),
                         F.when(created_text.rlike(UNIX_SECONDS_PATTERN), parse_unix_seconds(created_text)))
    return staged.select(
        "topic", "kafka_partition", "kafka_offset", "key", "dead_letter",
        _json_text(F.col("__v_payment_id")).alias("payment_id"),
        _json_text(F.col("__v_type")).alias("type"),
        _json_number(F.col("__v_amount")).alias("amount"),
        _json_text(F.col("__v_currency")).alias("currency"),
        created.alias("created_at"),
        F.when(dead, _json_text(F.col("__v_error"))).alias("error"))
