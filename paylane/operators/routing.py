"""Routing: assign every payment exactly one route and topic.

Routing is a pure projection (one ``CASE`` chain per row), so it never
shuffles and runs inside whole-stage code generation, in batch and streaming
alike.

Rules, matched on the exact (case-sensitive) type name:

* SWIFT, ACH, SEPA, WIRE: amount strictly above the type's threshold takes
  ``high-value-<type>`` on ``high-value-payments``, else ``normal-<type>`` on
  ``normal-payments``.  An absent amount counts as 0 and NaN is never above a
  threshold.
* CRYPTO: upper-cased currency BTC or ETH takes ``major-crypto``, anything
  else (absent included) ``alt-crypto``.
* RTP: above the limit is ``rejected-rtp`` with no message; else ``normal-rtp``.
* CARD: always ``card``.
* any other or absent type: ``unknown``.

A payment whose route publishes a message but that has no id, or whose amount
or currency cannot be compared, becomes a dead letter (route ``error`` on
``error-payments``).  A rejected RTP never publishes, so it needs no id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylane.schema import AMOUNT_THRESHOLDS, PAYMENT_TYPES, RTP_LIMIT

ERROR_TOPIC = "error-payments"
REJECT_REASON = "Amount exceeds RTP limit"
MAJOR_CRYPTO = ("BTC", "ETH")

# Human-readable error texts carried inside dead letters, by cause.
ERROR_TEXT = {
    "body_json": "body is not a JSON object",
    "amount_invalid": "amount is null or not a number",
    "currency_invalid": "currency is null or not a string",
    "no_id": "payment_id is missing",
}

# Topic and status of each route label.
ROUTE_TOPICS = {
    "high-value-swift": "high-value-payments",
    "high-value-ach": "high-value-payments",
    "high-value-sepa": "high-value-payments",
    "high-value-wire": "high-value-payments",
    "normal-swift": "normal-payments",
    "normal-ach": "normal-payments",
    "normal-sepa": "normal-payments",
    "normal-wire": "normal-payments",
    "major-crypto": "major-crypto-payments",
    "alt-crypto": "alt-crypto-payments",
    "normal-rtp": "rtp-payments",
    "rejected-rtp": None,
    "card": "card-payments",
    "unknown": "unknown-payments",
    "error": ERROR_TOPIC,
}
ROUTE_STATUS = {"rejected-rtp": "rejected", "unknown": "unknown", "error": "error"}


@dataclass(frozen=True)
class RouteRule:
    """One routing rule: rows of ``payment_type`` matching ``when`` take ``route``.

    ``when`` receives the comparable amount (absent and NaN as 0) and the
    currency column and returns a boolean Column; ``None`` matches all rows.
    """

    payment_type: str
    route: str
    when: object = None


def default_rules() -> list[RouteRule]:
    """The built-in rule list, in evaluation order."""
    rules: list[RouteRule] = []
    for t, limit in AMOUNT_THRESHOLDS.items():
        rules.append(RouteRule(t, f"high-value-{t.lower()}",
                               lambda amt, cur, limit=limit: amt > F.lit(limit)))
        rules.append(RouteRule(t, f"normal-{t.lower()}"))
    rules.append(RouteRule("CRYPTO", "major-crypto",
                           lambda amt, cur: F.upper(cur).isin(*MAJOR_CRYPTO)))
    rules.append(RouteRule("CRYPTO", "alt-crypto"))
    rules.append(RouteRule("RTP", "rejected-rtp", lambda amt, cur: amt > F.lit(RTP_LIMIT)))
    rules.append(RouteRule("RTP", "normal-rtp"))
    rules.append(RouteRule("CARD", "card"))
    return rules


def comparable_amount(amount: Column) -> Column:
    """Amount as the router compares it: absent counts 0, NaN is never above."""
    return F.when(amount.isNull() | F.isnan(amount), F.lit(0.0)).otherwise(amount)


def route_label(type_col: Column, amount: Column, currency: Column,
                rules: list[RouteRule] | None = None) -> Column:
    """The route a payment takes before error handling."""
    amt = comparable_amount(amount)
    expr = None
    for rule in rules or default_rules():
        cond = type_col == F.lit(rule.payment_type)
        if rule.when is not None:
            cond = cond & rule.when(amt, currency)
        expr = F.when(cond, F.lit(rule.route)) if expr is None else expr.when(cond, F.lit(rule.route))
    return expr.otherwise(F.lit("unknown"))


def error_cause(type_col: Column, amount: Column, has_id: Column,
                amount_invalid: Column | None = None,
                currency_invalid: Column | None = None) -> Column:
    """Why routing fails, or null.  Checked in order: amount, currency, id."""
    amount_typed = type_col.isin(*AMOUNT_THRESHOLDS, "RTP")
    rejected = F.coalesce((type_col == F.lit("RTP")) & (comparable_amount(amount) > F.lit(RTP_LIMIT)),
                          F.lit(False))
    cause = F.when(F.lit(False), F.lit(None).cast("string"))
    if amount_invalid is not None:
        cause = cause.when(amount_typed & amount_invalid, F.lit("amount_invalid"))
    if currency_invalid is not None:
        cause = cause.when((type_col == F.lit("CRYPTO")) & currency_invalid, F.lit("currency_invalid"))
    return cause.when(~has_id & ~rejected, F.lit("no_id"))


def route_struct(route: Column) -> list[Column]:
    """Topic, status and reason columns derived from a route label."""
    topic_expr = None
    for label, t in ROUTE_TOPICS.items():
        if t is None:
            continue
        topic_expr = (F.when(route == F.lit(label), F.lit(t)) if topic_expr is None
                      else topic_expr.when(route == F.lit(label), F.lit(t)))
    topic = topic_expr.otherwise(F.lit(None).cast("string"))
    status = F.lit("processing")
    for label, s in ROUTE_STATUS.items():
        status = F.when(route == F.lit(label), F.lit(s)).otherwise(status)
    reason = F.when(route == F.lit("rejected-rtp"), F.lit(REJECT_REASON))
    return [topic, status, reason]


def with_route(df: DataFrame, rules: list[RouteRule] | None = None,
               type_col: str = "type", amount_col: str = "amount",
               currency_col: str = "currency", id_col: str = "payment_id",
               amount_invalid: Column | None = None,
               currency_invalid: Column | None = None,
               has_id: Column | None = None) -> DataFrame:
    """Add ``route``, ``topic``, ``route_status``, ``reason`` and ``route_cause``.

    On typed tables a null counts as absent, so the only failure is a missing
    id.  Raw JSON input passes ``amount_invalid``, ``currency_invalid`` and
    ``has_id`` predicates computed from the parsed document.
    """
    t, a, c = F.col(type_col), F.col(amount_col), F.col(currency_col)
    has_id = F.col(id_col).isNotNull() if has_id is None else has_id
    cause = error_cause(t, a, has_id, amount_invalid, currency_invalid)
    route = F.when(cause.isNotNull(), F.lit("error")).otherwise(route_label(t, a, c, rules))
    out = df.withColumn("route_cause", cause).withColumn("route", route)
    topic, status, reason = route_struct(F.col("route"))
    return out.withColumns({"topic": topic, "route_status": status, "reason": reason})


def route_payments(payments: DataFrame, rules: list[RouteRule] | None = None) -> DataFrame:
    """One routing decision per payment row, duplicates included."""
    routed = with_route(payments, rules)
    return routed.select("seq", "payment_id", "type", "route", "topic", "route_status", "reason")


def route_type(payments: DataFrame, payment_type: str) -> DataFrame:
    """Routing decisions of the rows of one exact payment type."""
    return route_payments(payments.filter(F.col("type") == F.lit(payment_type)))


def route_unknown(payments: DataFrame) -> DataFrame:
    """Routing decisions of rows whose type is absent or not one of the seven."""
    unknown = F.col("type").isNull() | ~F.col("type").isin(*PAYMENT_TYPES)
    return route_payments(payments.filter(unknown))


def route_volume_summary(payments: DataFrame) -> DataFrame:
    """Payments and money per (route, topic, currency).

    Amounts are summed as ``decimal(38,2)``, each first rounded half up from its
    shortest text; null and NaN amounts are skipped.  The aggregation is
    partial per partition before the shuffle, so a hot route costs one row
    per partition on the wire.
    """
    from paylane.functions.columns import money

    routed = with_route(payments.select("payment_id", "type", "amount", "currency"))
    return (routed.groupBy("route", "topic", "currency")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum(money(F.col("amount"), 2, 38)).cast("decimal(38,2)").alias("total_amount")))
