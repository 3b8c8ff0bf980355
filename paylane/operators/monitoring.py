"""Operational monitoring of the payment flow: lateness, hot accounts, windowed volume.

* Feed lateness: how long after creation each message arrives, per source;
  the figures size a stream's watermark.
* Hot accounts: the accounts that hold the largest share of payments, the
  keys that skew every per-account shuffle.
* Windowed route volume: payments per route in event-time windows, with a
  watermark so state for closed windows is dropped in a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylane.functions.columns import is_json_object, json_object, millis_between, parse_iso_utc
from paylane.operators import routing
from paylane.operators.stats import grouped


def feed_lateness(feed: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Per source: messages, messages with a readable creation time, late ones, lateness p50/p95/max.

    Lateness is ``received_at - created_at`` in seconds, for messages whose
    body carries an ISO creation time.
    """
    created = _created(feed)
    lateness = millis_between(F.col("created_at").cast("timestamp"), F.col("received_at")) / 1000.0
    rows = created.withColumn("lateness_s", lateness)
    out = grouped(rows, ["source"], [
        F.count(F.lit(1)).alias("messages"),
        F.count("lateness_s").alias("timed"),
        F.count_if(F.col("lateness_s") > F.lit(late_after_s)).alias("late"),
        F.max("lateness_s").alias("max_lateness_s")],
        [("p50_lateness_s", "lateness_s", 50.0), ("p95_lateness_s", "lateness_s", 95.0)])
    return out.select("source", "messages", "timed", "late", "p50_lateness_s", "p95_lateness_s",
                      "max_lateness_s")


def _created(feed: DataFrame) -> DataFrame:
    """Feed rows with the ISO creation time of their body (null when unreadable), in one pass."""
    staged = feed.select("seq", "source", "received_at", "body", json_object("body", "created_at: variant").alias("__read"))
    ok = is_json_object("body", "__read")
    v = F.col("__read")[0]["created_at"]
    text = F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
    return staged.select("seq", "source", "received_at", F.when(ok, parse_iso_utc(text)).alias("created_at"))


def hot_accounts(payments: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` accounts by payment count, with their share of all payments.

    One aggregation with two grouping sets gives every account's count and the
    overall count; a top-k sort keeps ``top`` accounts (each task keeps its own
    best ``top``), and the share is taken over those few rows.  The limit is
    the report's size.
    """
    keys = ["type", "routing_number", "account_number"]
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    counted = payments.groupingSets([keys, []], *keys).agg(
        F.count(F.lit(1)).alias("payments"), F.sum(amount).alias("amount"),
        F.grouping_id().alias("level"))
    accounts = counted.filter((F.col("level") == 0) & F.col("account_number").isNotNull())
    best = accounts.orderBy(F.col("payments").desc(), *[F.col(k).asc_nulls_last() for k in keys]).limit(top)
    overall = counted.filter(F.col("level") != 0)
    few = best.unionByName(overall)
    everything = Window.partitionBy()
    ranked = (few.withColumn("all_payments", F.max(F.when(F.col("level") != 0, F.col("payments"))).over(everything))
              .filter(F.col("level") == 0)
              .withColumn("rank", F.row_number().over(
                  Window.orderBy(F.col("payments").desc(), *[F.col(k).asc_nulls_last() for k in keys]))))
    return ranked.select(F.col("rank").cast("int").alias("rank"), *keys, "payments",
                         (F.col("payments") * 100.0 / F.col("all_payments")).alias("share_pct"), "amount")


def windowed_route_volume(payments: DataFrame, window: str = "1 hour") -> DataFrame:
    """Payments and money per route in event-time windows of ``created_at``."""
    routed = routing.with_route(payments).withColumn("event_time", F.col("created_at").cast("timestamp"))
    routed = routed.filter(F.col("event_time").isNotNull())
    return (routed.groupBy(F.window("event_time", window).alias("w"), "route")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum(F.when(~F.isnan("amount"), F.col("amount"))).alias("amount"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "route", "payments", "amount"))
