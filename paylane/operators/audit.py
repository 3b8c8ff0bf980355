"""Audits across the batch, the message log and the stores.

Both audits are one aggregation over a tagged union of their inputs, so they
need no join: every input row contributes flags or counts to its id's group,
and partial aggregation before the shuffle keeps hot ids cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylane.operators.routing import ERROR_TOPIC
from paylane.operators.stores import KEY_PREFIX
from paylane.schema import PAYMENT_COLUMNS


def _stored_ids(payment_rows: DataFrame, payment_docs: DataFrame, kv_log: DataFrame) -> DataFrame:
    """``(payment_id, store)`` for every id a store holds."""
    key = F.col("key")
    kv_id = F.when(key.startswith(KEY_PREFIX), key.substr(F.lit(len(KEY_PREFIX) + 1), F.length(key)))
    return (payment_rows.select("payment_id", F.lit("postgres").alias("store"))
            .unionByName(payment_docs.select("payment_id", F.lit("mongodb").alias("store")))
            .unionByName(kv_log.select(kv_id.alias("payment_id"), F.lit("redis").alias("store"))))


def duplicate_payment_report(payments: DataFrame, payment_rows: DataFrame, payment_docs: DataFrame,
                             kv_log: DataFrame) -> DataFrame:
    """Ids submitted more than once: copies, seq range, whether they differ, whether stored.

    ``differing`` compares the smallest and largest row (all columns but
    ``seq``) of the id; they are equal exactly when all its rows are equal.
    """
    others = [c for c in PAYMENT_COLUMNS if c != "seq"]
    body = F.struct(*[F.col(c) for c in others])
    batch = payments.select("payment_id", "seq", body.alias("body"),
                            F.lit(1).alias("submitted"), F.lit(False).alias("in_store"))
    held = _stored_ids(payment_rows, payment_docs, kv_log).select(
        "payment_id", F.lit(None).cast("bigint").alias("seq"),
        F.lit(None).cast(body_type(payments, others)).alias("body"),
        F.lit(0).alias("submitted"), F.lit(True).alias("in_store"))
    per_id = (batch.unionByName(held).filter(F.col("payment_id").isNotNull())
              .groupBy("payment_id")
              .agg(F.sum("submitted").alias("rows"),
                   F.count_distinct("seq").alias("distinct_seq"),
                   F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                   F.min("body").alias("lo"), F.max("body").alias("hi"),
                   F.max("in_store").alias("already_stored")))
    return per_id.filter(F.col("rows") > 1).select(
        "payment_id", F.col("rows").cast("bigint").alias("rows"), "distinct_seq", "first_seq",
        "last_seq", (~F.col("lo").eqNullSafe(F.col("hi"))).alias("differing"), "already_stored")


def body_type(payments: DataFrame, columns: list[str]) -> str:
    fields = {f.name: f.dataType.simpleString() for f in payments.schema.fields}
    return "struct<" + ",".join(f"{c}:{fields[c]}" for c in columns) + ">"


def reconcile_published_stored(messages: DataFrame, payment_rows: DataFrame, payment_docs: DataFrame,
                               kv_log: DataFrame) -> DataFrame:
    """Ids published but never stored, or stored but never published."""
    published = (messages.filter((F.col("topic") != F.lit(ERROR_TOPIC)) & (F.col("key") != F.lit("unknown")))
                 .select(F.col("key").alias("payment_id"), F.lit(1).alias("message"),
                         F.lit(None).cast("string").alias("store")))
    held = _stored_ids(payment_rows, payment_docs, kv_log).select(
        "payment_id", F.lit(0).alias("message"), "store")
    per_id = (published.unionByName(held).filter(F.col("payment_id").isNotNull())
              .groupBy("payment_id")
              .agg(F.sum("message").alias("messages"),
                   F.count_distinct("store").cast("int").alias("stores")))
    state = (F.when((F.col("messages") > 0) & (F.col("stores") == 0), F.lit("published_not_stored"))
             .when((F.col("messages") == 0) & (F.col("stores") > 0), F.lit("stored_not_published")))
    return (per_id.withColumn("state", state).filter(F.col("state").isNotNull())
            .select("payment_id", "state", F.col("messages").cast("bigint").alias("messages"), "stores"))
