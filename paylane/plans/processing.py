"""End-to-end processing: route, publish, then store every payment.

One labelled frame carries each payment's routing decision, its message, the
store it goes to and whether that store accepts it.  It is written once as
an outcome table in the job's folder; the message topics and the three store
appends are then read from that table, so the input is routed and checked in
a single pass and a lost executor recomputes nothing but its own write.

A routing failure is published as a dead letter and not stored.  A storage
refusal (duplicate key or relational limit) does not stop the other rows and
does not unpublish the message: publishing precedes storing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylane.operators import messages, routing, stores
from paylane.sources import sinks, topics
from paylane.sources.bucketed import BucketedStore
from paylane.sources.tables import TABLE_SCHEMAS

OUTCOME_COLUMNS = ["seq", "payment_id", "route", "topic", "route_status", "published", "store",
                   "stored", "store_error"]



def decide_routes(payments: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Payments with their routing, the chosen store and whether they compete for a first-write key (``candidate``)."""
    routed = routing.with_route(payments).withColumn("published", F.col("topic").isNotNull())
    store = F.when(F.col("route") != F.lit("error"), stores.store_of(F.col("database")))
    rows = stores.relational_values(routed.withColumn("store", store), run_time)
    relational = F.col("store") == F.lit(stores.RELATIONAL)
    candidate = F.coalesce((relational & F.col("fits")) | (F.col("store") == F.lit(stores.DOCUMENT)),
                           F.lit(False)) & F.col("payment_id").isNotNull()
    return rows.select(*routed.columns, "store", candidate.alias("candidate"))


def encode_outcomes(decided: DataFrame, run_time: dt.datetime, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Storage outcome from the first-write decision (``winner``, ``held``), with the message and stored values."""
    relational = F.col("store") == F.lit(stores.RELATIONAL)
    error = (F.when(F.col("store").isNull() | (F.col("store") == F.lit(stores.KEY_VALUE)),
                    F.lit(None).cast("string"))
             .when(relational & ~F.col("fits"), F.lit("constraint"))
             .when(F.col("held") | ~F.col("winner"), F.lit("duplicate")))
    staged = stores.relational_values(decided, run_time).withColumns(
        {"store_error": error, "document": messages.payment_json()})
    value = F.col("document") if not exclude else messages.payment_json(exclude)
    message = F.when(F.col("route") == F.lit("error"),
                     messages.dead_letter_json(value, messages.error_text(F.col("route_cause")))
                     ).otherwise(value)
    return staged.select(
        *OUTCOME_COLUMNS[:6], "store", (F.col("store").isNotNull() & F.col("store_error").isNull()).alias("stored"),
        "store_error", "type", "currency", "stored_amount", "stored_status", "stored_created_at",
        "stored_metadata", "stored_data", F.coalesce(F.col("payment_id"), F.lit("unknown")).alias("message_key"),
        message.alias("message_value"), "document")


def held_keys(payment_rows: DataFrame, payment_docs: DataFrame) -> DataFrame:
    """``(store, payment_id)`` of ids the relational and document stores already hold."""
    return (payment_rows.select(F.lit(stores.RELATIONAL).alias("store"), "payment_id")
            .unionByName(payment_docs.select(F.lit(stores.DOCUMENT).alias("store"), "payment_id")))


def label_outcomes(payments: DataFrame, payment_rows: DataFrame, payment_docs: DataFrame,
                   run_time: dt.datetime, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Every payment with its routing, message and storage outcome.

    Uniqueness is per (store, payment_id) over the relational and document
    stores: ids already held there, or taken by an earlier row of the batch in
    the same store, are refused.  The key-value store takes every write.
    JSON is made after the key join, so its shuffle carries plain columns only.
    """
    return label_against(payments, held_keys(payment_rows, payment_docs), run_time, exclude)


def label_against(payments: DataFrame, held: DataFrame | None, run_time: dt.datetime,
                  exclude: tuple[str, ...] = ()) -> DataFrame:
    """:func:`label_outcomes` against ``(store, payment_id)`` keys held; None compares the batch's rows only."""
    decided = stores.first_write_wins(decide_routes(stores.with_row_id(payments), run_time), held,
                                      ["store", "payment_id"], candidate=F.col("candidate"))
    return encode_outcomes(decided, run_time, exclude)


def write_sinks(spark: SparkSession, outcome_path: str, topic_path: str,
                layout: stores.StoreLayout, written_at: dt.datetime, mode: str = "append",
                suffix: str = "", kv_after: int = -1) -> None:
    """Publish messages and write stored rows to the three stores.

    ``suffix`` (for example ``/batch=3``) places each output in its own
    sub-folder, which a micro-batch overwrites so that a replay is harmless.
    """
    out = spark.read.parquet(outcome_path)
    topics.write_topic_folders(
        out.filter("published").select("topic", F.col("message_key").alias("key"),
                                       F.col("message_value").alias("value")),
        topic_path + suffix, mode=mode)
    write_stores(out.filter("stored"), layout, written_at, mode, suffix, kv_after)


def write_stores(stored: DataFrame, layout: stores.StoreLayout, written_at: dt.datetime, mode: str = "append",
                 suffix: str = "", kv_after: int = -1) -> None:
    """Write accepted rows to the store that each names.

    Key-value writes take positions after ``kv_after``, in the order of their seq, so that the log's
    last write of a key is the newest.
    """
    write_first_stores(stored, layout, mode, suffix)
    write_key_value(stored, layout, written_at, mode, suffix, kv_after)


def relational_rows(stored: DataFrame) -> DataFrame:
    """The relational store's columns of the accepted rows that go there."""
    return stored.filter(F.col("store") == F.lit(stores.RELATIONAL)).select(
        "payment_id", "type", F.col("stored_amount").alias("amount"), "currency", F.col("stored_status").alias("status"),
        F.col("stored_created_at").alias("created_at"), F.col("stored_metadata").alias("metadata"), F.col("stored_data").alias("data"))


def write_first_stores(stored: DataFrame, layout: stores.StoreLayout, mode: str = "append", suffix: str = "") -> None:
    """Write accepted rows of the two stores that keep the first write of an id."""
    relational_rows(stored).write.mode(mode).parquet(layout.relational + suffix)
    object_id = F.substring(F.sha2(F.concat_ws("|", F.col("payment_id"), F.col("seq").cast("string")), 256), 1, 24)
    (stored.filter(F.col("store") == F.lit(stores.DOCUMENT))
     .select("payment_id", "type", F.col("document").alias("doc"), object_id.alias("object_id"))
     .write.mode(mode).parquet(layout.documents + suffix))


def write_key_value(stored: DataFrame, layout: stores.StoreLayout, written_at: dt.datetime, mode: str = "append",
                    suffix: str = "", kv_after: int = -1) -> None:
    """Append the rows of the key-value store to its log, after position ``kv_after``."""
    (stored.filter((F.col("store") == F.lit(stores.KEY_VALUE)) & F.col("payment_id").isNotNull())
     .select(F.concat(F.lit(stores.KEY_PREFIX), F.col("payment_id")).alias("key"),
             F.col("document").alias("value"), (F.col("seq") + (kv_after + 1)).alias("seq"),
             F.lit(written_at).cast("timestamp").alias("written_at"))
     .write.mode(mode).parquet(layout.key_value + suffix))


def process_payments(spark: SparkSession, payments: DataFrame, payment_rows: DataFrame,
                     payment_docs: DataFrame, out_dir: str, run_time: dt.datetime,
                     layout: stores.StoreLayout | None = None, kv_log: DataFrame | None = None) -> DataFrame:
    """Route, publish and store a batch; return one outcome row per input row.

    Writes ``outcomes``, ``topics`` and the store folders under ``out_dir``
    (or ``layout``). Key-value writes take positions after those of ``kv_log``.
    """
    layout = layout or stores.StoreLayout(f"{out_dir}/stores")
    outcome_path = f"{out_dir}/outcomes"
    label_outcomes(payments, payment_rows, payment_docs, run_time).write.mode("overwrite").parquet(outcome_path)
    write_sinks(spark, outcome_path, f"{out_dir}/topics", layout, run_time, kv_after=stores.last_position(kv_log))
    return spark.read.parquet(outcome_path).select(*OUTCOME_COLUMNS)


def empty_stores(spark: SparkSession, layout: stores.StoreLayout) -> None:
    """Leave each store empty with its schema, including stores that get no rows."""
    for path, name in ((layout.relational, "payment_rows"), (layout.documents, "payment_docs"),
                       (layout.key_value, "kv_entries")):
        spark.createDataFrame([], TABLE_SCHEMAS[name]).write.mode("overwrite").parquet(path)


def read_store(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def full_refresh_load(spark: SparkSession, payments: DataFrame, out_dir: str,
                      run_time: dt.datetime) -> DataFrame:
    """Empty the three stores, then load a batch; the stores' new contents.

    One row per (store, payment_id) held afterwards, with the seq of the row
    that holds it: the first accepted write for the relational and document
    stores, the last write for the key-value store.
    """
    layout = stores.StoreLayout(f"{out_dir}/stores")
    empty_stores(spark, layout)
    outcomes = process_payments(spark, payments, read_store(spark, layout.relational, "payment_rows"),
                                read_store(spark, layout.documents, "payment_docs"), out_dir,
                                run_time, layout)
    stored = outcomes.filter("stored")
    first = stored.filter(F.col("store") != F.lit(stores.KEY_VALUE)).select("store", "payment_id", "seq")
    last = (stored.filter(F.col("store") == F.lit(stores.KEY_VALUE))
            .groupBy("store", "payment_id").agg(F.max("seq").alias("seq")))
    return first.unionByName(last)


def insert_batch(store: BucketedStore, payments: DataFrame, run_time: dt.datetime, outcome_path: str) -> DataFrame:
    """Insert a batch into a bucketed relational store; return the outcome of each of its relational payments.

    Only the batch is shuffled. Outcomes are written to ``outcome_path`` before accepted rows join the
    store. A batch that failed can run again: either none of its rows are stored yet, or all are
    and the repeat is refused.
    """
    spark = payments.sparkSession
    sinks.write_parquet(stores.store_relational(payments, store.read(spark), run_time), outcome_path)
    outcome = spark.read.parquet(outcome_path)
    store.append(outcome.where("accepted").select(*stores.RELATIONAL_COLUMNS))
    return outcome
