"""What the three stores hold, as payments: one typed view, and comparisons with one another and with the message log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylane.operators import stores
from paylane.operators.routing import ERROR_TOPIC
from paylane.operators.stores import DOCUMENT, KEY_PREFIX, KEY_VALUE, RELATIONAL
from paylane.sources.feed import parse_feed

VALUES = ["type", "amount", "currency", "status", "created_at", "metadata"]
#: Fields that a store may change, in the order in which differences are listed.
COMPARED = ["amount", "currency", "status", "type"]


def unify_stores(payment_rows: DataFrame, payment_docs: DataFrame, kv_log: DataFrame) -> DataFrame:
    """One row per payment that a store holds, with its fields typed alike, and in how many stores its id is.

    JSON fields are read as the feed's are; what can't be read is null. A value that is no JSON object
    gives null fields. Keys without the payment prefix are no payments.
    """
    current = stores.upsert_latest(kv_log).where(F.col("key").startswith(KEY_PREFIX)).select(
        F.substr("key", F.lit(len(KEY_PREFIX) + 1)).alias("held_id"), F.col("value").alias("body"), F.lit(KEY_VALUE).alias("store"))
    documents = payment_docs.select(F.col("payment_id").alias("held_id"), F.col("doc").alias("body"), F.lit(DOCUMENT).alias("store"))
    read = parse_feed(documents.unionByName(current)).select("store", F.col("held_id").alias("payment_id"), *VALUES)
    rows = payment_rows.select(F.lit(RELATIONAL).alias("store"), "payment_id", *VALUES).withColumn("amount", F.col("amount").cast("double"))
    held = rows.unionByName(read)
    # An id is in each store once at most, so a group has three rows at most.
    entry = F.struct("store", *VALUES)
    return held.groupBy("payment_id").agg(F.collect_list(entry).alias("held")).select(
        "payment_id", F.size(F.array_distinct(F.transform("held", lambda e: e["store"]))).alias("copies"), F.inline("held")).select(
        "store", "payment_id", *VALUES, "copies")


def compare_store_contents(entries: DataFrame) -> DataFrame:
    """Payments that the three stores hold differently, from the entries of :func:`stores.entries`.

    ``differing`` lists the fields whose values are not the same in every store that holds the id. The
    relational amount has two decimals; it equals another amount if both are the same double.

    A store holds an id once at most. So where all three keep the same row and the relational one leaves
    its values as they are, nothing differs, and only other rows are shuffled.
    """
    as_given = F.col("stored_amount").cast("double").eqNullSafe(F.col("amount")) & F.col("stored_status").eqNullSafe(F.col("status"))
    entries = entries.where((F.size("stores") < 3) | ~as_given)
    rounded = F.when(F.col("store") == RELATIONAL, F.col("stored_amount"))
    kept = F.struct(F.coalesce(rounded.cast("double"), F.col("amount")).alias("amount"), "currency",
                    F.when(F.col("store") == RELATIONAL, F.col("stored_status")).otherwise(F.col("status")).alias("status"), "type")
    held = entries.select("payment_id", "store", rounded.alias("rounded"), kept.alias("kept")).groupBy("payment_id").agg(
        *(F.max(F.when(F.col("store") == s, F.col("kept"))).alias(s) for s in (RELATIONAL, DOCUMENT, KEY_VALUE)), F.max("rounded").alias("relational_amount"))
    in_relational = F.col(RELATIONAL).isNotNull()

    def differs(field: str) -> Column:
        document, key_value, relational = (F.col(s)[field] for s in (DOCUMENT, KEY_VALUE, RELATIONAL))
        return ~document.eqNullSafe(key_value) | (in_relational & ~document.eqNullSafe(relational))

    differing = F.array_compact(F.array(*(F.when(differs(f), F.lit(f)) for f in COMPARED)))
    return held.select("payment_id", in_relational.alias("in_relational"), differing.alias("differing"), "relational_amount",
                       F.col(DOCUMENT)["amount"].alias("document_amount"), F.col(KEY_VALUE)["amount"].alias("key_value_amount")).where(
        ~F.col("in_relational") | (F.size("differing") > 0))


def message_order() -> Column:
    """The order in which messages were published, total over all topics."""
    return F.struct("published_at", "topic", "kafka_partition", "kafka_offset")


def audit_stored_payments(messages: DataFrame, payment_rows: DataFrame, payment_docs: DataFrame, kv_log: DataFrame) -> DataFrame:
    """Stored payments of which a field has a value that no message published for them has.

    Messages that say the same of a payment are one row before they meet the stores.
    """
    sent = messages.where(F.col("topic") != ERROR_TOPIC).select(F.col("key").alias("sent_id"), message_order().alias("at"), F.col("value").alias("body"))
    said = parse_feed(sent).select("sent_id", "at", F.struct(*COMPARED).alias("said")).groupBy("sent_id", "said").agg(F.max("at").alias("at"))
    held = unify_stores(payment_rows, payment_docs, kv_log).select("store", "payment_id", F.struct(*COMPARED).alias("held"))
    found = held.join(said, F.col("payment_id") == F.col("sent_id")).groupBy("store", "payment_id").agg(
        F.first("held").alias("held"), F.max_by("said", "at").alias("last"),
        *(F.max(F.col("held")[f].eqNullSafe(F.col("said")[f])).alias(f"same_{f}") for f in COMPARED))
    changed = F.array_compact(F.array(*(F.when(~F.col(f"same_{f}"), F.lit(f)) for f in COMPARED)))
    return found.select("store", "payment_id", changed.alias("changed"), F.col("held.amount").alias("stored_amount"),
                        F.col("last.amount").alias("published_amount"), F.col("held.status").alias("stored_status"),
                        F.col("last.status").alias("published_status")).where(F.size("changed") > 0)
