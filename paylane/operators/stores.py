"""Stores: relational, document and key-value shapes, with their key rules.

* Relational (``postgres``): eight columns with length limits, defaults and a
  primary key on ``payment_id``; the first successful write of an id wins.
* Document (``mongodb``): the whole payment as JSON with a unique
  ``payment_id``; the first write wins.
* Key-value (``redis``): ``payment:<id>`` to the payment JSON; the last write
  wins.

Key rules are set operations, not per-row lookups.  "First write wins" takes
the winner of each key with one hash aggregation, the minimum of ``(seq, row)``
packed into one decimal, whose partial aggregation runs before the shuffle, so
a key that holds a large share of the rows costs one partial row per task.  The rows are then labelled
by one join on the key; adaptive execution splits that join's skewed
partitions.  "Last write wins" is a ``max(struct(...))`` per key over the
write log.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylane.functions.columns import money
from paylane.operators.messages import payment_json
from paylane.schema import PAYMENT_TYPES, own_fields

RELATIONAL, DOCUMENT, KEY_VALUE = "postgres", "mongodb", "redis"
KEY_PREFIX = "payment:"

# Relational column limits (characters) and the amount bound.
ID_MAX, TYPE_MAX, STATUS_MAX, CURRENCY_MAX = 255, 50, 50, 10
AMOUNT_BOUND = 10 ** 18
DATA_EXCLUDED = ("card_number", "cvv")

RELATIONAL_COLUMNS = ["payment_id", "type", "amount", "currency", "status", "created_at",
                      "metadata", "data"]
#: Columns of a replicated payment from which every store is written.
REPLICA_COLUMNS = ["stores", "payment_id", "seq", "type", "currency", "stored_amount", "stored_status", "stored_created_at",
                   "stored_metadata", "stored_data", "document"]
ROW_ID = "__row"


@dataclass(frozen=True)
class StoreLayout:
    """Folders of the three stores under one base folder."""

    base: str

    @property
    def relational(self) -> str:
        return f"{self.base}/payment_rows"

    @property
    def documents(self) -> str:
        return f"{self.base}/payment_docs"

    @property
    def key_value(self) -> str:
        return f"{self.base}/kv_entries"


def store_of(database: Column) -> Column:
    """The store a ``database`` label selects; anything but an exact match is relational."""
    return (F.when(database == F.lit(DOCUMENT), F.lit(DOCUMENT))
            .when(database == F.lit(KEY_VALUE), F.lit(KEY_VALUE))
            .otherwise(F.lit(RELATIONAL)))


def store_dispatch(payments: DataFrame) -> DataFrame:
    return payments.select("seq", "payment_id", "database", store_of(F.col("database")).alias("store"))


def with_row_id(df: DataFrame) -> DataFrame:
    """Tag rows with a position id that tells identical copies apart.

    It is taken right after the scan, so a recomputed task reads the same
    split in the same order and gets the same ids.
    """
    return df.withColumn(ROW_ID, F.monotonically_increasing_id())


#: More than any row id, as an SQL literal.
_ROW_IDS = "CAST('10000000000000000000' AS DECIMAL(38,0))"


def write_order(order: str) -> Column:
    """``(order, row id)`` as one number that hash aggregation can compare; a null order comes first."""
    return F.expr(f"CAST(coalesce(CAST(`{order}` AS DECIMAL(38,0)), CAST('-9223372036854775809' AS DECIMAL(38,0))) * {_ROW_IDS}"
                  f" + CAST(`{ROW_ID}` AS DECIMAL(38,0)) AS DECIMAL(38,0))")


def first_write_wins(rows: DataFrame, stored_keys: DataFrame | None, keys: list[str],
                     order: str = "seq", candidate: Column | None = None) -> DataFrame:
    """Label each row ``winner`` and ``held`` for a first-write-wins key.

    ``rows`` must carry :data:`ROW_ID` and be deterministic (a scan, or a
    written table), since they are read twice.  Among rows where
    ``candidate`` holds (all rows by default) and no key column is null, the
    row with the lowest ``(order, row id)`` per key wins; ``held`` marks keys
    already present in ``stored_keys``.  Adds boolean columns ``winner`` and
    ``held``.

    ``(order, row id)`` is packed into one ``decimal(38,0)``,
    ``order * 10^19 + row id`` (row ids are below 2^63), which orders like the
    pair, so the winner is a plain ``min`` that hash aggregation computes.
    """
    cand = F.lit(True) if candidate is None else candidate
    for k in keys:
        cand = cand & F.col(k).isNotNull()
    packed = F.expr(f"CAST(CAST(`{order}` AS DECIMAL(38,0)) * CAST('10000000000000000000' AS DECIMAL(38,0))"
                    f" + CAST(`{ROW_ID}` AS DECIMAL(38,0)) AS DECIMAL(38,0))")
    flagged = rows.withColumn("__cand", cand).withColumn("__order", packed)
    winners = (flagged.filter(F.col("__cand"))
               .groupBy(*keys)
               .agg(F.min("__order").alias("__w")))
    if stored_keys is not None:
        held = stored_keys.select(*keys).distinct().withColumn("__held", F.lit(True))
        winners = winners.join(held, keys, "left")
    else:
        winners = winners.withColumn("__held", F.lit(False))
    joined = flagged.join(winners, keys, "left")
    is_winner = F.col("__cand") & (F.col("__order") == F.col("__w"))
    return (joined.withColumn("winner", F.coalesce(is_winner, F.lit(False)))
            .withColumn("held", F.coalesce(F.col("__held"), F.lit(False)))
            .drop("__w", "__held", "__cand", "__order"))


def insert_unique(rows: DataFrame, stored_ids: DataFrame, id_col: str = "payment_id") -> DataFrame:
    """Primary-key insert: per input row ``accepted`` and ``reason``.

    The lowest ``seq`` per id wins unless the id is already stored; of
    identical rows exactly one is accepted.  Refusals: ``null`` (no id),
    ``stored`` (id already held), ``duplicate`` (an earlier row won).
    """
    labelled = first_write_wins(with_row_id(rows), stored_ids.select(id_col), [id_col])
    reason = (F.when(F.col(id_col).isNull(), F.lit("null"))
              .when(F.col("held"), F.lit("stored"))
              .when(~F.col("winner"), F.lit("duplicate")))
    return labelled.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


# --- relational ----------------------------------------------------------------

def data_json() -> Column:
    """JSON object of the row's non-null own-type fields, without card secrets."""
    t = F.col("type")
    expr = None
    for ptype in PAYMENT_TYPES:
        names = [n for n in own_fields(ptype) if n not in DATA_EXCLUDED]
        doc = F.to_json(F.struct(*[F.col(n) for n in names])) if names else F.lit("{}")
        expr = F.when(t == F.lit(ptype), doc) if expr is None else expr.when(t == F.lit(ptype), doc)
    return expr.otherwise(F.lit("{}"))


def relational_values(payments: DataFrame, run_time: dt.datetime, scale: int = 2) -> DataFrame:
    """Payments with the values the relational store would hold, plus ``fits``.

    ``fits`` is true when the row meets every column limit.
    """
    rounded = money(F.col("amount"), scale, 38)
    status = F.coalesce(F.col("status"), F.lit("pending"))
    fits = (F.col("payment_id").isNotNull() & (F.length("payment_id") <= ID_MAX)
            & F.col("type").isNotNull() & (F.length("type") <= TYPE_MAX)
            & F.col("currency").isNotNull() & (F.length("currency") <= CURRENCY_MAX)
            & (F.length(status) <= STATUS_MAX)
            & rounded.isNotNull() & (F.abs(rounded) < F.lit(AMOUNT_BOUND)))
    return payments.withColumns({
        "stored_amount": rounded.try_cast(f"decimal(20,{scale})"),
        "stored_status": status,
        "stored_created_at": F.coalesce(F.col("created_at"), F.lit(run_time).cast("timestamp_ntz")),
        "stored_metadata": F.coalesce(F.col("metadata"), F.lit("{}")),
        "stored_data": data_json(),
        "fits": F.coalesce(fits, F.lit(False)),
    })


def store_relational(payments: DataFrame, payment_rows: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Relational insert outcome of every payment routed to the relational store."""
    rows = relational_values(
        payments.filter(store_of(F.col("database")) == F.lit(RELATIONAL)), run_time)
    labelled = first_write_wins(with_row_id(rows), payment_rows.select("payment_id"),
                                ["payment_id"], candidate=F.col("fits"))
    reason = (F.when(~F.col("fits"), F.lit("constraint"))
              .when(F.col("held") | ~F.col("winner"), F.lit("duplicate")))
    return labelled.select(
        "seq", "payment_id", "type", F.col("stored_amount").alias("amount"), "currency",
        F.col("stored_status").alias("status"), F.col("stored_created_at").alias("created_at"),
        F.col("stored_metadata").alias("metadata"), F.col("stored_data").alias("data"),
        reason.isNull().alias("accepted"), reason.alias("reason"))


# --- documents -------------------------------------------------------------------

def store_documents(payments: DataFrame, payment_docs: DataFrame) -> DataFrame:
    """Document insert outcome of every payment routed to the document store."""
    rows = payments.filter(F.col("database") == F.lit(DOCUMENT)).withColumn("doc", payment_json())
    labelled = first_write_wins(with_row_id(rows), payment_docs.select("payment_id"), ["payment_id"])
    reason = F.when(F.col("held") | ~F.col("winner"), F.lit("duplicate"))
    return labelled.select("seq", "payment_id", "type", "doc", reason.isNull().alias("accepted"),
                           reason.alias("reason"))


# --- key-value -------------------------------------------------------------------

def upsert_latest(log: DataFrame) -> DataFrame:
    """Current value of every key of a write log: the write with the highest seq."""
    last = F.max(F.struct(F.col("seq").alias("seq"), F.col("value").alias("value"),
                          F.col("written_at").alias("written_at"))).alias("w")
    return log.groupBy("key").agg(last).select("key", "w.value", "w.seq", "w.written_at")


def last_position(kv_log: DataFrame | None) -> int:
    """The highest position of a key-value log, -1 if it is empty."""
    last = None if kv_log is None else kv_log.agg(F.max("seq")).first()[0]
    return -1 if last is None else last


def key_value_writes(payments: DataFrame) -> DataFrame:
    """New key-value writes: ``(key, value, seq)`` of payments routed to the store."""
    chosen = payments.filter((F.col("database") == F.lit(KEY_VALUE)) & F.col("payment_id").isNotNull())
    return chosen.select(F.concat(F.lit(KEY_PREFIX), F.col("payment_id")).alias("key"),
                         payment_json().alias("value"), "seq")


def store_key_value(kv_log: DataFrame, writes: DataFrame) -> DataFrame:
    """State of the key-value store after new writes that follow all earlier ones."""
    old = kv_log.select("key", "value", "seq", F.lit(0).alias("generation"),
                        F.lit("existing").alias("source"))
    new = writes.select("key", "value", "seq", F.lit(1).alias("generation"), F.lit("new").alias("source"))
    last = F.max(F.struct("generation", "seq", "value", "source")).alias("w")
    return (old.unionByName(new).groupBy("key").agg(last)
            .select("key", "w.value", "w.source", "w.seq"))


# --- whole stores ------------------------------------------------------------------

def store_sizes(payment_rows: DataFrame, payment_docs: DataFrame, kv_log: DataFrame) -> DataFrame:
    """Entries held per store: rows, documents and distinct keys."""
    r = payment_rows.select(F.lit(RELATIONAL).alias("store"), F.lit(None).cast("string").alias("key"))
    d = payment_docs.select(F.lit(DOCUMENT).alias("store"), F.lit(None).cast("string").alias("key"))
    k = kv_log.select(F.lit(KEY_VALUE).alias("store"), F.col("key"))
    counted = r.unionByName(d).unionByName(k).groupBy("store").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("key").alias("keys"))
    size = F.when(F.col("store") == F.lit(KEY_VALUE), F.col("keys")).otherwise(F.col("rows"))
    return counted.select("store", size.alias("entries"))


def replicate(payments: DataFrame, run_time: dt.datetime, payment_rows: DataFrame | None = None,
              payment_docs: DataFrame | None = None) -> DataFrame:
    """The payments that a store keeps when each is written to all three, with all stored values.

    Each kept row appears once; its array ``stores`` names those that keep it (see :func:`entries`).
    Per id the relational store keeps the first row that fits it, the document store the first and the
    key-value store the last. The first two refuse ids of ``payment_rows`` and ``payment_docs``.

    Ids and positions alone decide, in one aggregation. Whole payments are shuffled once, by position,
    so an id with many rows burdens no single task, and are encoded only if kept.
    """
    payments = with_row_id(payments.filter(F.col("payment_id").isNotNull()))
    offered = relational_values(payments, run_time).select("payment_id", "fits", write_order("seq").alias("place"),
                                                           F.lit(None).cast("string").alias("held_by"))
    for store, held in ((RELATIONAL, payment_rows), (DOCUMENT, payment_docs)):
        if held is not None:
            offered = offered.unionByName(held.select("payment_id", F.lit(store).alias("held_by")), allowMissingColumns=True)

    def unless_held(store: str, place: Column) -> Column:
        return F.when(~F.coalesce(F.bool_or(F.col("held_by") == store), F.lit(False)), place)

    winners = {RELATIONAL: unless_held(RELATIONAL, F.min(F.when(F.col("fits"), F.col("place")))),
               DOCUMENT: unless_held(DOCUMENT, F.min("place")), KEY_VALUE: F.max("place")}
    # A row has one id, so the rows that an id's stores keep, and which store keeps which, are known within its group.
    keeping = F.array_compact(F.array(*(F.when(F.col("place") == F.col(s), F.lit(s)) for s in winners)))
    kept = (offered.groupBy("payment_id").agg(*(w.alias(s) for s, w in winners.items()))
            .withColumn("place", F.explode(F.array_distinct(F.array(*winners)))).where("place is not null")
            .select(F.expr(f"CAST(pmod(place, {_ROW_IDS}) AS BIGINT)").alias(ROW_ID), keeping.alias("stores")))
    # Hashing the short side spares a sort of whole payments.
    whole = payments.join(kept.hint("shuffle_hash"), ROW_ID).drop(ROW_ID)
    return relational_values(whole, run_time).withColumn("document", payment_json())


def entries(replicated: DataFrame) -> DataFrame:
    """One row per store and payment that it keeps, from the rows of :func:`replicate`; ``stores`` still names all that keep it."""
    return replicated.withColumn("store", F.explode("stores"))
