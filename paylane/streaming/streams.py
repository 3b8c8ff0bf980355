"""Structured Streaming versions of the ingest, routing, key and processing plans.

Sources are file streams over a table folder (or one table file picked out of
a folder with ``pathGlobFilter``), read with the table's explicit schema.
Aggregating streams keep their state in the checkpoint and rewrite their
small result table on every trigger (complete mode).  Per-batch plans run
under ``foreachBatch``: each batch writes its outputs into folders named by
batch id with overwrite, so a replayed batch replaces exactly what it wrote
before, and cross-batch uniqueness reads only the folders of earlier batches.
Restarting from the checkpoint resumes at the first uncommitted batch.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylane.functions.columns import millis_between
from paylane.operators import messages, monitoring, routing, stores
from paylane.plans import ingest as ingest_plan
from paylane.plans import processing
from paylane.schema import PAYMENT_COLUMNS
from paylane.session import path_exists, settings
from paylane.sources import feed, sinks, timings, topics
from paylane.sources.tables import TABLE_SCHEMAS, ensure_utc, table_path
from paylane.streaming.keyed import ROCKSDB, FirstWrites, LatestRows, run_until_done, write_once


#: Files of one micro-batch, so that a backlog is worked off in batches of bounded size.
FILES_PER_TRIGGER = 1_000


def read_stream(spark: SparkSession, base_dir: str, name: str,
                max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A file stream over one table with its explicit schema (in a UTC session)."""
    ensure_utc(spark)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, name)
    if _is_file(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)


def read_feed_topic(spark: SparkSession, broker: str, topic: str = "payment-feed") -> DataFrame:
    """The raw feed from a broker's topic; needs the Kafka connector. Positions number the messages over all partitions."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", broker).option("subscribe", topic)
           .option("startingOffsets", "earliest").option("maxOffsetsPerTrigger", 1_000_000).load())
    # Offsets count per partition, of which a topic has fewer than 2**16.
    return raw.select((F.col("offset") * 2**16 + F.col("partition")).alias("seq"), F.col("timestamp").alias("received_at"),
                      F.lit("KAFKA").alias("source"), F.col("value").cast("string").alias("body"))


def _is_file(path: str) -> bool:
    local = path[len("file:"):] if path.startswith("file:") else path
    return "://" not in local and os.path.isfile(local)


def stream_route_counts(spark: SparkSession, payments: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Running payments per (route, topic); the result table is rewritten each trigger."""
    counts = (routing.with_route(payments).groupBy("route", "topic")
              .agg(F.count(F.lit(1)).alias("payments")))
    result = f"{out_dir}/route_counts"
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        lambda df, _: df.write.mode("overwrite").parquet(result))
    run_until_done(writer, checkpoint)
    return spark.read.parquet(result)


def stream_timing_metrics(spark: SparkSession, processor_rows: DataFrame, out_dir: str,
                          checkpoint: str) -> DataFrame:
    """Running per-type count, mean and maximum total and mean db latency."""
    t = timings.processor(processor_rows)
    metrics = t.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("count"), F.avg("total_ms").alias("avg_total_ms"),
        F.max("total_ms").alias("max_total_ms"), F.avg("db_ms").alias("avg_db_ms"))
    result = f"{out_dir}/timing_metrics"
    writer = metrics.writeStream.outputMode("complete").foreachBatch(
        lambda df, _: df.write.mode("overwrite").parquet(result))
    run_until_done(writer, checkpoint)
    return spark.read.parquet(result)


# --- per-batch plans -------------------------------------------------------------------

def stream_ingest_feed(spark: SparkSession, feed_rows: DataFrame, out_dir: str, checkpoint: str,
                       run_time: dt.datetime) -> DataFrame:
    """Parse and validate each feed batch into the valid and quarantine tables."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_plan.write_checked(batch, run_time, f"{out_dir}/valid/batch={batch_id}",
                                  f"{out_dir}/quarantine/batch={batch_id}")
    run_until_done(feed_rows.writeStream.foreachBatch(handle), checkpoint)
    valid = spark.read.parquet(f"{out_dir}/valid").select(
        "seq", "payment_id", "type", "amount", "currency", "created_at",
        F.array().cast("array<string>").alias("errors"), F.lit(True).alias("valid"))
    bad = spark.read.parquet(f"{out_dir}/quarantine").select(
        "seq", "payment_id", "type", "amount", "currency", "created_at", "errors",
        F.lit(False).alias("valid"))
    return valid.unionByName(bad)


def stream_dead_letters(spark: SparkSession, feed_rows: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Dead letters of each feed batch, published once per batch on the error topic."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        letters = f"{out_dir}/letters/batch={batch_id}"
        messages.feed_dead_letters(batch).write.mode("overwrite").parquet(letters)
        written = spark.read.parquet(letters)
        (written.select("topic", "key", "value").write.mode("overwrite")
         .partitionBy("topic").parquet(f"{out_dir}/topics/batch={batch_id}"))
    run_until_done(feed_rows.writeStream.foreachBatch(handle), checkpoint)
    return spark.read.parquet(f"{out_dir}/letters").select("seq", "key", "topic", "cause", "value")


CANDIDATE_SCHEMA = "payment_id string, seq bigint"


def stream_insert_unique(spark: SparkSession, payments: DataFrame, stored_ids: DataFrame,
                         out_dir: str, checkpoint: str) -> DataFrame:
    """Admit each new payment id once across all batches and the stored ids.

    Two chained streams, both in the JVM:

    1. Each micro-batch keeps one candidate per id, its lowest seq (the
       first-write rule within the batch), under ``candidates/batch=<id>``;
       the batch's other rows go to ``rejects/batch=<id>`` (duplicates, or
       null ids).  Both are written with overwrite, so a replay is harmless.
    2. A file stream over the candidates drops ids already stored (a
       stream-static anti-join) and keeps, per id, the candidate of the
       earliest batch, ``min(struct(batch, seq))``, in a streaming
       aggregation whose state store remembers every admitted id without
       expiry.  Each trigger appends the ids it touched to an update log; the
       admitted table is the last update of each id.

    Work per batch is proportional to the batch, not to the stream's history.
    Candidates refused by the second stage are listed under ``refused`` once
    the streams have consumed all input.
    """
    candidates, rejects = f"{out_dir}/candidates", f"{out_dir}/rejects"

    def reduce_batch(batch: DataFrame, batch_id: int) -> None:
        labelled = stores.first_write_wins(stores.with_row_id(batch.select("payment_id", "seq")),
                                           None, ["payment_id"]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            (labelled.filter("winner").select("payment_id", "seq")
             .write.mode("overwrite").parquet(f"{candidates}/batch={batch_id}"))
            reason = F.when(F.col("payment_id").isNull(), F.lit("null")).otherwise(F.lit("duplicate"))
            (labelled.filter(~F.col("winner")).select("seq", "payment_id", reason.alias("reason"))
             .write.mode("overwrite").parquet(f"{rejects}/batch={batch_id}"))
        finally:
            labelled.unpersist()
    run_until_done(payments.writeStream.foreachBatch(reduce_batch), f"{checkpoint}/batches")

    updates = f"{out_dir}/admitted_updates"
    if not path_exists(spark, candidates):
        return spark.createDataFrame([], CANDIDATE_SCHEMA)
    held = stored_ids.select("payment_id").distinct()
    fresh = (spark.readStream.schema(f"{CANDIDATE_SCHEMA}, batch bigint").parquet(candidates)
             .join(held, "payment_id", "left_anti"))
    earliest = fresh.groupBy("payment_id").agg(F.min(F.struct("batch", "seq")).alias("first"))

    def save(changed: DataFrame, trigger: int) -> None:
        (changed.select("payment_id", "first.batch", "first.seq", F.lit(trigger).cast("bigint").alias("trigger"))
         .write.mode("overwrite").parquet(f"{updates}/trigger={trigger}"))
    run_until_done(earliest.writeStream.outputMode("update").foreachBatch(save), f"{checkpoint}/admitted")

    log = spark.read.schema("payment_id string, batch bigint, seq bigint, trigger bigint").parquet(updates)
    kept = (log.groupBy("payment_id").agg(F.max(F.struct("trigger", "batch", "seq")).alias("last"))
            .select("payment_id", "last.batch", "last.seq"))
    kept.write.mode("overwrite").parquet(f"{out_dir}/admitted")
    kept = spark.read.parquet(f"{out_dir}/admitted")
    refused = (spark.read.schema(f"{CANDIDATE_SCHEMA}, batch bigint").parquet(candidates)
               .join(kept.select("payment_id", "batch", F.lit(True).alias("__kept")), ["payment_id", "batch"], "left")
               .filter(F.col("__kept").isNull())
               .join(held.withColumn("__held", F.lit(True)), "payment_id", "left")
               .select("seq", "payment_id",
                       F.when(F.col("__held"), F.lit("stored")).otherwise(F.lit("duplicate")).alias("reason")))
    refused.write.mode("overwrite").parquet(f"{out_dir}/refused")
    return kept.select("payment_id", "seq")


def stream_payments(spark: SparkSession, payments: DataFrame, payment_rows: DataFrame,
                    payment_docs: DataFrame, out_dir: str, checkpoint: str,
                    run_time: dt.datetime, kv_log: DataFrame | None = None) -> DataFrame:
    """Route, publish and store each batch with ids unique across batches and stores.

    Key-value writes take positions after those of ``kv_log``, in the order of their seq whatever
    batch they arrive in.
    """
    process = PaymentStream(spark, out_dir, checkpoint, run_time, stores.last_position(kv_log))
    process.keys.begin(processing.held_keys(payment_rows, payment_docs))
    run_until_done(payments.writeStream.foreachBatch(process.handle), f"{checkpoint}/batches")
    process.store_admitted()
    return process.outcomes().select(*processing.OUTCOME_COLUMNS)


class PaymentStream:
    """Micro-batches of payments on their way to topics and stores.

    A batch is routed and encoded once, publishes its messages, appends its key-value entries and offers
    one candidate per id to the other two stores. Candidates whose id is new over all batches are then
    stored. Every output lies in a folder of its batch, so a replayed batch changes nothing, and no
    step reads what earlier batches wrote.
    """

    def __init__(self, spark: SparkSession, out_dir: str, checkpoint: str, run_time: dt.datetime, kv_after: int = -1,
                 broker: str | None = None, database: str | None = None) -> None:
        """``broker`` (bootstrap servers) also gets the messages, ``database`` (a JDBC URL) the relational rows."""
        self.spark, self.out, self.run_time, self.kv_after = spark, out_dir, run_time, kv_after
        self.broker, self.database = broker, database
        self.layout = stores.StoreLayout(f"{out_dir}/stores")
        self.keys = FirstWrites(spark, f"{out_dir}/keys", checkpoint, {"store": "string", "payment_id": "string"})

    def _decided(self, *batches: int) -> DataFrame:
        folder = f"{self.out}/decided"
        return self.spark.read.option("basePath", folder).parquet(*(f"{folder}/batch={b}" for b in batches))

    def handle(self, payments: DataFrame, batch: int) -> None:
        write_once(processing.label_against(payments, None, self.run_time), f"{self.out}/decided/batch={batch}")
        decided = self._decided(batch)
        sent = decided.where("published").select("topic", F.col("message_key").alias("key"), F.col("message_value").alias("value"))
        topics.write_topic_folders(sent, f"{self.out}/topics/batch={batch}", mode="overwrite")
        if self.broker:
            topics.write_kafka(sent, self.broker)
        processing.write_key_value(decided.where("stored"), self.layout, self.run_time, "overwrite", f"/batch={batch}", self.kv_after)
        self.keys.offer(decided.where(F.col("stored") & (F.col("store") != stores.KEY_VALUE)), batch)

    def store_admitted(self) -> None:
        """Append the candidates whose ids are new to their stores."""
        def append(taken: DataFrame, trigger: int) -> None:
            batches = [r.batch for r in taken.select("batch").distinct().collect()]  # those of one trigger
            if batches:
                rows = self._decided(*batches).where("stored").join(taken, ["store", "payment_id", "batch"], "left_semi")
                processing.write_first_stores(rows, self.layout, "overwrite", f"/trigger={trigger}")
                if self.database:
                    sinks.write_jdbc(processing.relational_rows(rows), self.database, "payments")
        self.keys.settle(append)

    def outcomes(self) -> DataFrame:
        """One row per payment with its final outcome."""
        decided = self.spark.read.parquet(f"{self.out}/decided")
        first = self.keys.admitted().withColumn("first", F.lit(True))
        stored = F.col("stored") & ((F.col("store") == stores.KEY_VALUE) | F.coalesce("first", F.lit(False)))
        return decided.join(first, ["store", "payment_id", "batch"], "left").withColumns({
            "stored": stored, "store_error": F.when(F.col("stored") & ~stored, "duplicate").otherwise(F.col("store_error"))})


def process_payment_feed(spark: SparkSession, feed_rows: DataFrame, payment_rows: DataFrame, payment_docs: DataFrame,
                         kv_log: DataFrame, out_dir: str, checkpoint: str, run_time: dt.datetime,
                         broker: str | None = None, database: str | None = None) -> DataFrame:
    """Take raw feed messages through the whole system: one row per message with its errors and outcome.

    Messages that fail validation go to ``quarantine`` with their body and errors, and no further.
    """
    process = PaymentStream(spark, out_dir, checkpoint, run_time, stores.last_position(kv_log), broker, database)
    process.keys.begin(processing.held_keys(payment_rows, payment_docs))

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = f"{out_dir}/checked/batch={batch_id}"
        write_once(feed.ingest(batch, run_time), checked)
        rows = spark.read.parquet(checked)
        write_once(rows.where("not valid").select("seq", "received_at", "source", "body", "payment_id", "errors"), f"{out_dir}/quarantine/batch={batch_id}")
        process.handle(rows.where("valid").select(*PAYMENT_COLUMNS), batch_id)
    run_until_done(feed_rows.writeStream.foreachBatch(handle), f"{checkpoint}/batches")
    process.store_admitted()
    none = F.array().cast("array<string>")
    stored = process.outcomes().select("seq", "payment_id", none.alias("errors"), "route", "topic", "route_status", "store", "stored", "store_error")
    return stored.unionByName(spark.read.parquet(f"{out_dir}/quarantine").select("seq", "payment_id", "errors"), allowMissingColumns=True)


def stream_key_value_state(spark: SparkSession, payments: DataFrame, kv_log: DataFrame, out_dir: str, checkpoint: str,
                           run_time: dt.datetime) -> DataFrame:
    """The key-value store's current value per key after a payment stream.

    Stream writes follow all entries of ``kv_log`` and order by their seq, whatever batch brings them.
    Each batch appends its last write of every key to the log below ``out_dir``.
    """
    first = stores.last_position(kv_log) + 1
    log = LatestRows(spark, stores.StoreLayout(f"{out_dir}/stores").key_value, TABLE_SCHEMAS["kv_entries"], ["key"], ["seq"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(stores.key_value_writes(batch).withColumns({
            "seq": F.col("seq") + first, "written_at": F.lit(run_time).cast("timestamp")}), batch_id)
    run_until_done(payments.writeStream.foreachBatch(handle), checkpoint)
    return stores.store_key_value(kv_log, log.current().withColumn("seq", F.col("seq") - first))


PROGRESS_SCHEMA = "payment_id string, version long, state string, total_ms double, last_seen timestamp"


def stream_payment_progress(spark: SparkSession, routing_log: DataFrame, storage_log: DataFrame, out_dir: str,
                            checkpoint: str) -> DataFrame:
    """Each payment's state, from routing to storage, while both logs stream in.

    Both logs feed one streaming aggregation per payment, which keeps the earliest completed line of
    each stage, whether one failed, and the last time seen. Lines count however late they come. Each
    trigger writes the payments that it touched; the newest row of each is its current state.
    """
    when = F.struct("started_at", "ended_at")
    nothing = F.lit(None).cast("struct<started_at:timestamp,ended_at:timestamp>")
    ended = F.greatest("started_at", "ended_at").alias("seen")
    lines = routing_log.select(
        "payment_id", F.when((F.col("route_status") != "error") & F.col("ended_at").isNotNull(), when).alias("routed"), nothing.alias("written"),
        (F.col("route_status") == "error").alias("routing_failed"), F.lit(False).alias("storage_failed"), ended).union(storage_log.select(
            "payment_id", nothing, F.when(F.col("error").isNull(), when), F.lit(False), F.col("error").isNotNull(), ended))
    stages = lines.groupBy("payment_id").agg(*(f(c).alias(c) for f, c in (
        (F.min, "routed"), (F.min, "written"), (F.max, "routing_failed"), (F.max, "storage_failed"), (F.max, "seen"))))
    total = millis_between(F.col("routed.started_at"), F.col("routed.ended_at")) + millis_between(F.col("written.started_at"), F.col("written.ended_at"))
    state = F.when(F.col("routed").isNotNull() & F.col("written").isNotNull(), "completed").when(F.col("routing_failed"), "routing_failed").when(
        F.col("storage_failed"), "storage_failed").otherwise("open")
    latest = LatestRows(spark, f"{out_dir}/latest", PROGRESS_SCHEMA, ["payment_id"], ["version"])

    def handle(touched: DataFrame, batch: int) -> None:
        latest.write(touched.select("payment_id", F.lit(batch).cast("long").alias("version"), state.alias("state"), total.alias("total_ms"),
                                    F.col("seen").alias("last_seen")), batch)
    with settings(spark, ROCKSDB):
        run_until_done(stages.writeStream.outputMode("update").foreachBatch(handle), checkpoint)
    return latest.current().drop("version")


def key_value_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current key-value store of a processed stream: the last write of each key."""
    return stores.upsert_latest(spark.read.parquet(stores.StoreLayout(f"{out_dir}/stores").key_value))


def stream_hourly_route_volume(spark: SparkSession, payments: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Hourly route volume over a payment stream, in event time.

    Each micro-batch writes its own payments and money per window and route to ``batch=<id>``, with
    overwrite, so a replay is harmless. The current table is their sum. A payment counts however
    late it arrives, and no state is kept between batches.
    """
    log = f"{out_dir}/volumes"

    def handle(batch: DataFrame, batch_id: int) -> None:
        monitoring.windowed_route_volume(batch).write.mode("overwrite").parquet(f"{log}/batch={batch_id}")
    run_until_done(payments.writeStream.foreachBatch(handle), checkpoint)
    if not path_exists(spark, log):
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, route string, "
                                         "payments bigint, amount double")
    return (spark.read.parquet(log).groupBy("window_start", "window_end", "route")
            .agg(F.sum("payments").alias("payments"), F.sum("amount").alias("amount")))
