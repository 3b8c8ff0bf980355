"""Named jobs: each reads the tables it needs from one folder and returns a DataFrame.

Every job has the signature ``job(spark, base_dir, **params)``.  ``base_dir``
is a folder holding ``<table>.parquet`` files; parameters have defaults so a
job can run unattended.  Jobs that write sinks write under a fresh folder
below the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylane.operators import (audit, boxes, contents, logs, messages, monitoring, routing, stats, stores,
                               validation)
from paylane.plans import ingest, processing, recovery, reports
from paylane.session import work_dir
from paylane.sources import exports, feed, generate, sinks, timings, topics
from paylane.sources.bucketed import BucketedStore
from paylane.sources.tables import read_table

# Fixed run time used when a job is not given one, so repeated runs agree.
DEFAULT_RUN_TIME = dt.datetime(2026, 3, 9, 0, 0, 0)


def _payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "payments")


# --- routing -----------------------------------------------------------------

def route_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payment's route, topic, status and rejection reason."""
    return routing.route_payments(_payments(spark, base_dir))


def route_swift(spark: SparkSession, base_dir: str) -> DataFrame:
    """SWIFT payments split by the 1,000,000 threshold."""
    return routing.route_type(_payments(spark, base_dir), "SWIFT")


def route_ach(spark: SparkSession, base_dir: str) -> DataFrame:
    """ACH payments split by the 25,000 threshold."""
    return routing.route_type(_payments(spark, base_dir), "ACH")


def route_sepa(spark: SparkSession, base_dir: str) -> DataFrame:
    """SEPA payments split by the 50,000 threshold."""
    return routing.route_type(_payments(spark, base_dir), "SEPA")


def route_wire(spark: SparkSession, base_dir: str) -> DataFrame:
    """WIRE payments split by the 100,000 threshold."""
    return routing.route_type(_payments(spark, base_dir), "WIRE")


def route_crypto(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crypto payments split into major (BTC, ETH) and alternative coins."""
    return routing.route_type(_payments(spark, base_dir), "CRYPTO")


def route_rtp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Real-time payments: rejected above the limit, else the RTP topic."""
    return routing.route_type(_payments(spark, base_dir), "RTP")


def route_card(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card payments, all on the card topic."""
    return routing.route_type(_payments(spark, base_dir), "CARD")


def route_unknown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments of unrecognised or absent types."""
    return routing.route_unknown(_payments(spark, base_dir))


def route_volume_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments and total money per route, topic and currency."""
    return routing.route_volume_summary(_payments(spark, base_dir))


# --- defaults and validation -------------------------------------------------

def _defaulted(spark: SparkSession, base_dir: str, run_time: dt.datetime) -> DataFrame:
    return validation.apply_defaults(_payments(spark, base_dir), run_time)


def apply_defaults(spark: SparkSession, base_dir: str,
                   run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Payments with absent fields filled by the model defaults of their type."""
    return _defaulted(spark, base_dir, run_time)


def validate_payments(spark: SparkSession, base_dir: str,
                      run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """All rule codes of every payment, and whether it is valid."""
    return validation.validate_payments(_defaulted(spark, base_dir, run_time))


def validate_common(spark: SparkSession, base_dir: str) -> DataFrame:
    """Id and amount checks of every payment."""
    return validation.validate_common(_payments(spark, base_dir))


def validate_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Currency length checks of the payments of the seven types."""
    return validation.validate_currency(_payments(spark, base_dir))


def _validate_type(spark: SparkSession, base_dir: str, payment_type: str,
                   run_time: dt.datetime) -> DataFrame:
    return validation.validate_type(_defaulted(spark, base_dir, run_time), payment_type)


def validate_swift(spark: SparkSession, base_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Required-field checks of SWIFT payments."""
    return _validate_type(spark, base_dir, "SWIFT", run_time)


def validate_ach(spark: SparkSession, base_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Required-field and addenda checks of ACH payments."""
    return _validate_type(spark, base_dir, "ACH", run_time)


def validate_wire(spark: SparkSession, base_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Required-field checks of WIRE payments."""
    return _validate_type(spark, base_dir, "WIRE", run_time)


def validate_sepa(spark: SparkSession, base_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Required-field checks of SEPA payments."""
    return _validate_type(spark, base_dir, "SEPA", run_time)


def validate_rtp(spark: SparkSession, base_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Required-field checks of real-time payments."""
    return _validate_type(spark, base_dir, "RTP", run_time)


def validate_crypto(spark: SparkSession, base_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Required-field checks of crypto payments."""
    return _validate_type(spark, base_dir, "CRYPTO", run_time)


def validate_card(spark: SparkSession, base_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Number, CVV, expiry, brand and holder checks of card payments."""
    return _validate_type(spark, base_dir, "CARD", run_time)


def select_types(spark: SparkSession, base_dir: str, types: list[str] | None = None) -> DataFrame:
    """Payments of the requested supported types (all seven by default)."""
    return validation.select_types(_payments(spark, base_dir), types).select("seq", "payment_id", "type")


def quarantine_summary(spark: SparkSession, base_dir: str,
                       run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Failing payments per type and error code."""
    return validation.quarantine_summary(_defaulted(spark, base_dir, run_time))


def split_valid(spark: SparkSession, base_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME,
                out_dir: str | None = None) -> DataFrame:
    """Write valid and quarantined payments in one pass; return each row's side.

    The two tables are the ``side=valid`` and ``side=quarantine`` partitions
    of one Parquet folder, so the input is read and checked only once.
    """
    out = out_dir or work_dir(spark, "split_valid")
    sides = validation.split_sides(_defaulted(spark, base_dir, run_time))
    sinks.write_parquet(sides, out, partition_by=["side"])
    back = spark.read.parquet(out)
    return back.select("seq", "payment_id", "type", "side", "errors")


# --- timing tables and statistics --------------------------------------------

def _harness(spark: SparkSession, base_dir: str) -> DataFrame:
    return timings.harness(read_table(spark, base_dir, "harness_timings"))


def _processor(spark: SparkSession, base_dir: str) -> DataFrame:
    return timings.processor(read_table(spark, base_dir, "processor_timings"))


def load_timings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both timing layouts in one common layout, tagged by layout."""
    return timings.load_timings(read_table(spark, base_dir, "harness_timings"),
                                read_table(spark, base_dir, "processor_timings"))


def mask_slow_timings(spark: SparkSession, base_dir: str, cap: float = 100.0) -> DataFrame:
    """Harness rows with each latency above the cap (or NaN) set to null."""
    raw = read_table(spark, base_dir, "harness_timings")
    return timings.mask_slow(raw, ["total_time_ms", "persistence_time", "router_processing_time"], cap)


def metrics_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per payment type: count, mean latencies and p50/p95/p99 of total."""
    return stats.metrics_by_type(_harness(spark, base_dir))


def metrics_by_database(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per database label: rows and mean persistence latency."""
    return stats.metrics_by_database(_harness(spark, base_dir))


def stats_by_type_db(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, std, min, max per type, database and measure."""
    return stats.stats_by(_processor(spark, base_dir), ["payment_type", "database"])


def percentiles_by_type_db(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six percentiles per type, database and measure."""
    return stats.percentiles_by(_processor(spark, base_dir), ["payment_type", "database"])


def stats_by_type_route_db(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, std, min, max per type, route, database and measure."""
    return stats.stats_by(_processor(spark, base_dir), ["payment_type", "route", "database"])


def percentiles_by_type_route_db(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six percentiles per type, route, database and measure."""
    return stats.percentiles_by(_processor(spark, base_dir), ["payment_type", "route", "database"])


def overall_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall rows, mean and p95 of total, mean db and router latency."""
    return stats.overall_stats(_processor(spark, base_dir))


def total_latency_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per type: rows, mean and p95 of total latency."""
    return stats.total_latency_by_type(_processor(spark, base_dir))


def persistence_latency_by_database(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per database: rows, mean and p95 of persistence latency."""
    return stats.persistence_latency_by_database(_processor(spark, base_dir))


def dataset_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and sorted distinct types, databases and routes."""
    return stats.dataset_overview(_processor(spark, base_dir))


def distribution_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per type and measure: count, mean, median, std, min, max, p95."""
    return stats.distribution_by_type(_harness(spark, base_dir))


def distribution_by_database(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per database label, total and db: the distribution statistics."""
    return stats.distribution_by_database(_harness(spark, base_dir))


def slow_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per measure: values above 100 ms and their share of non-null values."""
    return stats.slow_share(_harness(spark, base_dir))


def headline_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Timed payments, mean and p95 of total latency."""
    return stats.headline_stats(_harness(spark, base_dir))


def summary_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per type and measure: count, mean, median, p95."""
    return stats.summary_by_type(_harness(spark, base_dir))


def summary_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per route, total and router: count, mean, median, p95."""
    return stats.summary_by_route(_processor(spark, base_dir))


DEFAULT_PERCENTILE_RANKS = [0.0, 25.0, 50.0, 75.0, 90.0, 95.0, 99.0, 100.0]


def exact_percentile(spark: SparkSession, base_dir: str,
                     ps: list[float] | None = None) -> DataFrame:
    """Exact interpolated percentiles of total latency at the given ranks."""
    return stats.exact_percentile(_processor(spark, base_dir), ps or DEFAULT_PERCENTILE_RANKS)


def route_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per route: count, total mean/median/p95 and share of rows, ordered."""
    return stats.route_grid(_processor(spark, base_dir))


def type_database_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per type and database: persistence mean/median/p95 in display order."""
    return stats.type_database_grid(_processor(spark, base_dir))


def approx_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per type: approximate p50, p95, p99 of total latency."""
    return stats.approx_latency_percentiles(_processor(spark, base_dir))


# --- box plots ---------------------------------------------------------------

def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank quartiles, whiskers and mean of total latency per payment type."""
    t = _processor(spark, base_dir).select("payment_type", F.col("total_ms").alias("value"))
    return boxes.box_stats(t, ["payment_type"]).select("payment_type", *boxes.BOX_COLUMNS)


def box_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total-latency values outside the whiskers of their payment type."""
    t = _processor(spark, base_dir).select("payment_type", F.col("total_ms").alias("value"))
    return boxes.box_outliers(t, ["payment_type"])


def box_by_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box data: db by database, total by payment type, router by route."""
    return boxes.box_by_dimension(_processor(spark, base_dir))


def box_capped(spark: SparkSession, base_dir: str, cap: float = 100.0) -> DataFrame:
    """Box data after hiding latencies above the cap."""
    return boxes.box_capped(_harness(spark, base_dir), cap)


# --- stage logs ----------------------------------------------------------------

def _logs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "routing_log"), read_table(spark, base_dir, "storage_log")


def stage_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Durations in milliseconds of every routing and storage log line."""
    return logs.stage_durations(*_logs(spark, base_dir))


def join_stage_timings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payment's routing and storage lines matched into one row."""
    return logs.join_stage_timings(*_logs(spark, base_dir))


def build_timings_from_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One latency row per payment that completed routing and storage."""
    return logs.build_timings(*_logs(spark, base_dir))


def run_summary(spark: SparkSession, base_dir: str, duration_s: float | None = None) -> DataFrame:
    """Payments processed, failed, mean total latency and run duration."""
    return logs.run_summary(*_logs(spark, base_dir), duration_s=duration_s)


def compare_store_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per store and payment type: writes, failures, mean and p95 write time."""
    routing_log, storage_log = _logs(spark, base_dir)
    return logs.compare_store_latency(storage_log, routing_log)


# --- raw feed --------------------------------------------------------------------

def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "payment_feed")


def parse_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed flat payments read from the raw JSON feed, with unreadable fields listed."""
    return feed.parse_payments(_feed(spark, base_dir))


def normalize_created_at(spark: SparkSession, base_dir: str,
                         run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Creation time of every JSON feed body as naive UTC, defaulting to the run time."""
    return feed.normalize_created_at(_feed(spark, base_dir), run_time)


# --- messages ----------------------------------------------------------------------

def encode_messages(spark: SparkSession, base_dir: str,
                    exclude: tuple[str, ...] = ()) -> DataFrame:
    """Each payment as a keyed JSON message for its routed topic."""
    return messages.encode_messages(_payments(spark, base_dir), exclude)


def publish_messages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every routed payment to a folder per topic; return the messages read back."""
    out = out_dir or work_dir(spark, "publish_messages")
    topics.write_topic_folders(messages.outgoing_messages(_payments(spark, base_dir)), out,
                               mode="overwrite")
    return topics.read_topic_folders(spark, out)


def read_messages(spark: SparkSession, base_dir: str,
                  topic_names: list[str] | None = None) -> DataFrame:
    """Decode the published messages of the chosen topics (all by default)."""
    log = read_table(spark, base_dir, "topic_messages")
    return messages.read_messages(log, topic_names)


def dead_letters(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dead letters of feed messages that fail routing, published on the error topic."""
    out = out_dir or work_dir(spark, "dead_letters")
    letters = messages.feed_dead_letters(_feed(spark, base_dir))
    sinks.write_parquet(letters, f"{out}/letters")
    written = spark.read.parquet(f"{out}/letters")
    topics.write_topic_folders(written, f"{out}/topics", mode="overwrite")
    return written.select("seq", "key", "topic", "cause", "value")


# --- stores -------------------------------------------------------------------------

def _stores(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, base_dir, "payment_rows"), read_table(spark, base_dir, "payment_docs"),
            read_table(spark, base_dir, "kv_entries"))


def store_dispatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store each payment's database label selects."""
    return stores.store_dispatch(_payments(spark, base_dir))


def insert_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary-key insert outcome of every payment against the relational store's ids."""
    rows = stores.insert_unique(_payments(spark, base_dir), read_table(spark, base_dir, "payment_rows"))
    return rows.select("seq", "payment_id", "accepted", "reason")


def upsert_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current value of every key of the key-value write log."""
    return stores.upsert_latest(read_table(spark, base_dir, "kv_entries"))


def store_relational(spark: SparkSession, base_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME,
                     out_dir: str | None = None) -> DataFrame:
    """Relational insert outcomes; accepted rows are appended to the store folder."""
    out = out_dir or work_dir(spark, "store_relational")
    result = stores.store_relational(_payments(spark, base_dir),
                                     read_table(spark, base_dir, "payment_rows"), run_time)
    sinks.write_parquet(result, f"{out}/outcomes")
    written = spark.read.parquet(f"{out}/outcomes")
    (written.filter("accepted").select(*stores.RELATIONAL_COLUMNS)
     .write.mode("append").parquet(stores.StoreLayout(out).relational))
    return written


def store_bucketed(spark: SparkSession, base_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME,
                   out_dir: str | None = None) -> DataFrame:
    """Relational insert outcomes against a store bucketed by payment id, which no insert shuffles."""
    out = out_dir or work_dir(spark, "store_bucketed")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = BucketedStore(f"payment_rows_{uuid.uuid4().hex}", stores.StoreLayout(out).relational, buckets)
    store.create(read_table(spark, base_dir, "payment_rows"))
    return processing.insert_batch(store, _payments(spark, base_dir), run_time, f"{out}/outcomes")


def store_documents(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Document insert outcomes; accepted documents are appended to the store folder."""
    out = out_dir or work_dir(spark, "store_documents")
    result = stores.store_documents(_payments(spark, base_dir), read_table(spark, base_dir, "payment_docs"))
    sinks.write_parquet(result, f"{out}/outcomes")
    written = spark.read.parquet(f"{out}/outcomes")
    object_id = F.substring(F.sha2(F.concat_ws("|", "payment_id", F.col("seq").cast("string")), 256), 1, 24)
    (written.filter("accepted").select("payment_id", "type", "doc", object_id.alias("object_id"))
     .write.mode("append").parquet(stores.StoreLayout(out).documents))
    return written


def store_key_value(spark: SparkSession, base_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME,
                    out_dir: str | None = None) -> DataFrame:
    """Key-value store state after appending the batch's writes to the write log."""
    out = out_dir or work_dir(spark, "store_key_value")
    log = read_table(spark, base_dir, "kv_entries")
    first = stores.last_position(log) + 1
    writes = stores.key_value_writes(_payments(spark, base_dir)).withColumns({
        "seq": F.col("seq") + first, "written_at": F.lit(run_time).cast("timestamp")})
    log_path = stores.StoreLayout(out).key_value
    writes.write.mode("append").parquet(log_path)
    return stores.store_key_value(log, spark.read.parquet(log_path).withColumn("seq", F.col("seq") - first))


def store_replicate(spark: SparkSession, base_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME,
                    out_dir: str | None = None) -> DataFrame:
    """New entries when every payment is written to all three stores, in one pass over the batch."""
    out = out_dir or work_dir(spark, "store_replicate")
    rows, docs, kv = _stores(spark, base_dir)
    kept = stores.replicate(_payments(spark, base_dir), run_time, rows, docs).select(*stores.REPLICA_COLUMNS)
    sinks.write_parquet(kept, f"{out}/kept")
    entries = stores.entries(spark.read.parquet(f"{out}/kept"))
    processing.write_stores(entries, stores.StoreLayout(f"{out}/stores"), run_time, kv_after=stores.last_position(kv))
    return entries.select("store", "payment_id", "seq")


def store_reload(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Entries held per store before, and after emptying all three stores.

    The given stores are read-only tables, so the job lays out its own copy, then counts and empties that.
    """
    layout = stores.StoreLayout(f"{out_dir or work_dir(spark, 'store_reload')}/stores")
    parts = ((layout.relational, "payment_rows"), (layout.documents, "payment_docs"), (layout.key_value, "kv_entries"))
    for held, (path, _) in zip(_stores(spark, base_dir), parts):
        held.write.parquet(path)

    def sizes() -> DataFrame:
        return stores.store_sizes(*(processing.read_store(spark, path, name) for path, name in parts))

    # At most one row per store, counted before its entries go.
    before = {r.store: r.entries for r in sizes().collect()}
    processing.empty_stores(spark, layout)
    names = spark.createDataFrame([(s, before.get(s, 0)) for s in (stores.RELATIONAL, stores.DOCUMENT, stores.KEY_VALUE)],
                                  "store string, rows_before bigint")
    return names.join(sizes(), "store", "left").select(
        "store", "rows_before", F.coalesce("entries", F.lit(0)).cast("bigint").alias("rows_after"))


# --- processing --------------------------------------------------------------------

def process_payments(spark: SparkSession, base_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME,
                     out_dir: str | None = None) -> DataFrame:
    """Route, publish and store the payment batch; one outcome per input row."""
    out = out_dir or work_dir(spark, "process_payments")
    rows, docs, kv = _stores(spark, base_dir)
    return processing.process_payments(spark, _payments(spark, base_dir), rows, docs, out, run_time, kv_log=kv)


def full_refresh_load(spark: SparkSession, base_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME,
                      out_dir: str | None = None) -> DataFrame:
    """Empty the stores, then load the batch; the stores' new contents."""
    out = out_dir or work_dir(spark, "full_refresh_load")
    return processing.full_refresh_load(spark, _payments(spark, base_dir), out, run_time)


def duplicate_payment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids submitted more than once, how often, whether copies differ, whether stored."""
    return audit.duplicate_payment_report(_payments(spark, base_dir), *_stores(spark, base_dir))


def reconcile_published_stored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids published but never stored, or stored but never published."""
    return audit.reconcile_published_stored(read_table(spark, base_dir, "topic_messages"),
                                            *_stores(spark, base_dir))


# --- feed ingest ------------------------------------------------------------------

def ingest_payment_feed(spark: SparkSession, base_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME,
                        out_dir: str | None = None) -> DataFrame:
    """Parse, default and validate the feed; write valid payments and a quarantine."""
    out = out_dir or work_dir(spark, "ingest_payment_feed")
    return ingest.ingest_payment_feed(spark, _feed(spark, base_dir), out, run_time)


# --- exports and reports -------------------------------------------------------------

DEFAULT_STAMP = "20260309_000000"


def export_timings_csv(spark: SparkSession, base_dir: str, stamp: str = DEFAULT_STAMP,
                       out_dir: str | None = None) -> DataFrame:
    """Processor timing rows written as CSV named by run stamp, read back."""
    out = out_dir or work_dir(spark, "export_timings_csv")
    path = exports.write_timings_csv(read_table(spark, base_dir, "processor_timings"), out, stamp)
    return exports.read_timings_csv(spark, path)


def export_stats_json(spark: SparkSession, base_dir: str, stamp: str = DEFAULT_STAMP,
                      out_dir: str | None = None) -> DataFrame:
    """Overall, per-type and per-store statistics written as one JSON document, read back."""
    out = out_dir or work_dir(spark, "export_stats_json")
    path = exports.write_stats_json(_processor(spark, base_dir), out, stamp)
    return exports.read_stats_json(spark, path)


def analyzer_save_results(spark: SparkSession, base_dir: str, stamp: str = DEFAULT_STAMP,
                          out_dir: str | None = None) -> DataFrame:
    """Save the timing CSV and the statistics document; list what was written."""
    out = out_dir or work_dir(spark, "analyzer_save_results")
    raw = read_table(spark, base_dir, "processor_timings")
    csv_path = exports.write_timings_csv(raw, out, stamp)
    json_path = exports.write_stats_json(timings.processor(raw), out, stamp)
    csv_rows = exports.read_timings_csv(spark, csv_path).agg(F.count(F.lit(1)).alias("entries"))
    stat_rows = exports.read_stats_json(spark, json_path).agg(F.count(F.lit(1)).alias("entries"))
    return (csv_rows.select(F.lit("csv").alias("artifact"), F.lit(csv_path).alias("path"), "entries")
            .unionByName(stat_rows.select(F.lit("stats_json").alias("artifact"),
                                          F.lit(json_path).alias("path"), "entries")))


def metrics_report(spark: SparkSession, base_dir: str, duration_s: float = 0.0) -> DataFrame:
    """Run summary, per-type latency metrics and per-store persistence metrics."""
    return reports.metrics_report(_harness(spark, base_dir), duration_s)


def timing_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full latency report as one long table, written partitioned by section."""
    out = out_dir or work_dir(spark, "timing_report")
    sinks.write_parquet(reports.timing_report(_harness(spark, base_dir)), out, partition_by=["section"])
    return spark.read.parquet(out).select(*reports.REPORT_COLUMNS)


# --- generators -----------------------------------------------------------------------

def generate_payments(spark: SparkSession, base_dir: str, seed: int = 0,
                      types: list[str] | None = None) -> DataFrame:
    """One valid load-test payment per distinct payment seq."""
    return generate.generate_payments(_payments(spark, base_dir).select("seq"), seed, types, "default")


def generate_realistic_payments(spark: SparkSession, base_dir: str, seed: int = 0,
                                types: list[str] | None = None) -> DataFrame:
    """One valid payment per distinct payment seq with per-type amounts and metadata."""
    return generate.generate_payments(_payments(spark, base_dir).select("seq"), seed, types, "realistic")


# --- monitoring ------------------------------------------------------------------------

def feed_lateness(spark: SparkSession, base_dir: str, late_after_s: float = 3600.0) -> DataFrame:
    """Per feed source: how long after creation messages arrive, and how many are late."""
    return monitoring.feed_lateness(_feed(spark, base_dir), late_after_s)


def hot_accounts(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The accounts holding the largest share of payments."""
    return monitoring.hot_accounts(_payments(spark, base_dir), top)


def hourly_route_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments and money per route in hourly windows of creation time."""
    return monitoring.windowed_route_volume(_payments(spark, base_dir), "1 hour")


def p95_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per payment type: rows, mean and 95th percentile of total latency (the per-type stats section)."""
    return total_latency_by_type(spark, base_dir)


def p95_by_database(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per database: rows, mean and 95th percentile of persistence latency (the per-store stats section)."""
    return persistence_latency_by_database(spark, base_dir)


# --- store contents and recovery --------------------------------------------------------

def _message_log(spark: SparkSession, base_dir: str, broker: str | None = None) -> DataFrame:
    return topics.read_kafka(spark, broker, sorted({t for t in routing.ROUTE_TOPICS.values() if t})) if broker else read_table(spark, base_dir, "topic_messages")


def unify_stores(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stores' current contents as one written table of payments."""
    out = out_dir or work_dir(spark, "unify_stores")
    sinks.write_parquet(contents.unify_stores(*_stores(spark, base_dir)), f"{out}/stored_payments")
    return spark.read.parquet(f"{out}/stored_payments")


def compare_store_contents(spark: SparkSession, base_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME,
                           out_dir: str | None = None) -> DataFrame:
    """Write the payments to three empty stores and list those that these then hold differently."""
    out = out_dir or work_dir(spark, "compare_store_contents")
    kept = stores.replicate(_payments(spark, base_dir), run_time).select(*stores.REPLICA_COLUMNS, "amount", "status")
    sinks.write_parquet(kept, f"{out}/kept")
    entries = stores.entries(spark.read.parquet(f"{out}/kept"))
    processing.write_stores(entries, stores.StoreLayout(f"{out}/stores"), run_time)
    return contents.compare_store_contents(entries)


def audit_stored_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored payments with an amount, currency, status or type that no message published for them has."""
    return contents.audit_stored_payments(_message_log(spark, base_dir), *_stores(spark, base_dir))


def restore_missing_payments(spark: SparkSession, base_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME, out_dir: str | None = None,
                             broker: str | None = None, database: str | None = None) -> DataFrame:
    """Store payments that were published but reached no store, from the message log or a broker's topics."""
    layout = stores.StoreLayout(f"{out_dir or work_dir(spark, 'restore_missing_payments')}/stores")
    return recovery.restore_missing_payments(spark, _message_log(spark, base_dir, broker), *_stores(spark, base_dir), layout, run_time, database)


def retry_dead_letters(spark: SparkSession, base_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME, out_dir: str | None = None,
                       broker: str | None = None) -> DataFrame:
    """Type, validate, route and publish dead letters of the feed that are valid after all."""
    return recovery.retry_dead_letters(spark, _feed(spark, base_dir), out_dir or work_dir(spark, "retry_dead_letters"), run_time, broker)


def latency_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour: payments completed, mean and 95th percentile of total latency, and failures."""
    return logs.latency_trend(*_logs(spark, base_dir))


def store_write_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Storage writes outside the box-plot whiskers of their store."""
    return logs.store_write_outliers(read_table(spark, base_dir, "storage_log"))
