"""Named streaming jobs: each runs its stream over a table folder until all input is consumed.

Every call uses a fresh output folder and checkpoint under the session's
shared checkpoint folder, then returns the final result table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from paylane.plans.jobs import DEFAULT_RUN_TIME
from paylane.session import work_dir
from paylane.sources.tables import read_table
from paylane.streaming import streams


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_route_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running payment counts per route and topic over the payment stream."""
    out, ck = _dirs(spark, "stream_route_counts")
    return streams.stream_route_counts(spark, streams.read_stream(spark, base_dir, "payments"), out, ck)


def stream_timing_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running per-type latency counts, means and maxima over the timing stream."""
    out, ck = _dirs(spark, "stream_timing_metrics")
    return streams.stream_timing_metrics(
        spark, streams.read_stream(spark, base_dir, "processor_timings"), out, ck)


def stream_ingest_feed(spark: SparkSession, base_dir: str,
                       run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Continuous parse and validation of the raw feed into valid and quarantine tables."""
    out, ck = _dirs(spark, "stream_ingest_feed")
    return streams.stream_ingest_feed(spark, streams.read_stream(spark, base_dir, "payment_feed"),
                                      out, ck, run_time)


def stream_dead_letters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuous dead letters for feed messages that fail routing."""
    out, ck = _dirs(spark, "stream_dead_letters")
    return streams.stream_dead_letters(spark, streams.read_stream(spark, base_dir, "payment_feed"), out, ck)


def stream_insert_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment ids admitted once across stream batches and already stored ids."""
    out, ck = _dirs(spark, "stream_insert_unique")
    return streams.stream_insert_unique(spark, streams.read_stream(spark, base_dir, "payments"),
                                        read_table(spark, base_dir, "payment_rows"), out, ck)


def stream_payments(spark: SparkSession, base_dir: str,
                    run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Micro-batch routing, publishing and storing of the payment stream."""
    out, ck = _dirs(spark, "stream_payments")
    return streams.stream_payments(spark, streams.read_stream(spark, base_dir, "payments"),
                                   read_table(spark, base_dir, "payment_rows"),
                                   read_table(spark, base_dir, "payment_docs"), out, ck, run_time,
                                   read_table(spark, base_dir, "kv_entries"))


def stream_hourly_route_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly route volume in event time over the payment stream."""
    out, ck = _dirs(spark, "stream_hourly_route_volume")
    return streams.stream_hourly_route_volume(spark, streams.read_stream(spark, base_dir, "payments"), out, ck)


def process_payment_feed(spark: SparkSession, base_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME,
                         broker: str | None = None, database: str | None = None) -> DataFrame:
    """The raw feed taken through validation, routing, publishing and storing as it arrives.

    ``broker`` (bootstrap servers) is read from instead of the feed table, and gets the messages.
    """
    out, ck = _dirs(spark, "process_payment_feed")
    messages = streams.read_feed_topic(spark, broker) if broker else streams.read_stream(spark, base_dir, "payment_feed")
    return streams.process_payment_feed(spark, messages, *(read_table(spark, base_dir, t) for t in ("payment_rows", "payment_docs", "kv_entries")),
                                        out, ck, run_time, broker, database)


def stream_key_value_state(spark: SparkSession, base_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Current value of every key of the key-value store after the payment stream."""
    out, ck = _dirs(spark, "stream_key_value_state")
    return streams.stream_key_value_state(spark, streams.read_stream(spark, base_dir, "payments"),
                                          read_table(spark, base_dir, "kv_entries"), out, ck, run_time)


def stream_payment_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payment's state and total latency while the routing and storage logs stream in."""
    out, ck = _dirs(spark, "stream_payment_progress")
    return streams.stream_payment_progress(spark, *(streams.read_stream(spark, base_dir, t) for t in ("routing_log", "storage_log")), out, ck)
