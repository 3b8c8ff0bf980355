"""Stage logs: durations, the routing/storage join and run-level figures.

Routing and storage each log one line per call with start and end instants.
Durations are taken at microsecond precision.  Identical lines (a call logged
twice) count once; when an id has several distinct qualifying lines, the one
that started first is used.  Both rules are one aggregation per log:
``min(struct(started_at, ...))`` per id picks the earliest line, identical
lines collapse into the same struct, and partial aggregation before the
shuffle keeps a hot id from piling up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylane.functions.columns import millis_between

def stage_durations(routing_log: DataFrame, storage_log: DataFrame) -> DataFrame:
    """One row per log line (duplicates included) with its durations in ms."""
    r = routing_log.select(
        F.lit("routing").alias("log"), "payment_id", "started_at",
        millis_between(F.col("started_at"), F.col("ended_at")).alias("duration_ms"),
        millis_between(F.col("flush_started_at"), F.col("ended_at")).alias("flush_ms"))
    s = storage_log.select(
        F.lit("storage").alias("log"), "payment_id", "started_at",
        millis_between(F.col("started_at"), F.col("ended_at")).alias("duration_ms"),
        F.lit(None).cast("double").alias("flush_ms"))
    return r.unionByName(s)


def earliest_line(log: DataFrame, fields: list[str]) -> DataFrame:
    """Per payment id, the fields of its earliest-starting distinct line."""
    first = F.min(F.struct(*[F.col(f) for f in fields])).alias("line")
    return log.groupBy("payment_id").agg(first).select("payment_id", "line.*")


def qualifying_routing(routing_log: DataFrame) -> DataFrame:
    """Routing lines that finished without a routing error."""
    ok = (F.col("route_status") != F.lit("error")) & F.col("ended_at").isNotNull()
    return routing_log.filter(ok)


def qualifying_storage(storage_log: DataFrame) -> DataFrame:
    """Storage lines that wrote successfully."""
    return storage_log.filter(F.col("error").isNull())


def matched_stages(routing_log: DataFrame, storage_log: DataFrame) -> DataFrame:
    """One row per id that completed both stages, with both chosen lines."""
    r = earliest_line(qualifying_routing(routing_log),
                      ["started_at", "flush_started_at", "ended_at", "payment_type", "route"])
    s = earliest_line(qualifying_storage(storage_log), ["started_at", "ended_at", "database"])
    r = r.select("payment_id", "payment_type", "route",
                 F.col("started_at").alias("routing_started_at"),
                 F.col("flush_started_at").alias("routing_flush_started_at"),
                 F.col("ended_at").alias("routing_ended_at"))
    s = s.select("payment_id", "database",
                 F.col("started_at").alias("storage_started_at"),
                 F.col("ended_at").alias("storage_ended_at"))
    return r.join(s, "payment_id", "inner")


def join_stage_timings(routing_log: DataFrame, storage_log: DataFrame) -> DataFrame:
    m = matched_stages(routing_log, storage_log)
    return m.select("payment_id", "payment_type", "route", "database", "routing_started_at",
                    "routing_ended_at", "storage_started_at", "storage_ended_at")


def build_timings(routing_log: DataFrame, storage_log: DataFrame) -> DataFrame:
    """One latency row per payment that completed both stages."""
    m = matched_stages(routing_log, storage_log)
    router = millis_between(F.col("routing_started_at"), F.col("routing_ended_at"))
    kafka = millis_between(F.col("routing_flush_started_at"), F.col("routing_ended_at"))
    db = millis_between(F.col("storage_started_at"), F.col("storage_ended_at"))
    return m.select("payment_id", "payment_type", "route", "database",
                    router.alias("router_ms"), kafka.alias("kafka_ms"), db.alias("db_ms"),
                    (router + db).alias("total_ms"))


def run_summary(routing_log: DataFrame, storage_log: DataFrame,
                duration_s: float | None = None) -> DataFrame:
    """Payments processed, failed payments, mean total latency and duration.

    The three inputs (routing ids, failed ids, completed timings) are tagged
    and unioned so that one aggregation yields the single summary row.
    Without ``duration_s`` the duration is the span of the logs, from the
    first start to the last end.
    """
    null_ts = F.lit(None).cast("timestamp")
    null_id = F.lit(None).cast("string")
    seen = routing_log.select(F.col("payment_id").alias("seen_id"), null_id.alias("failed_id"),
                              F.lit(None).cast("double").alias("total_ms"),
                              F.col("started_at"), F.col("ended_at"))
    failed = (routing_log.filter(F.col("route_status") == F.lit("error")).select("payment_id")
              .unionByName(storage_log.filter(F.col("error").isNotNull()).select("payment_id"))
              .select(null_id.alias("seen_id"), F.col("payment_id").alias("failed_id"),
                      F.lit(None).cast("double").alias("total_ms"),
                      null_ts.alias("started_at"), null_ts.alias("ended_at")))
    stored = storage_log.select(null_id.alias("seen_id"), null_id.alias("failed_id"),
                                F.lit(None).cast("double").alias("total_ms"),
                                F.col("started_at"), F.col("ended_at"))
    timed = build_timings(routing_log, storage_log).select(
        null_id.alias("seen_id"), null_id.alias("failed_id"), "total_ms",
        null_ts.alias("started_at"), null_ts.alias("ended_at"))
    tagged = seen.unionByName(failed).unionByName(stored).unionByName(timed)
    if duration_s is None:
        duration = F.coalesce(millis_between(F.min("started_at"), F.max("ended_at")) / 1000.0,
                              F.lit(0.0))
    else:
        duration = F.lit(float(duration_s))
    return tagged.agg(
        F.count_distinct("seen_id").alias("total_payments"),
        F.count_distinct("failed_id").alias("errors"),
        F.coalesce(F.avg("total_ms"), F.lit(0.0)).alias("avg_total_ms"),
        duration.alias("total_duration_s"))


def compare_store_latency(storage_log: DataFrame, routing_log: DataFrame) -> DataFrame:
    """Per store and payment type: writes, failures, mean and p95 write time."""
    types = earliest_line(routing_log, ["started_at", "payment_type"]).select(
        "payment_id", "payment_type")
    lines = storage_log.select("payment_id", "database", "started_at", "ended_at", "error").distinct()
    ok_ms = F.when(F.col("error").isNull(), millis_between(F.col("started_at"), F.col("ended_at")))
    from paylane.operators.stats import grouped
    timed = lines.join(types, "payment_id", "left").withColumn("ok_ms", ok_ms)
    return grouped(timed, ["database", "payment_type"],
                   [F.count(F.lit(1)).alias("writes"), F.count_if(F.col("error").isNotNull()).alias("failed"),
                    F.avg("ok_ms").alias("mean_ms")],
                   [("p95_ms", "ok_ms", 95.0)])


def hourly_totals(routing_log: DataFrame, storage_log: DataFrame) -> DataFrame:
    """Total latency of each completed payment with the hour in which its routing started.

    Of a payment's lines in one log, the one that starts first counts; of those, the one that ends first.
    """
    r = earliest_line(qualifying_routing(routing_log), ["started_at", "ended_at"])
    s = earliest_line(qualifying_storage(storage_log), ["started_at", "ended_at"]).select(
        "payment_id", F.col("started_at").alias("stored_from"), F.col("ended_at").alias("stored_at"))
    total = millis_between(F.col("started_at"), F.col("ended_at")) + millis_between(F.col("stored_from"), F.col("stored_at"))
    return r.join(s, "payment_id").select(F.date_trunc("hour", "started_at").alias("hour"), total.alias("total_ms"))


def latency_trend(routing_log: DataFrame, storage_log: DataFrame) -> DataFrame:
    """Per hour: payments completed, mean and exact 95th percentile of their total latency, and failed lines."""
    from paylane.operators.stats import grouped
    completed = grouped(hourly_totals(routing_log, storage_log), ["hour"],
                        [F.count(F.lit(1)).alias("payments"), F.avg("total_ms").alias("avg_total_ms")], [("p95_total_ms", "total_ms", 95.0)])
    failed = (routing_log.where(F.col("route_status") == "error").distinct().select("started_at")
              .unionByName(storage_log.where(F.col("error").isNotNull()).distinct().select("started_at"))
              .groupBy(F.date_trunc("hour", "started_at").alias("hour")).agg(F.count(F.lit(1)).alias("failures")))
    return completed.join(failed, "hour", "full").select(
        "hour", F.coalesce("payments", F.lit(0)).alias("payments"), "avg_total_ms", "p95_total_ms", F.coalesce("failures", F.lit(0)).alias("failures"))


def latency_sketches(totals: DataFrame) -> DataFrame:
    """Per hour, a small sketch of total latency; see :func:`sketched_percentiles`."""
    return totals.groupBy("hour").agg(F.expr("kll_sketch_agg_double(total_ms)").alias("sketch"))


def sketched_percentiles(sketches: DataFrame, ranks: list[float]) -> DataFrame:
    """Approximate percentiles over any number of hours from their sketches, without reading the latencies again."""
    wanted = ", ".join(f"double({r / 100})" for r in ranks)
    return sketches.agg(F.expr("kll_merge_agg_double(sketch)").alias("sketch")).select(
        F.expr(f"kll_sketch_get_quantile_double(sketch, array({wanted}))").alias("percentiles"))


def store_write_outliers(storage_log: DataFrame) -> DataFrame:
    """Successful writes outside the box-plot whiskers of their store, with their side.

    Write times are compared in microseconds, so none moves over a limit by rounding.
    """
    from paylane.operators.boxes import outlier_rows
    lines = storage_log.where(F.col("error").isNull()).select("payment_id", "database", "started_at", "ended_at").distinct()
    micros = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at")).cast("double")
    return outlier_rows(lines.withColumn("micros", micros), ["database"], "micros").select(
        "payment_id", "database", "started_at", "ended_at", (F.col("micros") / 1000).alias("write_ms"), "side")
