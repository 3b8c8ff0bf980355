"""Plan shape: narrow operators stay narrow, scans are pruned, stats aggregate partially."""

from __future__ import annotations

import datetime as dt

from paylane.operators import routing, stats, validation
from paylane.sources.tables import read_table
from paylane.sources.timings import processor


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_routing_and_validation_have_no_exchange_or_python(spark, sf001):
    p = read_table(spark, sf001, "payments")
    for df in (routing.route_payments(p),
               validation.validate_payments(validation.apply_defaults(p, dt.datetime(2026, 3, 9)))):
        text = plan(df)
        assert "Exchange" not in text
        assert "Python" not in text and "ArrowEval" not in text and "BatchEval" not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    p = read_table(spark, sf001, "payments")
    text = plan(routing.route_volume_summary(p))
    scan = [line for line in text.splitlines() if "FileScan" in line or "Scan parquet" in line]
    assert scan and "card_number" not in scan[0] and "amount" in scan[0]


def test_grouped_stats_aggregate_before_the_shuffle(spark, sf001):
    t = processor(read_table(spark, sf001, "processor_timings"))
    text = plan(stats.stats_by(t, ["payment_type", "database"]))
    assert "partial_" in text


def test_key_rules_use_hash_aggregation(spark, sf001):
    from paylane.operators import stores
    p = read_table(spark, sf001, "payments")
    text = plan(stores.insert_unique(p, read_table(spark, sf001, "payment_rows")))
    assert "HashAggregate" in text and "SortAggregate" not in text


def test_no_job_plans_a_cartesian_product_or_python(spark, sf001):
    from paylane.plans import jobs
    lazy = ["route_volume_summary", "validate_payments", "parse_payments", "encode_messages",
            "read_messages", "insert_unique", "upsert_latest", "duplicate_payment_report",
            "reconcile_published_stored", "build_timings_from_logs", "run_summary", "compare_store_latency",
            "stats_by_type_route_db", "percentiles_by_type_route_db", "box_by_dimension", "route_grid",
            "metrics_report", "hot_accounts", "hourly_route_volume", "generate_payments", "dead_letters"]
    for name in lazy:
        text = plan(getattr(jobs, name)(spark, sf001))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in text, (name, bad)


def test_key_rules_do_not_depend_on_partitioning(spark, sf001):
    from paylane.operators import stores
    p = read_table(spark, sf001, "payments")
    stored = read_table(spark, sf001, "payment_rows")
    results = []
    for parts in (1, 7):
        shuffled = p.repartition(parts, "seq")
        rows = stores.insert_unique(shuffled, stored).select("seq", "payment_id", "accepted", "reason").collect()
        results.append(sorted(tuple(r) for r in rows))
    assert results[0] == results[1]


def test_routing_and_validation_do_not_depend_on_partitioning(spark, sf001):
    p = read_table(spark, sf001, "payments")
    run = dt.datetime(2026, 3, 9)
    outputs = []
    for parts in (1, 5):
        q = p.repartition(parts)
        routed = sorted(tuple(r) for r in routing.route_payments(q).collect())
        checked = sorted((r.seq, r.payment_id, tuple(r.errors)) for r in
                         validation.validate_payments(validation.apply_defaults(q, run)).collect())
        outputs.append((routed, checked))
    assert outputs[0] == outputs[1]


def test_payments_are_encoded_after_the_key_join(spark, sf001):
    from paylane.plans import processing
    from paylane.session import settings
    p, rows, docs = (read_table(spark, sf001, t) for t in ("payments", "payment_rows", "payment_docs"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.debug.maxToStringFields": "1000"}):
        text = plan(processing.label_outcomes(p, rows, docs, dt.datetime(2026, 3, 9)))
    above, below = text.split("Join", 1)
    for column in ("document#", "message_value#", "stored_data#"):
        assert column in above and column not in below
