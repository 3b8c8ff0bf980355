"""Streams equal their batch results, across restarts and replayed batches."""

from __future__ import annotations

import glob
import json
import os
import shutil


from compare import rows_of
from paylane.operators import routing
from paylane.plans import jobs
from paylane.sources.tables import TABLE_SCHEMAS, read_table
from paylane.streaming import streams

RUN = jobs.DEFAULT_RUN_TIME


def split_table(spark, base_dir, name, tmp_path, parts=4):
    """Write a table as ``parts`` files ordered by seq; return the file paths."""
    src = str(tmp_path / f"{name}-parts")
    df = read_table(spark, base_dir, name)
    order = "seq" if "seq" in df.columns else df.columns[0]
    df.repartitionByRange(parts, order).write.mode("overwrite").parquet(src)
    return sorted(glob.glob(f"{src}/part-*.parquet"))


def stream_of(spark, folder, name):
    return spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(folder)


def feed_in(files, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for f in files[:upto]:
        target = os.path.join(folder, os.path.basename(f))
        if not os.path.exists(target):
            shutil.copy(f, target)


def drop_last_commit(checkpoint):
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    checksum = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    return int(os.path.basename(last))


def test_route_counts_stream_equals_batch_after_restart(spark, sf001, tmp_path):
    files = split_table(spark, sf001, "payments", tmp_path)
    folder, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    feed_in(files, folder, 2)
    streams.stream_route_counts(spark, stream_of(spark, folder, "payments"), out, ck)
    feed_in(files, folder, 4)
    got = streams.stream_route_counts(spark, stream_of(spark, folder, "payments"), out, ck)
    batch = (routing.with_route(read_table(spark, sf001, "payments"))
             .groupBy("route", "topic").count().withColumnRenamed("count", "payments"))
    assert rows_of([tuple(r) for r in got.collect()]) == rows_of([tuple(r) for r in batch.collect()])


def test_timing_metrics_stream_equals_batch(spark, sf001, tmp_path):
    files = split_table(spark, sf001, "processor_timings", tmp_path)
    folder = str(tmp_path / "in")
    feed_in(files, folder, 4)
    got = streams.stream_timing_metrics(spark, stream_of(spark, folder, "processor_timings"),
                                        str(tmp_path / "out"), str(tmp_path / "ck"))
    from paylane.sources.timings import processor
    from pyspark.sql import functions as F
    t = processor(read_table(spark, sf001, "processor_timings"))
    batch = t.groupBy("payment_type").agg(F.count(F.lit(1)), F.avg("total_ms"), F.max("total_ms"), F.avg("db_ms"))
    assert rows_of([tuple(r) for r in got.collect()]) == rows_of([tuple(r) for r in batch.collect()])


def test_ingest_stream_equals_batch_with_replay(spark, sf001, tmp_path):
    files = split_table(spark, sf001, "payment_feed", tmp_path)
    folder, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    feed_in(files, folder, 3)
    streams.stream_ingest_feed(spark, stream_of(spark, folder, "payment_feed"), out, ck, RUN)
    drop_last_commit(ck)
    feed_in(files, folder, 4)
    got = streams.stream_ingest_feed(spark, stream_of(spark, folder, "payment_feed"), out, ck, RUN)
    batch = jobs.ingest_payment_feed(spark, sf001, out_dir=str(tmp_path / "batch"))
    assert rows_of([tuple(r) for r in got.collect()]) == rows_of([tuple(r) for r in batch.collect()])


def test_dead_letter_stream_publishes_each_once(spark, sf001, tmp_path):
    files = split_table(spark, sf001, "payment_feed", tmp_path)
    folder, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    feed_in(files, folder, 4)
    streams.stream_dead_letters(spark, stream_of(spark, folder, "payment_feed"), out, ck)
    drop_last_commit(ck)
    got = streams.stream_dead_letters(spark, stream_of(spark, folder, "payment_feed"), out, ck)
    batch = jobs.dead_letters(spark, sf001, out_dir=str(tmp_path / "batch"))
    assert rows_of([tuple(r) for r in got.collect()]) == rows_of([tuple(r) for r in batch.collect()])
    published = spark.read.parquet(f"{out}/topics")
    assert published.count() == batch.count()


def test_insert_unique_stream_admits_each_id_once(spark, sf001, tmp_path):
    files = split_table(spark, sf001, "payments", tmp_path)
    folder, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    stored = read_table(spark, sf001, "payment_rows")
    feed_in(files, folder, 2)
    streams.stream_insert_unique(spark, stream_of(spark, folder, "payments"), stored, out, ck)
    drop_last_commit(f"{ck}/batches")
    feed_in(files, folder, 4)
    got = streams.stream_insert_unique(spark, stream_of(spark, folder, "payments"), stored, out, ck).collect()
    ids = [r.payment_id for r in got]
    assert len(ids) == len(set(ids))
    held = {r.payment_id for r in stored.collect()}
    expected = {r.payment_id for r in read_table(spark, sf001, "payments").collect()} - held - {None}
    assert set(ids) == expected
    decided = sum(spark.read.parquet(f"{out}/{part}").count() for part in ("admitted", "rejects", "refused"))
    assert decided == read_table(spark, sf001, "payments").count()
    rejects = spark.read.parquet(f"{out}/rejects").collect() + spark.read.parquet(f"{out}/refused").collect()
    assert {r.reason for r in rejects} <= {"stored", "duplicate", "null"}


def test_insert_unique_stream_remembers_ids_without_expiry(spark, tmp_path):
    schema = TABLE_SCHEMAS["payments"]
    names = schema.fieldNames()

    def write(rows, i):
        data = []
        for pid, seq in rows:
            r = {n: None for n in names}
            r.update({"payment_id": pid, "seq": seq})
            data.append(tuple(r[n] for n in names))
        path = str(tmp_path / "in" / f"part-{i}.parquet")
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(str(tmp_path / f"tmp{i}"))
        src = glob.glob(str(tmp_path / f"tmp{i}" / "part-*.parquet"))[0]
        os.makedirs(str(tmp_path / "in"), exist_ok=True)
        shutil.copy(src, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))

    write([("A", 5), ("A", 3), ("B", 9)], 0)
    write([("A", 1), ("C", 2), ("S", 4)], 1)
    stored = spark.createDataFrame([("S",)], "payment_id string")
    got = streams.stream_insert_unique(spark, stream_of(spark, str(tmp_path / "in"), "payments"), stored,
                                       str(tmp_path / "out"), str(tmp_path / "ck")).collect()
    assert sorted(tuple(r) for r in got) == [("A", 3), ("B", 9), ("C", 2)]


def test_payment_stream_matches_batch_and_survives_replay(spark, sf001, tmp_path):
    files = split_table(spark, sf001, "payments", tmp_path)
    folder, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    rows_held = read_table(spark, sf001, "payment_rows")
    docs_held = read_table(spark, sf001, "payment_docs")
    feed_in(files, folder, 2)
    streams.stream_payments(spark, stream_of(spark, folder, "payments"), rows_held, docs_held, out, ck, RUN)
    drop_last_commit(f"{ck}/batches")
    drop_last_commit(f"{ck}/keys")
    feed_in(files, folder, 4)
    got = streams.stream_payments(spark, stream_of(spark, folder, "payments"), rows_held, docs_held,
                                  out, ck, RUN)
    batch = jobs.process_payments(spark, sf001, out_dir=str(tmp_path / "batch"))
    fixed = ["seq", "payment_id", "route", "topic", "route_status", "published", "store"]
    assert rows_of([tuple(r) for r in got.select(*fixed).collect()]) == \
        rows_of([tuple(r) for r in batch.select(*fixed).collect()])
    stored = got.filter("stored AND store IN ('postgres', 'mongodb')").groupBy("store", "payment_id").count()
    assert stored.filter("count > 1").count() == 0
    held = {("postgres", r.payment_id) for r in rows_held.collect()} | \
        {("mongodb", r.payment_id) for r in docs_held.collect()}
    candidates = {(r.store, r.payment_id) for r in
                  batch.filter("store IN ('postgres', 'mongodb') AND store_error IS DISTINCT FROM 'constraint'")
                  .collect()} - held
    assert {(r.store, r.payment_id) for r in stored.collect()} == candidates
    relational = spark.read.parquet(f"{out}/stores/payment_rows")
    assert relational.count() == relational.select("payment_id").distinct().count()
    kv = streams.key_value_state(spark, out).collect()
    last = {}
    for r in batch.filter("store = 'redis'").collect():
        last[r.payment_id] = max(last.get(r.payment_id, -1), r.seq)
    assert {r.key[len("payment:"):]: r.seq for r in kv} == last


def test_later_batches_read_no_earlier_keys(spark, sf0001, tmp_path):
    """The keyed stream reads each offered id once, those held before the stream included."""
    files = split_table(spark, sf0001, "payments", tmp_path, parts=6)
    folder, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    held = [read_table(spark, sf0001, t) for t in ("payment_rows", "payment_docs")]
    for upto in (1, 3, 6):
        feed_in(files, folder, upto)
        streams.stream_payments(spark, stream_of(spark, folder, "payments"), *held, out, ck, RUN)
    read = [json.loads(line)["path"] for log in glob.glob(f"{ck}/keys/sources/0/[0-9]*") for line in open(log).read().splitlines()[1:]]
    assert len(read) == len(set(read))
    offered = spark.read.parquet(f"{out}/keys/offered")
    assert {f"batch={r.batch}" for r in offered.select("batch").distinct().collect()} <= {os.path.basename(os.path.dirname(p)) for p in read}


def test_key_value_stream_matches_batch_for_any_split(spark, sf0001, tmp_path):
    files = split_table(spark, sf0001, "payments", tmp_path, parts=9)[::-1]  # the newest payments come first
    folder, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    log = read_table(spark, sf0001, "kv_entries")
    feed_in(files, folder, 4)
    streams.stream_key_value_state(spark, stream_of(spark, folder, "payments"), log, out, ck, RUN)
    drop_last_commit(ck)
    feed_in(files, folder, 9)
    got = streams.stream_key_value_state(spark, stream_of(spark, folder, "payments"), log, out, ck, RUN)
    batch = jobs.store_key_value(spark, sf0001, out_dir=str(tmp_path / "batch"))
    assert got.columns == batch.columns
    assert rows_of([tuple(r) for r in got.collect()]) == rows_of([tuple(r) for r in batch.collect()])


def test_payment_progress_follows_both_logs(spark, sf001, tmp_path):
    folders = {}
    files = {t: split_table(spark, sf001, t, tmp_path, parts=3) for t in ("routing_log", "storage_log")}
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run(upto):
        for t, some in files.items():
            folders[t] = str(tmp_path / f"in-{t}")
            feed_in(some, folders[t], upto[t])
        return streams.stream_payment_progress(spark, *(stream_of(spark, folders[t], t) for t in files), out, ck)

    early = {r.payment_id: r.state for r in run({"routing_log": 2, "storage_log": 1}).collect()}
    drop_last_commit(ck)
    got = {r.payment_id: r for r in run({"routing_log": 3, "storage_log": 3}).collect()}
    routed, written = (read_table(spark, sf001, t).collect() for t in files)
    totals = {r.payment_id: r.total_ms for r in jobs.build_timings_from_logs(spark, sf001).collect()}
    refused, failed = {r.payment_id for r in routed if r.route_status == "error"}, {r.payment_id for r in written if r.error is not None}
    assert got.keys() == {r.payment_id for r in routed + written}
    last = {}
    for r in routed + written:
        last[r.payment_id] = max(t for t in (r.started_at, r.ended_at, last.get(r.payment_id)) if t)
    for payment, r in got.items():
        state = "completed" if payment in totals else "routing_failed" if payment in refused else "storage_failed" if payment in failed else "open"
        assert (r.state, r.last_seen) == (state, last[payment])
        assert r.total_ms == totals.get(payment)
    assert any(state == "open" and got[payment].state == "completed" for payment, state in early.items())


def test_feed_goes_through_the_whole_system(spark, sf001, tmp_path):
    files = split_table(spark, sf001, "payment_feed", tmp_path, parts=3)
    folder, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    held = [read_table(spark, sf001, t) for t in ("payment_rows", "payment_docs", "kv_entries")]
    for upto in (2, 3):
        feed_in(files, folder, upto)
        got = streams.process_payment_feed(spark, stream_of(spark, folder, "payment_feed"), *held, out, ck, RUN)
        if upto == 2:
            drop_last_commit(f"{ck}/batches")
    got = got.collect()
    checked = {r.seq: r for r in jobs.ingest_payment_feed(spark, sf001, out_dir=str(tmp_path / "batch")).collect()}
    assert len(got) == len(checked) and {r.seq: (r.payment_id, r.errors) for r in got} == {s: (r.payment_id, r.errors) for s, r in checked.items()}
    assert all(r.route is r.store is r.stored is None for r in got if r.errors)
    valid = [r for r in got if not r.errors]
    taken = {("postgres", r.payment_id) for r in held[0].collect()} | {("mongodb", r.payment_id) for r in held[1].collect()}
    first = [(r.store, r.payment_id) for r in valid if r.stored and r.store != "redis"]
    assert len(first) == len(set(first)) and not taken & set(first)
    assert {(r.store, r.payment_id) for r in valid if r.store_error == "duplicate"} <= taken | set(first)
    assert all(r.stored for r in valid if r.store == "redis")
    layout = [spark.read.parquet(f"{out}/stores/{t}").count() for t in ("payment_rows", "payment_docs", "kv_entries")]
    assert layout == [sum(r.stored and r.store == s for r in valid) for s in ("postgres", "mongodb", "redis")]
    assert spark.read.parquet(f"{out}/topics").count() == sum(r.topic is not None for r in valid)
