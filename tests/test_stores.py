"""Store key rules: first write wins, last write wins, limits and dispatch."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

from test_routing import payments

from paylane.operators import contents, stores
from paylane.plans import jobs, processing
from paylane.sources import exports
from paylane.sources.tables import TABLE_SCHEMAS

RUN = dt.datetime(2026, 3, 9)


def empty(spark, name):
    return spark.createDataFrame([], TABLE_SCHEMAS[name])


def test_insert_unique_first_wins_and_copies(spark):
    base = {"type": "CARD", "amount": 1.0}
    df = payments(spark, [
        {**base, "payment_id": "A", "seq": 5}, {**base, "payment_id": "A", "seq": 3},
        {**base, "payment_id": "B", "seq": 7}, {**base, "payment_id": "B", "seq": 7},
        {**base, "payment_id": "S", "seq": 1}, {**base, "payment_id": None, "seq": 9}])
    stored = spark.createDataFrame([("S",)], "payment_id string")
    got = sorted((r.payment_id or "", r.seq, r.accepted, r.reason)
                 for r in stores.insert_unique(df, stored).collect())
    assert got == [("", 9, False, "null"), ("A", 3, True, None), ("A", 5, False, "duplicate"),
                   ("B", 7, False, "duplicate"), ("B", 7, True, None), ("S", 1, False, "stored")]


def test_relational_limits_and_defaults(spark):
    base = {"type": "WIRE", "currency": "USD", "database": "postgres"}
    df = payments(spark, [
        {**base, "amount": 0.0001, "payment_id": "a"},
        {**base, "amount": 1e18, "payment_id": "b"},
        {**base, "amount": 5.0, "payment_id": "c", "currency": "X" * 11},
        {**base, "amount": 1.005, "payment_id": "d", "status": None, "created_at": None},
        {**base, "amount": float("nan"), "payment_id": "e"},
        {**base, "amount": 5.0, "payment_id": "f", "database": "other"},
        {**base, "amount": 5.0, "payment_id": "g", "database": "redis"},
    ])
    got = {r.payment_id: r for r in stores.store_relational(df, empty(spark, "payment_rows"), RUN).collect()}
    assert got["a"].accepted and str(got["a"].amount) == "0.00"
    assert got["b"].reason == "constraint" and got["c"].reason == "constraint" and got["e"].reason == "constraint"
    assert got["d"].status == "pending" and got["d"].created_at == RUN and str(got["d"].amount) == "1.01"
    assert got["f"].accepted and "g" not in got


def test_relational_data_leaves_out_card_secrets(spark):
    # A made-up card number and CVV for the test.
    df = payments(spark, [{"type": "CARD", "amount": 2.0, "currency": "USD", "card_number": "4" * 16,
                           "cvv": "123", "card_holder": "H", "expiry_month": 1}])
    import json
    row = stores.store_relational(df, empty(spark, "payment_rows"), RUN).first()
    data = json.loads(row.data)
    assert data == {"card_holder": "H", "expiry_month": 1}


def test_upsert_latest_last_write_wins(spark):
    log = spark.createDataFrame(
        [("k", "v1", 1, None), ("k", "v3", 3, None), ("k", "v2", 2, None), ("K", "x", 0, None)],
        TABLE_SCHEMAS["kv_entries"])
    got = {r.key: (r.value, r.seq) for r in stores.upsert_latest(log).collect()}
    assert got == {"k": ("v3", 3), "K": ("x", 0)}


def test_key_value_new_writes_follow_old(spark):
    log = spark.createDataFrame([("payment:a", "old", 100, None)], TABLE_SCHEMAS["kv_entries"])
    df = payments(spark, [{"type": "CARD", "payment_id": "a", "seq": 1, "database": "redis"},
                          {"type": "CARD", "payment_id": "b", "seq": 2, "database": "redis"}])
    got = {r.key: (r.source, r.seq) for r in stores.store_key_value(log, stores.key_value_writes(df)).collect()}
    assert got == {"payment:a": ("new", 1), "payment:b": ("new", 2)}


def test_dispatch_is_exact(spark):
    df = payments(spark, [{"database": d} for d in ["mongodb", "redis", "Postgres", "redis ", None, "other"]])
    got = [r.store for r in stores.store_dispatch(df).orderBy("seq").collect()]
    assert got == ["mongodb", "redis", "postgres", "postgres", "postgres", "postgres"]


def test_process_two_loads_keep_ids_unique(spark, tmp_path):
    base = {"type": "CARD", "amount": 1.0, "currency": "USD"}
    first = payments(spark, [{**base, "payment_id": "A", "seq": 1, "database": "postgres"},
                             {**base, "payment_id": "A", "seq": 2, "database": "mongodb"},
                             {**base, "payment_id": "A", "seq": 3, "database": "postgres"},
                             {**base, "payment_id": "K", "seq": 4, "database": "redis"},
                             {**base, "payment_id": "K", "seq": 5, "database": "redis"}])
    layout = stores.StoreLayout(str(tmp_path / "stores"))
    processing.empty_stores(spark, layout)
    out1 = processing.process_payments(spark, first, processing.read_store(spark, layout.relational, "payment_rows"),
                                       processing.read_store(spark, layout.documents, "payment_docs"),
                                       str(tmp_path / "run1"), RUN, layout).collect()
    got = {r.seq: (r.store, r.stored, r.store_error) for r in out1}
    assert got == {1: ("postgres", True, None), 2: ("mongodb", True, None), 3: ("postgres", False, "duplicate"),
                   4: ("redis", True, None), 5: ("redis", True, None)}
    second = payments(spark, [{**base, "payment_id": "A", "seq": 10, "database": "postgres"},
                              {**base, "payment_id": "B", "seq": 11, "database": "postgres"}])
    out2 = processing.process_payments(spark, second, processing.read_store(spark, layout.relational, "payment_rows"),
                                       processing.read_store(spark, layout.documents, "payment_docs"),
                                       str(tmp_path / "run2"), RUN, layout).collect()
    got = {r.seq: (r.stored, r.store_error) for r in out2}
    assert got == {10: (False, "duplicate"), 11: (True, None)}
    assert processing.read_store(spark, layout.relational, "payment_rows").count() == 2
    state = stores.upsert_latest(processing.read_store(spark, layout.key_value, "kv_entries")).collect()
    assert [(r.key, r.seq) for r in state] == [("payment:K", 5)]


def test_key_value_log_resolves_to_the_returned_state(spark, sf0001, tmp_path):
    state = {r.key: r.value for r in jobs.store_key_value(spark, sf0001, out_dir=str(tmp_path)).collect()}
    columns = ["key", "value", "seq", "written_at"]
    old = spark.read.parquet(f"{sf0001}/kv_entries.parquet").select(columns)
    log = old.union(spark.read.parquet(stores.StoreLayout(str(tmp_path)).key_value).select(columns))
    assert {r.key: r.value for r in stores.upsert_latest(log).collect()} == state


def test_replication_writes_whole_payments_to_every_store(spark, sf0001, tmp_path):
    new = {(r.store, r.payment_id): r.seq for r in jobs.store_replicate(spark, sf0001, out_dir=str(tmp_path)).collect()}
    layout = stores.StoreLayout(f"{tmp_path}/stores")
    given = {}
    for r in spark.read.parquet(f"{sf0001}/payments.parquet").collect():
        given[r.payment_id, r.seq] = r
    held = {"postgres": {r.payment_id: (r.type, r.currency) for r in spark.read.parquet(layout.relational).collect()}}
    for store, path, column in (("mongodb", layout.documents, "doc"), ("redis", layout.key_value, "value")):
        parsed = [json.loads(r[column]) for r in spark.read.parquet(path).collect()]
        held[store] = {p["payment_id"]: (p["type"], p["currency"]) for p in parsed}
    assert {(s, i) for s, ids in held.items() for i in ids} == set(new)
    for (store, i), seq in new.items():
        assert held[store][i] == (given[i, seq].type, given[i, seq].currency)


def test_replication_shuffles_whole_payments_once(spark):
    # Made-up payments: the first row of A lacks a currency, B and C are held already.
    rows = [("A", 1, None), ("A", 2, "USD"), ("B", 3, "USD"), ("C", 4, "USD"), ("A", 5, "EUR"), ("D", 6, None)]
    given = payments(spark, [{"payment_id": i, "seq": s, "currency": c, "type": "ACH", "amount": 1.0} for i, s, c in rows])
    held_rows, held_docs = (spark.createDataFrame([(i,)], "payment_id string") for i in ("B", "C"))
    kept = stores.replicate(given, RUN, held_rows, held_docs)
    got = {(r.store, r.payment_id): (r.seq, json.loads(r.document)["currency"]) for r in stores.entries(kept).collect()}
    assert got == {("postgres", "A"): (2, "USD"), ("postgres", "C"): (4, "USD"), ("mongodb", "A"): (1, None), ("mongodb", "B"): (3, "USD"),
                   ("mongodb", "D"): (6, None), ("redis", "A"): (5, "EUR"), ("redis", "B"): (3, "USD"), ("redis", "C"): (4, "USD"), ("redis", "D"): (6, None)}
    plan = kept._jdf.queryExecution().executedPlan().toString().split("\n")
    assert sum("Exchange" in line and "metadata#" in below for line, below in zip(plan, plan[1:])) == 1
    # Ids are grouped once; which stores keep a row needs no second grouping.
    assert sum("HashAggregate" in line for line in plan) == 2 and "ObjectHashAggregate" not in "".join(plan)


def test_comparison_groups_only_rows_that_may_differ(spark, tmp_path):
    # Made-up payments: E is refused by the relational store, N lacks a status, R is rounded, T comes twice, W is sent anew.
    rows = [("A", 1, 1.5, "new"), ("E", 2, math.nan, "new"), ("N", 3, 2.0, None), ("R", 4, 0.125, "new"), ("T", 5, 3.0, "new"), ("T", 5, 3.0, "new"),
            ("W", 6, 4.0, "new"), ("W", 7, 5.0, "new"), ("Z", 8, -0.0, "new"), (None, 9, 0.125, "new")]
    given = payments(spark, [{"payment_id": i, "seq": s, "amount": a, "status": state, "currency": "USD", "type": "ACH"} for i, s, a, state in rows])
    compared = contents.compare_store_contents(stores.entries(stores.replicate(given, RUN)))
    assert {r.payment_id: (r.in_relational, r.differing) for r in compared.collect()} == {
        "E": (False, []), "N": (True, ["status"]), "R": (True, ["amount"]), "W": (True, ["amount"])}
    given.write.parquet(f"{tmp_path}/payments.parquet")
    plan = jobs.compare_store_contents(spark, str(tmp_path), out_dir=f"{tmp_path}/out")._jdf.queryExecution().executedPlan().toString().split("\n")
    explode = next(i for i, line in enumerate(plan) if "Generate explode" in line)
    assert any("Filter" in line and "size(stores" in line for line in plan[explode:])
    assert set(spark.read.parquet(f"{tmp_path}/out/kept").columns) == {*stores.REPLICA_COLUMNS, "amount", "status"}


def test_documents_hold_the_first_write_of_each_id(spark, sf0001, tmp_path):
    got = jobs.store_documents(spark, sf0001, out_dir=str(tmp_path)).collect()
    stored = {r.payment_id for r in spark.read.parquet(f"{sf0001}/payment_docs.parquet").collect()}
    first: dict = {}
    for r in spark.read.parquet(f"{sf0001}/payments.parquet").where("database = 'mongodb'").collect():
        first[r.payment_id] = min(r.seq, first.get(r.payment_id, r.seq))
    accepted = {r.payment_id: r.seq for r in got if r.accepted}
    assert accepted == {i: s for i, s in first.items() if i not in stored}
    assert all(json.loads(r.doc)["payment_id"] == r.payment_id for r in got)


def test_exports_keep_spaces_and_name_one_file(spark, tmp_path):
    rows = spark.createDataFrame([("ach ", " card", "other", 1.0, None, 2.0), ("", None, 'a "b", \\"c', None, 0.1, 1e-300),
                                  ("two\nlines", "and\r\nmore", "\\", 1.5, 2.5, None)], exports.TIMING_CSV_SCHEMA)
    path = exports.write_timings_csv(rows.repartition(3), str(tmp_path), "s")
    assert os.path.isfile(path)
    assert sorted(exports.read_timings_csv(spark, path).collect(), key=str) == sorted(rows.collect(), key=str)
    t = spark.createDataFrame([("ACH", "r", "postgres", 1.0, 2.0, 3.0)],
                              "payment_type string, route string, database string, db_ms double, router_ms double, total_ms double")
    document = exports.write_stats_json(t, str(tmp_path), "s")
    with open(document, encoding="utf-8") as f:
        assert json.load(f)["summary"]["total_payments"] == 1


def test_reload_empties_the_stores_it_counted(spark, sf001, tmp_path):
    from paylane.plans import jobs
    from paylane.sources.tables import read_table
    got = {r.store: (r.rows_before, r.rows_after) for r in jobs.store_reload(spark, sf001, str(tmp_path)).collect()}
    assert got == {"postgres": (read_table(spark, sf001, "payment_rows").count(), 0),
                   "mongodb": (read_table(spark, sf001, "payment_docs").count(), 0),
                   "redis": (read_table(spark, sf001, "kv_entries").select("key").distinct().count(), 0)}
    layout = stores.StoreLayout(str(tmp_path / "stores"))
    for path, name in ((layout.relational, "payment_rows"), (layout.documents, "payment_docs"), (layout.key_value, "kv_entries")):
        left = spark.read.parquet(path)
        assert left.count() == 0 and left.columns == read_table(spark, sf001, name).columns
