"""Bucketed stores: the same outcomes as a plain folder, without moving stored ids."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from paylane.operators import stores
from paylane.plans import jobs, processing
from paylane.session import settings
from paylane.sources.bucketed import BucketedStore
from paylane.sources.tables import read_table

RUN = dt.datetime(2026, 3, 9)
OUTCOME = ["seq", "payment_id", "amount", "accepted", "reason"]


def outcomes(df):
    return sorted(map(repr, df.select(*OUTCOME).collect()))


def new_store(path, buckets=8):
    return BucketedStore(f"test_{uuid.uuid4().hex}", str(path), buckets)


def test_outcomes_equal_those_of_a_plain_store(spark, sf0001, odd_dir, tmp_path):
    for name in (sf0001, odd_dir):
        got = jobs.store_bucketed(spark, name, RUN, str(tmp_path / uuid.uuid4().hex))
        assert outcomes(got) == outcomes(jobs.store_relational(spark, name, RUN, str(tmp_path / uuid.uuid4().hex)))


def test_insert_shuffles_only_the_new_payments(spark, sf0001, tmp_path):
    store = new_store(tmp_path / "rows")
    store.create(read_table(spark, sf0001, "payment_rows"))
    payments = read_table(spark, sf0001, "payments")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}):
        plan = stores.insert_unique(payments, store.read(spark))._jdf.queryExecution().executedPlan().toString()
    # The tree prints a node's inputs below it, further in: no exchange may stand above the store's scan.
    lines = plan.split("\n")
    at = next(i for i, line in enumerate(lines) if "FileScan" in line and store.name in line)
    depth = len(lines[at]) - len(lines[at].lstrip(" :+-"))
    above = []
    for line in reversed(lines[:at]):
        here = len(line) - len(line.lstrip(" :+-"))
        if here < depth:
            above.append(line)
            depth = here
    assert "Bucketed: true" in lines[at]
    assert any("SortMergeJoin" in line for line in above)
    below_join = above[:next(i for i, line in enumerate(above) if "Join" in line)]
    assert not any("Exchange" in line for line in below_join)


def test_batches_add_up_and_a_repeated_batch_adds_nothing(spark, sf0001, tmp_path):
    payments = read_table(spark, sf0001, "payments")
    early, late = payments.where("seq % 2 = 0"), payments.where("seq % 2 = 1")
    store = new_store(tmp_path / "rows", buckets=3)
    store.create(read_table(spark, sf0001, "payment_rows").limit(0))
    taken = [processing.insert_batch(store, part, RUN, str(tmp_path / f"out{i}")).where("accepted").count()
             for i, part in enumerate((early, late, early))]
    held = store.read(spark)
    assert taken[0] > 0 and taken[1] > 0 and taken[2] == 0
    assert held.count() == sum(taken) == held.select("payment_id").distinct().count()


def test_store_of_an_earlier_session_is_attached(spark, sf0001, tmp_path):
    made = new_store(tmp_path / "rows")
    made.create(read_table(spark, sf0001, "payment_rows"))
    later = new_store(made.path)
    later.attach(spark, made.read(spark).schema)
    assert later.read(spark).count() == made.read(spark).count() > 0
    row = made.read(spark).limit(1).withColumn("payment_id", F.lit("only-in-this-test"))
    later.append(row)
    assert later.read(spark).where("payment_id = 'only-in-this-test'").count() == 1
