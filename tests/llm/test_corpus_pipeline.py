"""The corpus pipeline: every stage on odd rows, and the whole on the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from odd_documents import prose, rows
from pyspark.sql import functions as F

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_the_columns_and_survive_odd_rows(spark, tmp_path):
    docs = spark.createDataFrame([r[:5] for r in rows()], COLUMNS)
    for frame in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, frame, str(tmp_path))
            result.collect()
            if name != "sequence_packing":
                assert result.columns == docs.columns


def test_pipeline_packs_what_the_stages_keep(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    given = {r.doc_id for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id").collect()}
    assert ids and ids < given


def test_repeated_rows_stay_once(spark, tmp_path):
    rows = [(1, "one text", "en", "a", 8)] * 3 + [(1, "another text of it", "en", "a", 18)] + [(None, "no id", "en", "b", 5)] * 2
    got = corpus_pipeline.near_deduplication(spark, spark.createDataFrame(rows, COLUMNS), str(tmp_path))
    assert sorted(r.text for r in got.collect()) == ["another text of it", "no id", "one text"]


def test_an_id_with_two_texts_keeps_both(spark, tmp_path):
    # Made-up documents: the second text of id 2 is a copy of document 1.
    copy = prose(1, 40)
    rows = [(1, copy, "en", "a", 9), (2, copy, "en", "a", 9), (2, prose(2, 40), "en", "a", 9), (3, copy, "en", "a", 9)]
    got = corpus_pipeline.near_deduplication(spark, spark.createDataFrame(rows, COLUMNS), str(tmp_path))
    assert sorted((r.doc_id, r.text) for r in got.collect()) == sorted([(1, copy), (2, copy), (2, prose(2, 40))])


def test_columns_may_have_any_name(spark, tmp_path):
    docs = spark.createDataFrame([r[:5] for r in rows()], COLUMNS)
    for name in ("repeated_id", "text_hash", "count", "k0", "cell_source", "spread_places", "gone", "topic"):
        docs = docs.withColumn(name, F.lit("x"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name
