"""Hard negatives against a full sort of all scores."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from paylane.llm import hard_negatives
from paylane.llm.hard_negatives import PackedBlock, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, row string"


def expected(rows, positives=5, negatives=5):
    usable = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label, _ in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for at, (anchor, label, vector) in enumerate(usable):
        if anchor % 10:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for n, (i, other, v) in enumerate(usable) if n != at and len(v) == len(vector))
        for top, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            near = [r for r in ranked if r[2] != label and 80 * -top <= 100 * -r[0] <= 100 * -top][:negatives]
            found += [(anchor, positive, rank + 1, i, -top, -score) for rank, (score, i, _) in enumerate(near)]
    return sorted(found)


def made_up(count=400):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(4, 8))
    vectors = centres[draw.integers(0, 4, count)] + draw.normal(size=(count, 8)) * 0.3
    rows = [(i, [float(x) for x in v], int(draw.integers(0, 3)), "x") for i, v in enumerate(vectors)]
    rows += [(1000 + i, rows[i][1], rows[i][2], "x") for i in range(30)]  # equal vectors: ties go to the smaller id
    return rows + [(2000, None, 1, "x"), (2010, [1.0, float("nan")], 1, "x"), (2020, [1.0, None], 1, "x"), (2030, [1.0] * 8, None, "x"),
                   (2040, [float("inf")] * 8, 1, "x"), (2050, [0.5, 0.5], 1, "x"), (2051, [0.5, 0.4], 1, "x"), (2052, [0.5, 0.3], 2, "x"), (2060, [], 1, "x")]


def mined(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    return sorted(tuple(r) for r in mine_hard_negatives(spark, table, F.col("vec_id") % 10 == 0).collect())


def test_matches_full_sort(spark):
    rows = made_up()
    found = mined(spark, rows)
    assert found == expected(rows) and len(found) > 500


def test_many_small_blocks_give_the_same(spark, monkeypatch):
    rows = made_up(120)
    monkeypatch.setattr(hard_negatives, "BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 3)
    assert mined(spark, rows) == expected(rows)


def test_packed_products_are_exact():
    draw = np.random.default_rng(4)
    for largest in (1, 300, 2**24):
        vectors, anchor = (draw.integers(-largest, largest + 1, size) for size in ((16, 500), 16))
        block = PackedBlock(vectors.astype(np.int32), largest)
        assert block.scores(anchor.tolist()).tolist() == (anchor @ vectors).tolist()


def test_empty_table_and_lone_rows(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(10, [1.0], 1, "x")]) == []
