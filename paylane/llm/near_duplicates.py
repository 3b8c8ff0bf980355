"""Near-duplicate documents by MinHash sketches, banding, verification and connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylane.llm.components import connected_components
from paylane.llm.words import common, shingles
from paylane.session import TEXT_BATCHES, Staging, settings

#: A sketch keeps one byte of each of MINIMA minima, at most the first BANDED of them in bands. Two
#: documents as similar as asked for share no band with a probability of at most MISS. All minima
#: serve to verify candidates.
MINIMA, BANDED, MISS = 480, 400, 3e-6
#: Candidates whose sketches agree less than the threshold minus this margin are refuted unread.
#: It is over five standard deviations of the estimate.
MARGIN = 0.09
#: Expected documents of one bucket that are compared with one another in one task.
BLOCK = 256

#: Let Spark filter a join's large side by a Bloom filter (of eight megabytes at most) at any size.
_FILTER_TEXTS = {"spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
                 "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
                 "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g"}


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, percent: int = 80, width: int = 5,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose word shingles overlap by at least ``percent`` of their union.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (distinct shingles), ``component_id``
    (smallest id reachable over links, itself included) and ``kept`` (the id equals it). Other
    columns of ``docs`` are not read. Null or wordless texts link with nothing. Rows that repeat an
    id are one document with several texts. Rows without an id get a null component and are kept.

    1. Each text becomes a shingle count, a digest of its set and a sketch of universal hash minima.
    2. Equal sets are linked to their smallest id; only that document goes on.
    3. Documents that agree on a band of the sketch form a bucket. Each is compared with the
       bucket's smallest id: first the sketches, then the full shingle sets.
    4. Components of these links leave few buckets with documents of different components. There,
       documents are dealt into blocks, and pairs of blocks compare the sketches of documents that
       aren't connected yet. Candidates are confirmed on full sets and join the links.

    So a bucket of any size costs one comparison per document, plus those between its parts that
    the first links leave apart, and no link between components is missed within a bucket.
    """
    staging = Staging(spark, "near_duplicates")
    bands, rows = _banding(percent)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    with settings(spark, TEXT_BATCHES):
        sketches = staging.table("sketches", docs.mapInArrow(
            lambda batches: _sketch(batches, width), "id long, n_shingles long, digest binary, sketch binary"))
    usable = sketches.where("id is not null and n_shingles > 0")
    # Only sets that several documents have; staged, a short list is broadcast and no large group meets in one task.
    repeated = staging.table("repeated", usable.groupBy("digest").agg(
        F.min("id").alias("first"), F.max("id").alias("last")).where("first <> last").drop("last"))
    copies = usable.select("id", "digest").join(repeated, "digest").where("id <> first")
    distinct = staging.table("distinct", usable.join(repeated, "digest", "left").where("first is null or id = first").select(
        "id", "n_shingles", "sketch"))

    banded = distinct.select("id", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band"), "sketch").select(
        "id", "band", F.expr(f"substring(sketch, band * {rows} + 1, {rows})").alias("key"))
    hubs = banded.groupBy("band", "key").agg(F.min("id").alias("hub"), F.max("id").alias("last"),
                                             F.count("*").alias("size")).where("hub <> last").drop("last")
    buckets = staging.table("buckets", banded.join(hubs, ["band", "key"]))
    # Whole texts of the documents that share a bucket. A Bloom filter of their ids keeps most
    # other texts out of the join's shuffle.
    shared = staging.table("shared", buckets.select("id").distinct())
    with settings(spark, _FILTER_TEXTS):
        texts = staging.table("texts", docs.join(shared.where("id is not null and id > -9223372036854775808"), "id", "left_semi"))

    tried = staging.table("tried", _alike(
        buckets.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct(),
        distinct, percent))
    links = staging.table("links", _confirmed(tried, texts, percent, width))
    equal = copies.select(F.col("first").alias("a"), F.col("id").alias("b"))
    groups = connected_components(staging, links.union(equal), "first")

    apart = staging.table("apart", _apart(buckets, groups, distinct, percent).join(tried, ["a", "b"], "left_anti"))
    more = staging.table("more", _confirmed(apart, texts, percent, width))
    joined = groups.select(F.col("component").alias("a"), F.col("node").alias("b"))
    groups = connected_components(staging, joined.union(more), "all")
    staging.drop("repeated", "distinct", "buckets", "shared", "texts", "tried", "links", "apart", "more")

    component = F.coalesce("component", "id")
    return sketches.select("id", "n_shingles").join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def _banding(percent: int) -> tuple[int, int]:
    """Bands and rows per band for a similarity: the longest, most selective bands that miss few enough pairs."""
    similarity = min(percent, 99) / 100
    fits = [(math.ceil(math.log(MISS) / math.log1p(-similarity ** rows)), rows) for rows in range(1, 33)]
    return max((f for f in fits if f[0] * f[1] <= BANDED), key=lambda f: f[1], default=(MINIMA, 1))


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    import xxhash

    draw = np.random.default_rng(20)
    a = draw.integers(0, 2**32, (MINIMA, 1), np.uint32) | np.uint32(1)
    b = draw.integers(0, 2**32, (MINIMA, 1), np.uint32)
    for batch in batches:
        rows = []
        for text in batch["text"]:
            found = shingles(text.as_py(), width)
            low = np.full(len(a), 2**32 - 1, np.uint32)
            short = found.astype(np.uint32)
            for i in range(0, len(short), 2048):
                np.minimum(low, (short[i:i + 2048] * a + b).min(axis=1), out=low)
            rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()),
                         ((low * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()))
        count, digest, sketch = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(count, pa.int64()), pa.array(digest, pa.binary()), pa.array(sketch, pa.binary())],
            ["id", "n_shingles", "digest", "sketch"])


def _least_agreement(percent: int) -> int:
    """Equal bytes of two sketches below which the pair's similarity is surely under the threshold."""
    return int((percent / 100 - MARGIN) * MINIMA)


def _alike(pairs: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` whose sizes and sketches allow the wanted similarity."""
    def side(name: str) -> DataFrame:
        return distinct.select(F.col("id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                               F.col("sketch").alias(f"sketch_{name}"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, MINIMA)
                        for c in ("sketch_a", "sketch_b"))
            yield batch.select(["a", "b"]).filter(pa.array((one == two).sum(axis=1) >= _least_agreement(percent)))

    sized = pairs.join(side("b"), "b").join(side("a"), "a").where(
        f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
    return sized.select("a", "b", "sketch_a", "sketch_b").mapInArrow(check, "a long, b long")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int, width: int) -> DataFrame:
    """Pairs whose full shingle sets overlap enough."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(64)(lambda text: shingles(text, width))
        for batch in batches:
            held = []
            for one, two in zip(batch["text_a"], batch["text_b"]):
                a, b = known(one.as_py()), known(two.as_py())
                both = common(a, b)
                held.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(held, pa.bool_()))

    def side(name: str) -> DataFrame:
        return texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))

    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b").mapInArrow(
        check, "a long, b long")


def _apart(buckets: DataFrame, groups: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """Pairs of alike sketches that share a bucket but no component yet.

    Documents of a bucket's largest component have nothing to find among themselves. So only the others
    visit the whole bucket, block by block: one outsider costs one comparison per document.
    """
    least = _least_agreement(percent)
    bands, width = _banding(percent)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for band, cell in zip(batch["band"].to_pylist(), batch["members"]):
                rows = cell.as_py()
                ids, parts, sizes, visits, outside = (np.array([r[k] for r in rows]) for k in ("id", "part", "n", "visits", "outside"))
                bytes_ = np.frombuffer(b"".join(r["sketch"] for r in rows), np.uint8).reshape(len(rows), -1)
                keys = bytes_[:, :bands * width].reshape(len(rows), bands, width)
                for i in np.flatnonzero(visits):
                    # Two outsiders visit one another; the pair counts once.
                    open_ = ~visits & (parts != parts[i]) & (~outside | (ids > ids[i]))
                    open_ &= 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
                    at = np.flatnonzero(open_)
                    at = at[(bytes_[at] == bytes_[i]).sum(axis=1) >= least]
                    # A pair may share many buckets; the first of them reports it.
                    at = at[(keys[at] == keys[i]).all(axis=2).argmax(axis=1) == band]
                    a.append(np.minimum(ids[at], ids[i]))
                    b.append(np.maximum(ids[at], ids[i]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x or [[]]).astype(np.int64)) for x in (a, b)], ["a", "b"])

    members = buckets.join(groups, F.col("id") == F.col("node"), "left").select(
        "band", "key", "size", "id", F.coalesce("component", "id").alias("part"))
    parts = members.groupBy("band", "key", "size", "part").agg(F.count("*").alias("held"))
    split = parts.groupBy("band", "key", "size").agg(F.max(F.struct("held", "part")).alias("most")).where("most.held < size").select(
        "band", "key", F.col("most.part").alias("main"), F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"),
        F.ceil((F.col("size") - F.col("most.held")) / BLOCK).cast("int").alias("visitors"))
    left = members.join(split, ["band", "key"]).withColumn("outside", F.col("part") != F.col("main"))

    def dealt(rows: DataFrame, visits: bool) -> DataFrame:
        own, other = ("visitors", "blocks") if visits else ("blocks", "visitors")
        places = [F.pmod(F.xxhash64("id"), own).cast("int").alias("i"), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias("j")]
        i, j = ("j", "i") if visits else ("i", "j")
        return rows.select("band", "key", "id", "part", "outside", F.lit(visits).alias("visits"), *places).select(
            "band", "key", "id", "part", "outside", "visits", F.col(i).alias("block"), F.col(j).alias("visitor"))

    cells = dealt(left, False).union(dealt(left.where("outside"), True)).join(
        distinct.select("id", F.col("n_shingles").alias("n"), "sketch"), "id")
    return cells.groupBy("band", "key", "block", "visitor").agg(
        F.collect_list(F.struct("id", "part", "n", "visits", "outside", "sketch")).alias("members")).select(
        "band", "members").mapInArrow(check, "a long, b long")
