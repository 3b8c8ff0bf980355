"""All pairs of near-equal vectors by dual traversal of cover trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylane.llm.components import connected_components
from paylane.session import Staging

#: Vectors of one block, on average. A task compares two blocks at a time.
BLOCK = 4_096
#: Most regions, and vectors sampled to place their centres. They decide speed only.
REGIONS, SAMPLE = 256, 8_192
#: Covering radii of the levels inside a block, each half of the one above.
RADII = (0.5, 0.25, 0.125)
#: Room for rounding in every bound.
SLACK = 1e-7


def link_vectors(spark: SparkSession, vectors: DataFrame, least_cosine: float = 0.95,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link all vectors whose cosine is at least ``least_cosine``, in double precision.

    Returns one row per row of ``vectors``: the id, ``n_links``, ``component_id`` (smallest id
    reachable over links, itself included) and ``kept`` (the id equals it). Vectors that are null,
    zero or have null or non-finite numbers link with nothing; so do vectors of different lengths
    with each other. Rows that repeat an id count their links each on its own. Rows without an id
    take no part: they have no links and no component, and are kept.

    Unit vectors of cosine c are sqrt(2 - 2c) apart, so links are the pairs within a reach. A cover
    tree holds the vectors: regions around sampled centres, blocks of bounded size in each, and in a
    block nested levels whose radii halve. Pairs of nodes are visited from the top. Centres further
    apart than the reach and both covering radii rule out all pairs below; centres so near that the
    radii can't matter link them all. One task takes one pair of blocks and returns counts per
    vector and the edges of a spanning forest, never the pairs.
    """
    staging = Staging(spark, "vector_links")
    reach = float(np.sqrt(2 - 2 * least_cosine))
    # The norm is written with each vector: inside the division below, Spark would compute it anew for every number.
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    given = staging.table("given", vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).withColumns(
        {"row": F.monotonically_increasing_id(), "norm": norm}))
    usable = given.where("id is not null and size(v) > 0 and norm > 0 and norm < double('Infinity')")
    unit = staging.table("unit", usable.select("id", "row", F.size("v").alias("d"), F.transform("v", lambda x: x / F.col("norm")).alias("v")))

    centres = _centres(unit)
    placed = staging.table("placed", unit.mapInArrow(
        lambda batches: _place(batches, centres), "id long, row long, d int, v array<double>, region int, away double"))
    regions = placed.groupBy("d", "region").agg(F.max("away").alias("radius"), F.count("*").alias("n"))
    blocks = staging.table("blocks", placed.join(regions.select("d", "region", "n"), ["d", "region"]).select(
        "d", "region", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / BLOCK)).alias("part"), "id", "row", "v").groupBy(
        "d", "region", "part").applyInArrow(_block, "block long, d int, region int, centre array<double>, radius double, tree binary"))

    nodes = blocks.select("block", "d", "region", "centre", "radius")
    near = _region_pairs(spark, regions.collect(), centres, reach)  # one row per region, of which there are few
    apart = F.sqrt(F.aggregate(F.zip_with("centre_a", "centre_b", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x))
    pairs = (near.join(_side(nodes, "a"), ["d", "region_a"]).join(_side(nodes, "b"), ["d", "region_b"])
             .where("region_a < region_b or block_a <= block_b")
             .where(apart <= F.col("radius_a") + F.col("radius_b") + reach + SLACK).select("block_a", "block_b"))
    trees = blocks.select("block", "tree")
    both = pairs.join(trees.select(F.col("block").alias("block_a"), F.col("tree").alias("tree_a")), "block_a").join(
        trees.select(F.col("block").alias("block_b"), F.col("tree").alias("tree_b")), "block_b")
    found = staging.table("found", both.select("block_a", "block_b", "tree_a", "tree_b").mapInArrow(
        lambda batches: _compare(batches, least_cosine, reach), "id long, linked long, row long, n long"))

    groups = connected_components(staging, found.where("linked is not null").select(F.col("id").alias("a"), F.col("linked").alias("b")))
    counts = found.where("n > 0").groupBy("row").agg(F.sum("n").alias("n_links"))
    component = F.coalesce("component", "id")
    return given.select("id", "row").join(counts, "row", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def _side(nodes: DataFrame, name: str) -> DataFrame:
    return nodes.select("d", *(F.col(c).alias(f"{c}_{name}") for c in ("region", "block", "centre", "radius")))


def _centres(unit: DataFrame) -> np.ndarray:
    """Sampled vectors that lie more than 1 apart, of the most common length in the sample."""
    total = unit.count()
    sample = [r.v for r in unit.select("v").sample(min(1.0, SAMPLE / max(total, 1)), seed=1).collect()]
    if not sample:
        return np.empty((0, 0))
    length = int(np.bincount([len(v) for v in sample]).argmax())
    points = np.array([v for v in sample if len(v) == length])
    most = min(REGIONS, max(1, total // (4 * BLOCK)))
    chosen = [0]
    away = np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < most and (away > 1).any():
        chosen.append(int(np.argmax(away > 1)))
        away = np.minimum(away, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return points[chosen]


def _place(batches: Iterator[pa.RecordBatch], centres: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The nearest centre's region and its distance; vectors of other lengths have a region of their own."""
    for batch in batches:
        region, away = np.full(len(batch), -1, np.int32), np.full(len(batch), 2.0)
        fits = np.flatnonzero(np.asarray(batch["d"]) == centres.shape[1])
        if len(fits):
            points = np.asarray(batch["v"].take(pa.array(fits)).flatten()).reshape(len(fits), -1)
            cosines = points @ centres.T
            region[fits] = cosines.argmax(axis=1)
            away[fits] = np.linalg.norm(points - centres[region[fits]], axis=1)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(region), pa.array(away)], [*batch.schema.names, "region", "away"])


def _region_pairs(spark: SparkSession, regions: list, centres: np.ndarray, reach: float) -> DataFrame:
    pairs = []
    for a in regions:
        for b in regions:
            if a.d == b.d and a.region <= b.region and (a.region < 0 or b.region < 0 or np.linalg.norm(
                    centres[a.region] - centres[b.region]) <= a.radius + b.radius + reach + SLACK):
                pairs.append((a.d, a.region, b.region))
    return spark.createDataFrame(pairs, "d int, region_a int, region_b int")


def _block(table: pa.Table) -> pa.Table:
    """One row with a block's cover tree, its centre and covering radius."""
    table = table.sort_by([("id", "ascending"), ("row", "ascending")])
    ids, points = np.stack([table["id"], table["row"]]), np.asarray(table["v"].combine_chunks().flatten()).reshape(len(table), -1)
    centre = points[np.argmax(points @ points.mean(axis=0))]
    tree = CoverTree.build(ids, points)
    first = {c: table[c][0].as_py() for c in ("d", "region", "part")}
    block = (first["d"] << 42) + ((first["region"] + 1) << 33) + first["part"]
    return pa.table({"block": pa.array([block], pa.int64()), "d": pa.array([first["d"]], pa.int32()),
                     "region": pa.array([first["region"]], pa.int32()), "centre": [centre],
                     "radius": [float(np.linalg.norm(points - centre, axis=1).max())], "tree": [tree.to_bytes()]})


class CoverTree:
    """Vectors in an order in which the points below every node stand together, with their ids and row numbers.

    Each level lists its nodes' first points (which are their centres, and stay centres further
    down), how many points they hold, and their covering radii.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        self.ids, self.rows, self.points, self.levels = *ids, points, levels

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> CoverTree:
        order, borders, levels = np.arange(len(points)), [0, len(points)], []
        for radius in RADII:
            starts: list[int] = []
            for low, high in zip(borders, borders[1:]):
                own = order[low:high]
                if high - low == 1:
                    starts.append(low)
                    continue
                near = points[own] @ points[own].T >= 1 - radius * radius / 2
                np.fill_diagonal(near, True)
                left, sorted_, at = np.ones(len(own), bool), [], low
                for i in range(len(own)):
                    if left[i]:
                        inside = np.flatnonzero(near[i] & left)
                        left[inside] = False
                        sorted_.append(own[inside])  # i is the least one left, so the centre comes first
                        starts.append(at)
                        at += len(inside)
                order[low:high] = np.concatenate(sorted_)
            borders = [*starts, len(points)]
            levels.append(np.array(starts))
        ids, points = ids[:, order], points[order]
        full = []
        for starts in levels:
            sizes = np.diff([*starts, len(points)])
            away = np.linalg.norm(points - points[np.repeat(starts, sizes)], axis=1)
            full.append((starts, sizes, np.maximum.reduceat(away, starts)))
        return cls(ids, points, full)

    def to_bytes(self) -> bytes:
        sizes = [len(self.ids), self.points.shape[1], *(len(s) for s, _, _ in self.levels)]
        arrays = [np.array(sizes), self.ids, self.rows, self.points, *(a for level in self.levels for a in level)]
        return b"".join(np.ascontiguousarray(a).tobytes() for a in arrays)

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        n, d, *sizes = np.frombuffer(data, np.int64, 2 + len(RADII))
        at = 8 * (2 + len(RADII))

        def take(kind: type, count: int) -> np.ndarray:
            nonlocal at
            at += 8 * count
            return np.frombuffer(data, kind, count, at - 8 * count)

        return cls(take(np.int64, 2 * n).reshape(2, n), take(np.float64, n * d).reshape(n, d),
                   [(take(np.int64, k), take(np.int64, k), take(np.float64, k)) for k in sizes])


def _compare(batches: Iterator[pa.RecordBatch], least_cosine: float, reach: float) -> Iterator[pa.RecordBatch]:
    """Per pair of blocks: links per vector (``n``), and edges (``linked``) that connect what links do."""
    for batch in batches:
        for a, b, tree_a, tree_b in zip(*(batch[c] for c in ("block_a", "block_b", "tree_a", "tree_b"))):
            one = CoverTree.from_bytes(tree_a.as_py())
            two = one if a == b else CoverTree.from_bytes(tree_b.as_py())
            counts, edges = count_links(one, two, least_cosine, reach)
            for values in ((*edges, None, None), *((None, None, *count) for count in counts)):
                size = max(len(v) for v in values if v is not None)
                yield pa.RecordBatch.from_arrays([pa.nulls(size, pa.int64()) if v is None else pa.array(v) for v in values],
                                                 ["id", "linked", "row", "n"])


def count_links(one: CoverTree, two: CoverTree, least_cosine: float, reach: float):
    """Links between two trees, or within one if both are the same object.

    Returns (row numbers, counts) for each tree, and the ends of fewer edges than there are vectors,
    which connect all linked ones.
    """
    same = one is two
    n_one, n_two = np.zeros(len(one.ids), np.int64), np.zeros(len(two.ids), np.int64)
    forest = Forest(len(one.ids) if same else len(one.ids) + len(two.ids))
    shift = 0 if same else len(one.ids)

    def link(rows: np.ndarray, columns: np.ndarray) -> None:
        forest.add(rows, columns + shift)

    def leaves(p: slice, q: slice) -> None:
        linked = one.points[p] @ two.points[q].T >= least_cosine
        if same and p == q:
            np.fill_diagonal(linked, False)
        else:
            n_two[q] += linked.sum(axis=0)
        n_one[p] += linked.sum(axis=1)
        for row, column in spanning_forest(linked):
            link(p.start + row, q.start + column)

    def visit(level: int, p: slice, q: slice) -> None:
        """Nodes p of one tree against nodes q of the other, in bounded portions."""
        (start_p, size_p, radius_p), (start_q, size_q, radius_q) = one.levels[level], two.levels[level]
        for low in range(p.start, p.stop, 256):
            rows = slice(low, min(low + 256, p.stop))
            cosine = one.points[start_p[rows]] @ two.points[start_q[q]].T
            # The widest node of q gives one bound per row, which rules out most pairs; those left get their own.
            widest = reach + SLACK + radius_p[rows] + radius_q[q].max()
            i, j = np.divmod(np.flatnonzero(cosine >= (1 - widest * widest / 2)[:, None]), cosine.shape[1])
            cosine, i, j = cosine[i, j], i + low, j + q.start
            bound = reach + SLACK + radius_p[i] + radius_q[j]
            cosine, i, j = (x[cosine >= 1 - bound * bound / 2] for x in (cosine, i, j))
            if same:  # each pair of nodes once
                cosine, i, j = (x[i <= j] for x in (cosine, i, j))
            single = (size_p[i] == 1) & (size_q[j] == 1)
            exact = single & (cosine >= least_cosine) & ~(same & (i == j))
            np.add.at(n_one, start_p[i[exact]], 1)
            np.add.at(n_two, start_q[j[exact]], 1)
            link(start_p[i[exact]], start_q[j[exact]])
            for c, x, y in zip(cosine[~single], i[~single], j[~single]):
                a, b = slice(start_p[x], start_p[x] + size_p[x]), slice(start_q[y], start_q[y] + size_q[y])
                if np.sqrt(max(0.0, 2 - 2 * c)) + radius_p[x] + radius_q[y] <= reach - SLACK:
                    inner = same and x == y
                    n_one[a] += size_q[y] - inner
                    n_two[b] += 0 if inner else size_p[x]
                    link(np.arange(a.start, a.stop), np.full(size_p[x], b.start))
                    if not inner:
                        link(np.full(size_q[y], a.start), np.arange(b.start, b.stop))
                elif level + 1 == len(RADII):
                    leaves(a, b)
                else:
                    below_p, below_q = one.levels[level + 1][0], two.levels[level + 1][0]
                    visit(level + 1, slice(*np.searchsorted(below_p, (a.start, a.stop))), slice(*np.searchsorted(below_q, (b.start, b.stop))))

    visit(0, slice(0, len(one.levels[0][0])), slice(0, len(two.levels[0][0])))
    counts = [(one.rows, n_one + n_two)] if same else [(one.rows, n_one), (two.rows, n_two)]
    ids = one.ids if same else np.concatenate([one.ids, two.ids])
    return [(rows[n > 0], n[n > 0]) for rows, n in counts], [ids[ends] for ends in forest.edges()]


class Forest:
    """What links connect, in one number per node however many links there are."""

    def __init__(self, size: int) -> None:
        self.root, self.waiting, self.held = np.arange(size), [], 0

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        self.waiting.append((a, b))
        self.held += len(a)
        if self.held > 1_000_000:
            self._merge()

    def _merge(self) -> None:
        a, b = (np.concatenate([w[k] for w in self.waiting] or [np.empty(0, np.int64)]) for k in (0, 1))
        self.waiting, self.held = [], 0
        while len(a):
            # Hang the greater root of each open link under the lesser, then flatten all paths.
            a, b = self.root[a], self.root[b]
            a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
            np.minimum.at(self.root, b, a)
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """An edge from every node to the least one that it is connected with."""
        self._merge()
        nodes = np.flatnonzero(self.root != np.arange(len(self.root)))
        return nodes, self.root[nodes]


def spanning_forest(linked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edges that connect the rows and columns which a boolean matrix connects."""
    rows, columns = linked.any(axis=1), linked.any(axis=0)
    while rows.any():
        fresh = np.array([np.argmax(rows)])
        rows[fresh] = False
        while len(fresh):
            reached = np.flatnonzero(linked[fresh].any(axis=0) & columns)
            columns[reached] = False
            yield fresh[np.argmax(linked[fresh][:, reached], axis=0)], reached
            fresh = np.flatnonzero(linked[:, reached].any(axis=1) & rows)
            rows[fresh] = False
            yield fresh, reached[np.argmax(linked[fresh][:, reached], axis=1)] if len(reached) else fresh
