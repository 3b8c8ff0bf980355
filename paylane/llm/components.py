"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylane.session import Staging


def connected_components(staging: Staging, edges: DataFrame, name: str = "components") -> DataFrame:
    """The smallest reachable node of every node that has an edge.

    ``edges`` has long columns ``a`` and ``b``; self loops, repeats and nulls are ignored. Returns
    ``node``, ``component`` for every node that isn't the smallest of its component.

    Large-star and small-star steps alternate until the edges no longer change. A large-star step
    links each node's greater neighbours to its least neighbour; a small-star step does so for the
    lesser ones. Both keep connectivity, and the fixed point is one star per component. Each step
    is an aggregation with partial sums and a join on the node, whose skewed partitions adaptive
    execution splits, so a hub of any degree spreads over many tasks. A node's neighbours are
    never gathered in one place.
    """
    current = staging.table(f"{name}_0", edges.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before, step = _fingerprint(current), 0
    while before[0]:
        step += 1
        both = current.union(current.select("v", "u"))
        large = _to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = _to_least(large)
        small = (least.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v"))).distinct())
        current = staging.table(f"{name}_{step}", small)
        staging.drop(f"{name}_{step - 1}")
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    return current.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _to_least(edges: DataFrame) -> DataFrame:
    """Edges with ``m``, the least of ``u`` and all its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def _fingerprint(edges: DataFrame) -> tuple[int, int | None]:
    row = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
    return row[0], row[1]
