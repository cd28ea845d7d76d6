"""Connected components of large graphs, as joins and aggregations.

Alternates two steps until the edges stop changing. The first links every
larger neighbour of a node to the smallest node of its neighbourhood, the
second does the same for the smaller neighbours. Paths shrink by a factor
in each pass, so a chain of a million nodes needs a few dozen passes, not a
million. Minimums are combined before each shuffle and the joins are plain
equi-joins that adaptive execution can split, so a hub with a third of all
edges is no bottleneck. Each pass is checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_smallest(edges: DataFrame, key: str, other: str) -> DataFrame:
    """Replace each edge (key, other) by (other, smallest neighbour of key)."""
    lowest = edges.groupBy(key).agg(F.min(other).alias("_low")).withColumn("_low", F.least("_low", key))
    return edges.join(lowest, key)


def _pass(edges: DataFrame) -> DataFrame:
    """One pass over edges (a, b) with a > b."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = (
        _towards_smallest(both, "a", "b")
        .where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.col("_low").alias("b"))
        .distinct()
    )
    small = _towards_smallest(large, "a", "b")
    moved = small.where(F.col("b") != F.col("_low")).select(F.col("b").alias("a"), F.col("_low").alias("b"))
    kept = small.select("a", F.col("_low").alias("b"))
    return moved.unionByName(kept).distinct()


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")
    ).first()
    return row["n"], int(row["h"] or 0)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every node: the smallest node id reachable from it.

    ``nodes`` has a column ``node``; ``edges`` has columns ``a`` and ``b``
    (undirected; repeats and self-links are harmless, NULL ends are ignored).
    Returns (node, component), one row per distinct node. It runs until
    nothing changes, however long the chains are.
    """
    current = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    before = _state(current)
    while before[0]:
        current = _pass(current).checkpoint()
        after = _state(current)
        if after == before:
            break
        before = after
    labels = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return (
        nodes.select("node")
        .where(F.col("node").isNotNull())
        .distinct()
        .join(labels, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
