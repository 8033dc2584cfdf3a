"""Connected components of a graph, by alternating star contractions.

The edge list is rewritten until every component is a star around its smallest node.  Each round
links every node's larger neighbours to the smallest node it knows, then every node's smaller
neighbours to the smallest of them.  No pair of nodes is ever made that isn't the rewrite of an
existing edge, so the list doesn't grow, and paths shorten by a constant factor each round: a chain
of a million links takes some twenty rounds.  Minima are combinable aggregates, and each round is
checkpointed to the shared folder, so neither a popular node nor a lost executor is a problem.

Nodes that share keys are linked through the smallest node of each key rather than pairwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """``pairs`` (node, other) with the smallest node that each node knows, itself included."""
    low = pairs.groupBy("node").agg(F.min("other").alias("low"))
    return pairs.join(low.withColumn("low", F.least("node", "low")), "node")


def _signature(edges: DataFrame) -> tuple:
    """Count and checksum of the edges: equal for equal lists, in any order."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())


def linked_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that is linked to another one.

    ``component`` is the smallest node that links reach, itself included.  Nulls and links of a node
    with itself are left out, so nodes without other links do not appear.
    """
    greater, less = F.greatest(a, b).alias("node"), F.least(a, b).alias("other")
    # Nulls are dropped first: greatest() would return the other side.
    edges = links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).select(greater, less)
    edges = edges.distinct().checkpoint()
    before = _signature(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _to_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        small = _to_smallest(large.distinct())
        moved = F.explode(F.array("node", "other")).alias("node")
        edges = small.select(moved, F.col("low").alias("other")).where("node != other").distinct().checkpoint()
        now = _signature(edges)
        if now == before:
            break
        before = now
    stars = edges.select("node", F.col("other").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())


def connected_components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """``(node, component)`` for every node that shares a key with another one.

    ``component`` is the smallest node id of the component.  Nodes whose keys are all
    unshared do not appear.
    """
    held = edges.select(F.col(node).alias("a"), F.col(key).alias("key")).where("a IS NOT NULL AND key IS NOT NULL")
    first = held.groupBy("key").agg(F.min("a").alias("b"), F.max("a").alias("top")).where("b < top").drop("top")
    return linked_components(held.join(first, "key"))


def component_groups(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """``(node, group_id, group_size)`` for every node in a component of two or more."""
    comp = connected_components(edges, node, key)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node"), F.col("component").alias("group_id"), "group_size"
    ).where(F.col("group_size") >= 2)
