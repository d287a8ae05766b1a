"""Connected components of an undirected graph, as a sequence of Spark jobs.

Implements the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Every round is a
few aggregations and joins over the edge list; the number of rounds grows
with the logarithm of the node count, not with the graph's diameter. Each
round's edge list is written as a table under the shared checkpoint folder
and read back, so lineage stays one round long and a lost executor costs at
most one round. (Writing a table computes the round once; an RDD
checkpoint would compute it a second time to save it.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratekit.session import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than u to the smallest node around u."""
    adj = _both_ways(edges)
    smallest = adj.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
    return (
        adj.filter(F.col("v") > F.col("u"))
        .join(smallest, "u")
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    lower = _both_ways(edges).filter(F.col("v") < F.col("u"))
    smallest = lower.groupBy("u").agg(F.min("v").alias("m"))
    members = lower.select("u", "v").unionByName(lower.select("u", F.col("u").alias("v")))
    return (
        members.join(smallest, "u")
        .filter(F.col("v") != F.col("m"))
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge (a > b) joins a leaf to a root: no b is also an
    a, and no a has two roots. That is the fixpoint of the rounds, where
    each component is a star centred on its smallest node. One job."""
    leaves = edges.select(F.col("a").alias("b")).distinct()
    root_is_leaf = edges.join(leaves, "b", "left_semi").select("a")
    two_roots = edges.groupBy("a").agg(F.count("*").alias("_n")).filter(F.col("_n") > 1).select("a")
    return root_is_leaf.unionByName(two_roots).isEmpty()


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` has columns ``a``, ``b``; ``nodes`` has column ``node`` and
    should list every node, including isolated ones. Node values must be
    orderable (strings compare in binary order). Returns ``node``,
    ``component``.
    """
    current = stored(
        edges.filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "components",
    )
    while not _is_star_forest(current):
        current = stored(_small_star(_large_star(current)), "components")
    root = _both_ways(current).groupBy("u").agg(F.min("v").alias("m"))
    return (
        nodes.select("node")
        .distinct()
        .join(root, F.col("node") == F.col("u"), "left")
        .select("node", F.least("node", F.coalesce("m", "node")).alias("component"))
    )
