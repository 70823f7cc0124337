"""Connected components of identifier graphs, in rounds that grow with the logarithm of size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(groups: DataFrame) -> DataFrame:
    """Labels every node with the least node of its connected component.

    ``groups`` has one array column ``nodes``: every node in one array is linked to every
    other. Each group becomes a star around its least node, so a group of k nodes adds k
    edges, never k * k pairs. Null nodes are left out. Returns ``(node, label)``.
    """
    stars = (groups.select(F.array_distinct(F.filter("nodes", lambda n: n.isNotNull())).alias("nodes"))
             .where(F.size("nodes") > 0)
             .select(F.array_min("nodes").alias("b"), F.explode("nodes").alias("a")))
    linked = edge_components(stars)
    alone = (stars.select(F.col("a").alias("node")).distinct()
             .join(linked.select("node"), "node", "left_anti")
             .select("node", F.col("node").alias("label")))
    return linked.unionByName(alone)


def edge_components(edges: DataFrame) -> DataFrame:
    """Labels every node of an edge list (``a``, ``b``) with its component's least node.

    Each round first points a node's greater neighbours at its least one, then its lesser
    neighbours. Paths shorten by a constant factor, so even a long chain takes few rounds,
    and the number of edges never grows. Rounds are checkpointed to the cluster's
    checkpoint folder and go on until the edges are stars. Returns ``(node, label)`` for
    nodes with at least one link to another node.
    """
    links = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        upward = (both.join(least, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        least = upward.groupBy("a").agg(F.min("b").alias("low"))
        links = (upward.join(least, "a")
                 .select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct().checkpoint())
        state = tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
        before = state
