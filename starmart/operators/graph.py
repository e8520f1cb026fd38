"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import shared_dir


def links_through_keys(pairs: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Links (a, b) that join every node to the smallest node sharing a key with it.

    A key held by n nodes gives n - 1 links, not all pairs, and a key held by
    one node gives none.
    """
    held = pairs.select(F.col(node).alias("a"), F.col(key).alias("key")).dropna()
    smallest = held.groupBy("key").agg(F.min("a").alias("b"), F.max("a").alias("largest"))
    shared = smallest.where("b < largest").select("key", "b")
    return held.join(shared, "key").where("a > b").select("a", "b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node that has a link with the smallest node it can reach.

    ``links`` has two columns of one sortable type, in either order and with
    repeats.  Returns (node, component); nodes without links are not listed.

    The rounds alternate the large-star and small-star operations of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014): each node
    hands its neighbours the smallest one among them, so chains shorten by a
    constant factor and the rounds grow with the logarithm of their length.
    They go on until nothing changes.  Minima combine on the map side, the
    joins can be split where a node has very many neighbours, and a reliable
    checkpoint cuts the lineage of every round.
    """
    shared_dir(links.sparkSession)
    a, b = (F.col(name) for name in links.columns)
    edges = links.where(a != b).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    before = _digest(edges)
    while before[0]:
        edges = _small_star(_large_star(edges)).checkpoint()
        after = _digest(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest of its neighbourhood."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("m"))
    return both.where("other > node").join(smallest, "node").select(
        F.col("other").alias("high"), F.least("node", "m").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("m"))
    moved = edges.join(smallest, "high").where("low > m").select(F.col("low").alias("high"), "m")
    return moved.union(smallest).toDF("high", "low").distinct()


def _digest(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see whether a round changed anything."""
    checksum = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), checksum).first())
