"""Connected components by alternating star contractions.

Every round rewires each node's neighbours to the smallest id it knows, once
upwards (to the neighbours larger than the node) and once downwards.  The
number of rounds grows with the logarithm of the longest chain, and the edge
count never grows.  Rounds are aggregations and joins on node ids, so a node
with very many neighbours is reduced by partial aggregation; each round is
written with a reliable checkpoint, so a lost executor repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.session import reliable_checkpoint


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where(F.col("v") > F.col("u")).join(lowest, "u").select(
        F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger to the smaller id."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(lowest, "u").where(F.col("v") != F.col("m")).select(
        F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(lowest.select("u", F.col("m").alias("v"))).distinct()


def linked_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of an undirected edge list.

    component is the smallest node id that can be reached.  Edges with a null
    end are ignored; a node linked only to itself is its own component.
    """
    edges = reliable_checkpoint(
        edges.select(F.col(left).alias("u"), F.col(right).alias("v")).dropna().distinct())
    alone = edges.where("u = v").select("u", "v")
    stars = edges.where("u <> v").select(F.greatest("u", "v").alias("u"),
                                         F.least("u", "v").alias("v")).distinct()
    seen = None
    while True:
        stars = reliable_checkpoint(_small_star(_large_star(stars)))
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = stars.select(F.col("v").alias("u"), "v")
    return stars.union(roots).union(alone).groupBy("u").agg(F.min("v").alias("v")).select(
        F.col("u").alias("node"), F.col("v").alias("component"))


def connected_components(edges: DataFrame, group: str, item: str) -> DataFrame:
    """(item, component) of a membership table: items are linked by a shared group.

    component is the smallest item id linked to the item, directly or in a chain.
    """
    members = edges.select(group, item).dropna()
    first = members.groupBy(group).agg(F.min(item).alias("_first"))
    linked = linked_components(members.join(first, group), item, "_first")
    return linked.select(F.col("node").alias(item), "component")
