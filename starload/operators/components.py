"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each iteration merges nodes into a nearby leader chosen by a reseeded hash, which shrinks the graph
by a constant factor on average. Long chains therefore converge in a logarithmic number of
iterations, and high-degree nodes add no overhead because leader selection is an aggregation.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, struct, xxhash64

from starload.operators.joins import lookup_join
from starload.scratch import checkpoint, materialise


def group_by_shared_values(
    pairs: DataFrame, member_col: str, link_col: str
) -> DataFrame:
    """Group members that share a value of `link_col`, directly or transitively.

    Returns one row per member with `group_id` (the group's smallest member) and `group_size`. Null
    links are ignored. Members sharing a value connect to one anchor, avoiding all-pairs edges.
    """
    pairs = checkpoint(pairs.select(member_col, link_col).distinct())
    anchors = pairs.groupBy(link_col).agg(F.min(member_col).alias("anchor"))
    edges = lookup_join(pairs, anchors, [link_col], "inner").select(
        member_col, "anchor"
    )
    return find_connected_components(pairs.select(member_col).distinct(), edges)


def find_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `group_id` and `group_size` to a column of distinct nodes, given two-column `edges`."""
    (node_col,) = nodes.columns
    leaders = find_component_roots(edges).toDF(node_col, "leader")
    leader_or_self = coalesce("leader", node_col)
    labelled = checkpoint(
        lookup_join(nodes, leaders, [node_col]).withColumn("leader", leader_or_self)
    )
    groups = labelled.groupBy("leader").agg(
        F.min(node_col).alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(labelled, groups, ["leader"]).drop("leader")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-isolated `node` to the root (`leader`) of its connected component."""
    links = _symmetrise_edges(edges.toDF("node", "neighbour"))
    leader_maps = []
    while not links.isEmpty():
        leaders = _nearby_leaders(links, seed=len(leader_maps))
        leader_maps.append(leaders)
        src_mapped = lookup_join(links, leaders, ["node"])
        mapped = lookup_join(
            src_mapped,
            leaders.toDF("neighbour", "other_leader"),
            ["neighbour"],
            key_source=links,
        )
        links = _symmetrise_edges(
            mapped.selectExpr("leader AS node", "other_leader AS neighbour")
        )
    return (
        reduce(_remap_roots, reversed(leader_maps))
        if leader_maps
        else links.toDF("node", "leader")
    )


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = "named_struct('node', neighbour, 'neighbour', node)"
    links = edges.filter("node <> neighbour").selectExpr(
        f"inline(array(struct(node, neighbour), {reverse_edge}))"
    )
    return materialise(links.distinct())


def _nearby_leaders(links: DataFrame, seed: int) -> DataFrame:
    """Follow each node's min-hash neighbour for two hops and pick the lower hash as `leader`."""
    ranked = struct(xxhash64("neighbour", lit(seed)).alias("rank"), "neighbour")
    min_neighbours = checkpoint(links.groupBy("node").agg(F.min(ranked).alias("first")))
    two_hops = lookup_join(
        min_neighbours.select("node", "first", "first.neighbour"),
        min_neighbours.toDF("neighbour", "second"),
        ["neighbour"],
    )
    return materialise(
        two_hops.selectExpr("node", "least(first, second).neighbour AS leader")
    )


def _remap_roots(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Replace an earlier iteration's leaders with the roots they were later merged into."""
    merged = lookup_join(earlier, later.toDF("leader", "final"), ["leader"])
    return merged.selectExpr("node", "coalesce(final, leader) AS leader")
