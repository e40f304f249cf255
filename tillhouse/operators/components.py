"""Connected components, by randomised graph contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sizes import estimate_partitions
from tillhouse.sources.scratch import materialize


def connected_components(links: DataFrame, member: str, via: str) -> DataFrame:
    """Group members that are connected, directly or transitively, by shared values of `via`.

    Returns each distinct `member` with `component` (the smallest member in its component) and `component_size`.
    A null `via` creates no edges. Members that share a value are linked to the smallest of them rather than pairwise.
    Each iteration then merges every node into one neighbour, shrinking the graph by an expected constant
    factor, so the iteration count is logarithmic and the total work is linear.
    """
    nodes = links.select(col(member).alias("node"), via)
    edges = _star_edges(nodes, via)
    leader_mappings = []
    while not edges.isEmpty():
        leader_mappings.append(_choose_leaders(edges, step=len(leader_mappings)))
        edges = _contract_edges(edges, leader_mappings[-1])

    identity_mapping = nodes.select("node", col("node").alias("leader")).distinct()
    roots = reduce(_resolve_leaders, reversed([identity_mapping, *leader_mappings]))
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    labelled = lookup_join(roots, components, ["leader"])
    return labelled.select(col("node").alias(member), "component", "component_size")


def _star_edges(nodes: DataFrame, via: str) -> DataFrame:
    bounds = (
        nodes.filter(isnotnull(via))
        .groupBy(via)
        .agg(F.min("node").alias("low"), F.max("node").alias("top"))
    )
    centres = _materialize_like(
        nodes, bounds.filter(col("low") < col("top")).drop("top")
    )
    edges = lookup_join(nodes, centres, [via]).select("low", col("node").alias("high"))
    return _materialize_like(nodes, edges.filter(col("low") < col("high")))


def _materialize_like(source: DataFrame, df: DataFrame) -> DataFrame:
    """Materialize `df` coalesced to the partition count estimated for `source`, since the graph shrinks quickly."""
    return materialize(df.coalesce(estimate_partitions(source)))


def _choose_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Assign each node a `leader`: the minimum of itself and its neighbours under this iteration's ordering."""

    def sort_key(node_col: str) -> Column:
        # The first iteration uses the natural node order, which contracts each star into its centre immediately.
        priority = xxhash64(node_col, lit(step)) if step else lit(0)
        return struct(priority.alias("order"), col(node_col).alias("node"))

    neighbours = edges.toDF("node", "neighbour").unionByName(
        edges.toDF("neighbour", "node")
    )
    min_key = F.min(least(sort_key("node"), sort_key("neighbour")))
    return _materialize_like(
        edges, neighbours.groupBy("node").agg(min_key["node"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    with_leaders = lookup_join(edges, leaders.toDF("low", "one"), ["low"])
    with_leaders = lookup_join(
        with_leaders, leaders.toDF("high", "other"), ["high"], sample_from=edges
    )
    contracted = with_leaders.select(
        least("one", "other").alias("low"), greatest("one", "other").alias("high")
    )
    return _materialize_like(
        edges, contracted.filter(col("low") < col("high")).distinct()
    )


def _resolve_leaders(later: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each leader in `leaders` with its root from the `later` iterations, if it has one."""
    with_roots = lookup_join(leaders, later.toDF("leader", "root"), ["leader"], "left")
    return _materialize_like(
        leaders, with_roots.select("node", coalesce("root", "leader").alias("leader"))
    )
