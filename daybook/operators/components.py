"""Distributed connected components, using only joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from daybook.operators.joins import find_hot_keys, salted_join
from daybook.runtime import pin, materialize_to_parquet, run_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the (`node`, `other`) edges with a representative of its `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into
    the neighbour with the lowest hash, which shrinks any graph, including long chains, by a
    constant factor. This repeats until no edges remain, then labels are propagated back through
    the merges. High-degree nodes are salted in every join, and every iteration is materialized.
    """
    graph, edge_count = _materialize_distinct_edges(edges)
    merges = []
    while edge_count:
        leaders = pin(_select_leaders(graph, seed=len(merges)))
        hot_nodes = find_hot_keys(leaders, ["node"])
        merges.append((leaders.drop("n_rows"), hot_nodes))
        graph, edge_count = _materialize_distinct_edges(
            _contract_edges(graph, *merges[-1])
        )
    if not merges:
        return graph.selectExpr("node", "other AS component")

    last_leaders, _ = merges.pop()
    labels = last_leaders.withColumnRenamed("leader", "component")
    for leaders, hot_nodes in reversed(merges):
        leader_labels = labels.withColumnRenamed("node", "leader")
        joined = salted_join(
            leaders, leader_labels, ["leader"], "node", "left", hot_nodes
        )
        labels = joined.selectExpr("node", "coalesce(component, leader) AS component")
    return pin(labels)


def _materialize_distinct_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    # Write to Parquet for accurate size statistics. A checkpoint would inherit the plan's size
    # estimate, which is cubed on every iteration.
    endpoints = ("least(node, other) AS node", "greatest(node, other) AS other")
    distinct_edges = edges.filter("node <> other").selectExpr(*endpoints).distinct()
    materialized, metrics = run_with_metrics(
        distinct_edges, lambda df: materialize_to_parquet(df, "links"), n="count(*)"
    )
    return materialized, metrics["n"]


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    both_directions = (
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    sort_key = f"struct(xxhash64({{0}}, {seed}) AS lot, {{0}} AS name)".format
    return (
        edges.selectExpr(both_directions)
        .groupBy("node")
        .agg(
            expr(f"min(least({sort_key('node')}, {sort_key('other')})).name AS leader"),
            expr("count(*) AS n_rows"),
        )
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, hot_nodes: DataFrame
) -> DataFrame:
    one_end_mapped = salted_join(
        edges, leaders, ["node"], "other", hot=hot_nodes
    ).selectExpr("other AS node", "leader AS other", "node AS origin")
    both_ends_mapped = salted_join(
        one_end_mapped, leaders, ["node"], "origin", hot=hot_nodes
    )
    return both_ends_mapped.selectExpr("leader AS node", "other")
