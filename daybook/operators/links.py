"""Groups of files that share orders and must be reviewed together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from daybook.operators.components import connected_components
from daybook.operators.dedup import aggregate_by_order
from daybook.operators.joins import lookup_join
from daybook.runtime import pin


def linked_files(raw: DataFrame) -> DataFrame:
    """Return one row per file that shares an order id with another, with its connected component.

    Each copy of an order is linked only to the order's lowest file name, so the number of edges
    grows linearly rather than quadratically with the number of files that share an id.
    """
    order_files = raw.dropna(subset="order_id").selectExpr(
        "row_id", "order_id", "_source_file AS node"
    )
    shared_orders = (
        aggregate_by_order(order_files, "min(node) AS other", "max(node) AS highest")
        .filter("other <> highest")
        .drop("highest")
    )
    edges = pin(
        lookup_join(order_files, shared_orders, ["order_id"], "row_id")
        .groupBy("node", "other")
        .agg(expr("count(DISTINCT order_id) AS orders"))
    )
    shared_counts = edges.groupBy("node").agg(expr("sum(orders) AS shared_orders"))
    members = pin(connected_components(edges).join(shared_counts, "node"))
    components = members.groupBy("component").agg(
        expr("min(node) AS group_file"), expr("count(*) AS group_size")
    )
    return lookup_join(members, components, ["component"], "node").selectExpr(
        "node AS source_file", "group_file", "group_size", "shared_orders"
    )
