"""Exact near-duplicate detection for embeddings using dual-tree traversal of a cover tree.

The tree is too large for one machine, so its upper levels are stored as DataFrames. Spark splits
each oversized node around sampled pivots until the leaf cells are small, then traverses node pairs
level by level with joins. Covering radii are used to prune pairs that are too far apart and to
settle pairs so close that all their points match. Each cell then gets a local cover tree, and
tasks continue the traversal for the remaining candidate cell pairs.

Exact duplicates collapse into one weighted point, and edges are counted and contracted where they
are found, so the full list of matching pairs is never materialized. Pruning depends on the data:
vectors spread uniformly over many dimensions are nearly equidistant and take quadratic time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    floor,
    forall,
    least,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from daybook.llm import cover_tree
from daybook.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    DualTraversal,
    chord_distance,
)
from daybook.llm.frames import let, stage
from daybook.operators.components import connected_components
from daybook.operators.joins import find_hot_keys, lookup_join, salted_join
from daybook.runtime import pin, run_with_metrics

THRESHOLD = 0.95
CELL_SIZE = 2048
FANOUT = 16
TILE_CELLS = 8


def find_near_duplicate_groups(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Group rows whose cosine similarity, in double precision, is at least `threshold`.

    Returns one row per input row with `vec_id`, `n_links` (the number of other rows it matches
    directly), `component_id` (the lowest id in its connected component) and `kept` (whether that
    id is its own). A task holds up to about 16 cells of `cell_size` vectors; `cell_size` does not
    affect the result.

    Null, empty and zero vectors match nothing, nor do vectors with null or non-finite elements.
    Vectors of different dimensions never match. The threshold is inclusive. Duplicate rows count
    as separate vectors that match each other. Rows with a null id are matched normally, but
    `component_id` is null only if the component has no other id. Other columns are ignored. Empty
    input returns no rows.
    """
    if not -1 <= threshold <= 1 or cell_size < 1:
        raise ValueError("the threshold must be a cosine, and cells must hold a vector")
    normalized = vectors.select(
        col(id_col).alias("vec_id"), _l2_normalize(col(vector_col)).alias("unit")
    )
    digest = struct(
        xxhash64("unit").alias("low"), xxhash64(lit(1), "unit").alias("high")
    )
    hashed = stage(
        normalized.withColumn("digest", when(col("unit").isNotNull(), digest)), "units"
    )
    valid_rows = hashed.filter("digest IS NOT NULL")
    points = stage(
        valid_rows.groupBy("digest")
        .agg(
            first("unit").alias("unit"),
            count("*").alias("weight"),
            F.min("vec_id").alias("first_id"),
        )
        .withColumn("point", monotonically_increasing_id()),
        "points",
    )

    levels, members = _partition_into_cells(
        points.select("point", "weight", "unit"), cell_size
    )
    candidate_pairs, settled = _traverse_levels(
        levels, float(chord_distance(threshold))
    )
    level_links = stage(_propagate_to_members(members, settled), "credits")
    cell_links = _traverse_cells(
        members, candidate_pairs, levels[-1].count(), threshold
    )
    groups = _build_groups(
        points, level_links.unionByName(stage(cell_links, "credits"))
    )

    grouped_rows = salted_join(
        valid_rows.select("vec_id", "digest"), groups, ["digest"], "vec_id"
    )
    invalid_rows = hashed.filter("digest IS NULL").selectExpr("vec_id", "0L", "vec_id")
    return (
        grouped_rows.select("vec_id", "n_links", "component_id")
        .union(invalid_rows)
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )


def _sum_of_squares(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x * x)


def _distance(left: Column, right: Column) -> Column:
    return sqrt(_sum_of_squares(zip_with(left, right, lambda a, b: a - b)))


def _l2_normalize(vector: Column) -> Column:
    """Return the unit vector, or null if invalid. Prescaling by a power of two avoids overflow."""

    def divide(values: Column, divisor: Column) -> Column:
        return let(
            divisor, lambda denominator: transform(values, lambda x: x / denominator)
        )

    def normalize(values: Column) -> Column:
        max_abs = array_max(transform(values, lambda x: F.abs(x)))
        all_finite = forall(values, lambda x: F.abs(x) < math.inf)
        scaled = divide(values, F.pow(2.0, least(floor(log2(max_abs)), lit(1023))))
        unit_vector = let(
            scaled, lambda scaled: divide(scaled, sqrt(_sum_of_squares(scaled)))
        )
        return when(all_finite & (max_abs > 0), unit_vector)

    return let(vector.cast("array<double>"), normalize)


def _partition_into_cells(
    points: DataFrame, cell_size: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return the nodes of each upper tree level, and all points with their leaf cell in `node`.

    Each node has a `parent`, a `centre`, a covering `radius`, a point count (`size`), a total
    `weight` and a representative point (`hub`). A node within the size limit is carried to the next
    level as its own only child. There is one root per vector dimensionality.
    """
    node_aggs = [
        count("*").alias("size"),
        F.sum("weight").alias("weight"),
        F.min("point").alias("hub"),
    ]
    points = points.withColumn("node", size("unit").cast("long"))
    unit_sphere = ("array_repeat(0D, int(node)) AS centre", "1D AS radius")
    roots = points.groupBy("node").agg(*node_aggs)
    nodes = roots.selectExpr("*", "node AS parent", *unit_sphere, "false AS by_hash")
    split_by_hash = f"size > 0.9 * parent_size OR size <= {2 * cell_size}"
    levels, leaf_points = [], []
    while True:
        level, metrics = run_with_metrics(
            nodes, lambda rows: stage(rows, "nodes"), largest="coalesce(max(size), 0)"
        )
        levels.append(level)
        if metrics["largest"] <= cell_size:
            return levels, reduce(DataFrame.unionByName, [*leaf_points, points])

        pivots = pin(
            _sample_pivots(points, level.filter(col("size") > cell_size), cell_size)
        )
        assigned = stage(
            _assign_to_nearest_pivot(
                lookup_join(points, pivots, ["node"], "point", "left")
            ),
            "level",
        )
        leaf_points.append(assigned.filter("choice IS NULL").select(*points.columns))
        reassigned = assigned.filter("choice IS NOT NULL")
        points = reassigned.select(*points.columns)
        children = (
            reassigned.groupBy("node", "parent", "choice")
            .agg(*node_aggs, F.max("distance").alias("radius"))
            .join(
                pivots.selectExpr("node AS parent", "pivots", "size AS parent_size"),
                "parent",
            )
            .selectExpr("*", "pivots[choice] AS centre", f"{split_by_hash} AS by_hash")
        )
        leaves = level.filter(col("size") <= cell_size).withColumn(
            "parent", col("node")
        )
        nodes = leaves.unionByName(children.select(*leaves.columns))


def _sample_pivots(
    points: DataFrame, oversized_nodes: DataFrame, cell_size: int
) -> DataFrame:
    """Sample up to `FANOUT` pivots from each oversized node, in proportion to its size."""
    sample_hash = xxhash64("node", "unit")
    candidates = (
        points.groupBy("node", pmod(sample_hash, lit(FANOUT)).alias("slot"))
        .agg(min_by("unit", sample_hash).alias("unit"))
        .groupBy("node")
        .agg(sort_array(collect_list(struct("slot", "unit"))).unit.alias("pivots"))
    )
    pivots = expr(
        f"slice(pivots, 1, int(least(ceil(1.5 * size / {cell_size}), {FANOUT})))"
    )
    nodes_with_pivots = oversized_nodes.join(candidates, "node").withColumn(
        "pivots", pivots
    )
    return nodes_with_pivots.select("node", "size", "radius", "by_hash", "pivots")


def _assign_to_nearest_pivot(points: DataFrame) -> DataFrame:
    """Assign each point in an oversized node to its nearest pivot.

    Points within half the node's radius form the pivot's child at the next scale. The rest form a
    child that stays at the current scale and is covered by further pivots. If a node is close to
    the size limit, or the distance-based split of its parent was heavily skewed, it is
    hash-partitioned instead (`by_hash`) to bound the tree depth. Radii are computed from the actual
    distances, so this weakens pruning but never loses a match.
    """
    distances = transform("pivots", lambda pivot: _distance(pivot, col("unit")))
    nearest_index = "array_position(distances, array_min(distances)) - 1"
    hash_index = "pmod(xxhash64(point, node), size(distances))"
    return (
        points.withColumn("distances", distances)
        .withColumn("choice", expr(f"int(if(by_hash, {hash_index}, {nearest_index}))"))
        .withColumn("distance", expr("distances[choice]"))
        .selectExpr(
            "point",
            "weight",
            "unit",
            "choice",
            "distance",
            "node AS parent",
            "if(choice IS NULL, node, "
            "xxhash64(node, choice, distance > 0 AND distance <= radius / 2)) AS node",
        )
    )


def _traverse_levels(
    levels: list[DataFrame], max_distance: float
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate cell pairs (`a`, `b`) and the matches settled in the upper levels.

    Every point in a settled `node` matches points with a total weight of `credit` and belongs to
    the same component as `hub`.
    """
    pairs = levels[0].selectExpr("node AS a", "node AS b")
    settled = levels[0].filter("false").selectExpr("node", "weight AS credit", "hub")
    for level in levels[1:]:
        child = struct("node", "centre", "radius", "weight", "hub")
        centre_distance = _distance(col("x.centre"), col("y.centre"))
        child_pairs = pin(
            pairs.join(level.select(col("parent").alias("a"), child.alias("x")), "a")
            .join(level.select(col("parent").alias("b"), child.alias("y")), "b")
            .filter("a <> b OR x.node <= y.node")
            .withColumns(
                {
                    "apart": centre_distance,
                    "spread": expr(f"x.radius + y.radius + {DISTANCE_TOLERANCE}D"),
                }
            )
            .filter(col("apart") - col("spread") <= max_distance)
            .select(
                col("x").dropFields("centre").alias("x"),
                col("y").dropFields("centre").alias("y"),
                (col("apart") + col("spread") <= max_distance).alias("all_link"),
            )
        )
        pairs = child_pairs.filter("NOT all_link").selectExpr(
            "x.node AS a", "y.node AS b"
        )
        fully_linked = child_pairs.filter("all_link").withColumn(
            "hub", least("x.hub", "y.hub")
        )
        inherited = settled.withColumnRenamed("node", "parent").join(
            level.select("parent", "node"), "parent"
        )
        settled = pin(
            inherited.select("node", "credit", "hub")
            .union(fully_linked.select("x.node", "y.weight", "hub"))
            .union(
                fully_linked.filter("x.node <> y.node").select(
                    "y.node", "x.weight", "hub"
                )
            )
            .groupBy("node", "hub")
            .agg(F.sum("credit").alias("credit"))
        )
    return pairs, settled


def _propagate_to_members(members: DataFrame, settled: DataFrame) -> DataFrame:
    """Propagate each cell's settled matches to its member points, one row per point.

    The points and the cell's other hubs are all connected to the hub with the lowest id.
    """
    totals = settled.groupBy("node").agg(
        F.min("hub").alias("hub"), F.sum("credit").alias("credit")
    )
    hubs = settled.selectExpr("node", "hub AS point").join(totals, "node")
    points = members.join(totals, "node").select("point", "hub", "credit")
    return points.union(hubs.selectExpr("point", "hub", "0L"))


def _traverse_cells(
    members: DataFrame, pairs: DataFrame, cells: int, threshold: float
) -> DataFrame:
    """Traverse candidate cell pairs in tiles, so several pairs share one shuffled copy of a tree."""
    trees = members.groupBy("node").applyInArrow(
        _build_tree, "node bigint, tree binary"
    )
    n_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = math.ceil(max(cells / TILE_CELLS, math.sqrt(2 * n_partitions)))
    tile_expr = f"sort_array(array(pmod(xxhash64(a), {n_buckets}), pmod(xxhash64(b), {n_buckets}))) AS tile"
    endpoints_expr = "inline(array(struct(a AS node, b AS partner), struct(b AS node, NULL AS partner)))"
    tile_nodes = (
        pairs.selectExpr(tile_expr, endpoints_expr)
        .groupBy("tile", "node")
        .agg(collect_list("partner").alias("partners"))
    )
    # Tiles are compute-heavy for their size, so AQE must not coalesce their partitions.
    tiles = tile_nodes.join(trees.hint("merge"), "node").repartition(
        n_partitions, "tile"
    )

    def traverse(tile: pa.Table) -> pa.Table:
        return _traverse_tile(tile, threshold)

    return tiles.groupBy("tile").applyInArrow(
        traverse, "point bigint, hub bigint, credit bigint"
    )


def _build_tree(cell: pa.Table) -> pa.Table:
    vectors = (
        cell["unit"].combine_chunks().flatten().to_numpy().reshape(cell.num_rows, -1)
    )
    tree = cover_tree.build_cover_tree(
        cell["point"].to_numpy(), cell["weight"].to_numpy(), vectors
    )
    return pa.table({"node": cell["node"][:1], "tree": [tree.to_bytes()]})


def _traverse_tile(tile: pa.Table, threshold: float) -> pa.Table:
    nodes = tile["node"].to_pylist()
    trees = {
        node: CoverTree.from_bytes(tree.as_py())
        for node, tree in zip(nodes, tile["tree"])
    }

    def iter_links() -> Iterator[np.ndarray]:
        yield np.empty((3, 0), np.int64)
        for node, partners in zip(nodes, tile["partners"].to_pylist()):
            for partner in partners:
                left, right = trees[node], trees[partner]
                traversal = DualTraversal(left, right, threshold)
                linked_weights = traversal.linked_weights()
                has_links = linked_weights > 0
                if partner == node:
                    linked_weights[len(left.ids) :] = 0
                ids = np.append(left.ids, right.ids)
                yield np.stack([ids, traversal.hubs(), linked_weights])[:, has_links]

    links = pa.table(list(np.hstack(list(iter_links()))), ["point", "hub", "credit"])
    totals = links.group_by(["point", "hub"], use_threads=False).aggregate(
        [("credit", "sum")]
    )
    return totals.rename_columns({"credit_sum": "credit"})


def _build_groups(points: DataFrame, links: DataFrame) -> DataFrame:
    """Return `digest`, `n_links` and `component_id` for each distinct vector.

    A point's total `credit` includes its self-match, which `n_links` excludes.
    """
    components = connected_components(links.selectExpr("point AS node", "hub AS other"))
    link_counts = links.groupBy("point").agg((F.sum("credit") - 1).alias("n_links"))
    labelled = pin(
        points.select("point", "digest", "first_id")
        .join(link_counts.hint("merge"), "point")
        .join(
            components.withColumnRenamed("node", "point").hint("merge"), "point", "left"
        )
        .withColumn("component", coalesce("component", "point"))
    )
    component_ids = pin(
        labelled.groupBy("component").agg(
            F.min("first_id").alias("component_id"), count("*").alias("n_rows")
        )
    )
    groups = salted_join(
        labelled,
        component_ids,
        ["component"],
        "point",
        hot=find_hot_keys(component_ids, ["component"]),
    )
    return groups.select("digest", "n_links", "component_id")
