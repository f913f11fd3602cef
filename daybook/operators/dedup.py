"""Order deduplication: keep the earliest loaded row of each order, even if it is invalid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, when, xxhash64

from daybook.operators.joins import (
    HOT_KEY_SAMPLE,
    join_null_safe,
    estimate_hot_keys,
    prefilter_by_keys,
)
from daybook.sizing import repartition_if_large, estimate_shuffle_partitions, sized_for

LOAD_ORDER = "_loaded_at, row_id"


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the first row per key in the given SQL ordering, treating null keys as equal.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles one row per task.
    Files list their orders in long ascending runs, which makes both sorts little more than merges.
    """
    row_number = expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return df.withColumn("_copy", row_number).filter("_copy = 1").drop("_copy")


def dedup_large_table(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Like `dedup_by_key`, for a stored table that may be too large to sort in the scan stage.

    For a large table, only rows with hot keys are sorted before the shuffle.
    """
    if not estimate_shuffle_partitions(df):
        return dedup_by_key(df, keys, order_by)
    hot_rows, other_rows = _split_hot_keys(df, keys)
    return dedup_by_key(other_rows, keys, order_by).unionByName(
        dedup_by_key(hot_rows, keys, order_by)
    )


def _split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split into hot-key rows and the rest, repartitioning the rest for a window if large.

    Hot keys are the few that would fill half a task, estimated from a sample. Sampling only
    affects load balancing, as all rows of a key end up on the same side of the split.
    """
    with sized_for(df):
        hot_keys = estimate_hot_keys(
            df.select(*keys).sample(HOT_KEY_SAMPLE, seed=0), keys
        ).collect()
    is_hot = xxhash64(*keys).isin([row["_key_hash"] for row in hot_keys])
    return df.filter(is_hot), repartition_if_large(df.filter(~is_hot), *keys)


def dedup_within_file(records: DataFrame) -> DataFrame:
    """Keep the first record of each order within each file."""
    keys = ["path", "order_id"]
    return dedup_by_key(repartition_if_large(records, *keys), keys, "record_no")


def dedup_across_files(raw: DataFrame, where: Column | None = None) -> DataFrame:
    """Keep the earliest loaded row of each order in a raw table.

    `where` is applied after deduplication, since a non-matching row may take precedence over a
    matching one. Orders with no matching row are still filtered out before the shuffle.
    """
    if where is None:
        return dedup_large_table(raw, ["order_id"], LOAD_ORDER)
    return dedup_across_files(
        prefilter_by_keys(raw, raw.filter(where), "order_id")
    ).filter(where)


def aggregate_by_order(raw: DataFrame, *aggregates: str) -> DataFrame:
    """Aggregate rows by order id, with partial aggregation before the shuffle."""
    return raw.groupBy("order_id").agg(*map(expr, aggregates))


def with_kept_row(
    raw: DataFrame, how: str = "left", value_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `kept_row_id`, the id of the row deduplication keeps, to each row of a duplicated order.

    Each of `value_cols` is likewise added as `kept_<name>`. Orders without duplicates get nulls,
    or are dropped if `how` is 'inner'. Rows are shuffled once, except those with hot keys, whose
    few kept rows are broadcast instead.
    """
    hot_rows, other_rows = _split_hot_keys(raw, ["order_id"])
    aliases = {name: f"kept_{name}" for name in ("row_id", *value_cols)}
    first_value_aggs = [
        f"min_by({name}, struct({LOAD_ORDER})) AS {alias}"
        for name, alias in aliases.items()
    ]
    hot_first_rows = aggregate_by_order(
        hot_rows, "count(*) AS _copies", *first_value_aggs
    )
    order_window = f"""OVER (PARTITION BY order_id ORDER BY {LOAD_ORDER}
                             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""
    annotated = other_rows.selectExpr(
        "*",
        f"count(*) {order_window} AS _copies",
        *[
            f"first({name}) {order_window} AS {alias}"
            for name, alias in aliases.items()
        ],
    ).unionByName(join_null_safe(hot_rows, broadcast(hot_first_rows), ["order_id"]))
    has_duplicates = col("_copies") > 1
    if how == "inner":
        annotated = annotated.filter(has_duplicates)
    kept_cols = {alias: when(has_duplicates, col(alias)) for alias in aliases.values()}
    return annotated.withColumns(kept_cols).drop("_copies")


def check_cross_file_duplicates(raw: DataFrame, deduped: DataFrame) -> DataFrame:
    """Count the rows loaded and the duplicates of earlier orders for each load date."""
    load_date = "date(_loaded_at) AS load_date"
    loaded_rows = raw.selectExpr(load_date, "1 AS loaded", "0 AS kept")
    deduped_rows = deduped.selectExpr(load_date, "0 AS loaded", "1 AS kept")
    return (
        loaded_rows.unionByName(deduped_rows)
        .groupBy("load_date")
        .agg(expr("sum(loaded) AS rows_loaded"), expr("sum(loaded - kept) AS removed"))
        .selectExpr(
            "load_date",
            "if(removed > 0, 'FAIL', 'PASS') AS status",
            "rows_loaded",
            "removed AS duplicates_removed",
        )
    )
