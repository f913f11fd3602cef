"""Global row numbering that avoids moving a large table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from daybook.runtime import measure, pin

ONE_TASK_BYTES = 64 << 20


def descending_order(column: str, *tie_breakers: str) -> list[Column]:
    """Build a sort order of `column` descending, then `tie_breakers` ascending with nulls last."""
    return [desc(column), *[asc_nulls_last(name) for name in tie_breakers]]


def top_n(rows: DataFrame, count: int, order: Sequence[Column]) -> DataFrame:
    """Return the top `count` rows with their `position`. Each task emits only its local top N."""
    position = row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(count).withColumn("position", position)


def with_row_numbers(rows: DataFrame, **orders: Sequence[Column | str]) -> DataFrame:
    """Add a global, 1-based row number column for each named sort order.

    The rows are materialized and measured first. A small table uses a single window; a large one
    is numbered per range partition. Each sort order must be a total order, with no ties.
    """
    measured = measure(rows)
    numbered = measured.rows
    for name, order in orders.items():
        if measured.bytes <= ONE_TASK_BYTES:
            numbered = numbered.withColumn(
                name, row_number().over(Window.orderBy(*order))
            )
        else:
            numbered = _number_by_range_partition(numbered, name, order)
    return numbered


def _number_by_range_partition(
    rows: DataFrame, name: str, order: Sequence[Column | str]
) -> DataFrame:
    id_columns = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    partitioned = pin(rows.orderBy(*order).withColumns(id_columns))
    partition_offsets = (
        partitioned.groupBy("_range")
        .agg(F.count("*").alias("size"), F.min("_place").alias("first"))
        .selectExpr(
            "_range", "sum(size) OVER (ORDER BY _range) - size - first + 1 AS _offset"
        )
    )
    return partitioned.join(broadcast(partition_offsets), "_range").selectExpr(
        *rows.columns, f"int(_place + _offset) AS {name}"
    )
