"""Per-product price outlier detection using iterative sigma clipping."""

from __future__ import annotations

from collections import deque
from fractions import Fraction
from functools import reduce
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.operators.joins import lookup_join
from daybook.runtime import pin, pickle_module_by_value

pickle_module_by_value(__name__)

MAX_DEVIATIONS = 3.5
TAIL_PRICES = 500

# Staged prices have four decimal places, so they convert exactly to integer ticks.
TICKS_PER_DOLLAR = 10_000

_RANGES_TYPE = "array<struct<low: bigint, high: bigint>>"
_CLIP_RESULT_SCHEMA = (
    f"product_id string, ranges {_RANGES_TYPE}, settled boolean, usual_price double"
)


def price_outliers(
    orders: DataFrame, sigma: float = MAX_DEVIATIONS, tail: int = TAIL_PRICES
) -> DataFrame:
    """Return the orders removed by iterative sigma clipping, with the round that removed each.

    Each round removes a product's orders that lie more than `sigma` standard deviations from the
    mean of its remaining orders, until a round removes nothing. This exposes outliers that were
    masked by more extreme ones.

    Clipping only affects the tails of the sorted prices, so a task receives a product's aggregates
    and its `tail` lowest and highest distinct prices, and runs as many rounds as those allow.
    Products that exhaust a tail before converging get another pass over their remaining prices.
    """
    if sigma < 1 or tail < 1:
        raise ValueError("deviations and tail must be at least 1")
    priced = orders.where("product_id IS NOT NULL").selectExpr(
        "order_id",
        "product_id",
        "unit_price",
        f"bigint(unit_price * {TICKS_PER_DOLLAR}) AS ticks",
    )
    price_counts = pin(
        priced.groupBy("product_id", "ticks").agg(expr("count(*) AS orders"))
    )
    remaining = price_counts.selectExpr(
        "*", f"cast(array() AS {_RANGES_TYPE}) AS ranges"
    )
    converged = []
    while True:
        results = pin(_clip_tails(remaining, Fraction(str(sigma)), tail))
        converged.append(results.where("settled AND size(ranges) > 0"))
        unconverged = results.where("NOT settled").select("product_id", "ranges")
        if unconverged.isEmpty():
            break
        remaining = lookup_join(
            price_counts, unconverged, ["product_id"], "ticks"
        ).where(_in_range_sql("try_element_at(ranges, -1)"))
    return (
        lookup_join(
            priced, reduce(DataFrame.unionByName, converged), ["product_id"], "order_id"
        )
        .where(f"NOT {_in_range_sql('try_element_at(ranges, -1)')}")
        .selectExpr(
            "order_id",
            "product_id",
            "unit_price",
            f"size(filter(ranges, kept -> {_in_range_sql('kept')})) + 1 AS round_no",
            "usual_price",
        )
    )


def _in_range_sql(range_expr: str) -> str:
    return f"(ticks >= {range_expr}.low AND ticks <= {range_expr}.high)"


def _clip_tails(price_counts: DataFrame, sigma: Fraction, tail: int) -> DataFrame:
    decimal_ticks = "cast(ticks AS decimal(14,0))"
    stats = price_counts.groupBy("product_id", "ranges").agg(
        expr("count(*) AS distinct_prices"),
        expr("sum(orders) AS orders"),
        expr(f"sum({decimal_ticks} * orders) AS total"),
        expr(f"sum({decimal_ticks} * {decimal_ticks} * orders) AS squares"),
    )

    def select_tail(direction: str) -> DataFrame:
        rank_expr = f"row_number() OVER (PARTITION BY product_id ORDER BY ticks {direction}) AS place"
        ranked = price_counts.selectExpr("product_id", "ticks", "orders", rank_expr)
        return ranked.where(f"place <= {tail}").drop("place")

    schema = StructType.fromDDL(_CLIP_RESULT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def clip_product(product_stats: pa.Table, product_tails: pa.Table) -> pa.Table:
        counts = dict(
            zip(product_tails["ticks"].to_pylist(), product_tails["orders"].to_pylist())
        )
        result = _clip_iteratively(product_stats.to_pylist()[0], counts, sigma, tail)
        return pa.Table.from_pylist([result], arrow_schema)

    tails = (
        select_tail("ASC")
        .unionByName(select_tail("DESC"))
        .withColumnRenamed("product_id", "product")
    )
    by_product = stats.groupBy("product_id").cogroup(tails.groupBy("product"))
    return by_product.applyInArrow(clip_product, schema)


def _clip_iteratively(
    stats: dict, counts: dict[int, int], sigma: Fraction, tail: int
) -> dict:
    """Sigma-clip one product with exact integer arithmetic, recording each round's price bounds."""
    order_count = stats["orders"]
    total = int(stats["total"])
    sum_squares = int(stats["squares"])
    result = {"product_id": stats["product_id"], "ranges": stats["ranges"]}
    tail_ticks = sorted(counts)
    remaining = deque(tail_ticks)
    while True:
        scaled_margin = isqrt(int(sigma**2 * (order_count * sum_squares - total**2)))
        low = max(remaining[0], -((scaled_margin - total) // order_count))
        high = min(remaining[-1], (total + scaled_margin) // order_count)
        if (low, high) == (remaining[0], remaining[-1]):
            return {
                **result,
                "settled": True,
                "usual_price": total / (order_count * TICKS_PER_DOLLAR),
            }
        result["ranges"].append({"low": low, "high": high})
        if stats["distinct_prices"] > len(tail_ticks) and (
            low > tail_ticks[tail - 1] or high < tail_ticks[-tail]
        ):
            return {**result, "settled": False}
        while remaining[0] < low or remaining[-1] > high:
            ticks = remaining.popleft() if remaining[0] < low else remaining.pop()
            order_count -= counts[ticks]
            total -= counts[ticks] * ticks
            sum_squares -= counts[ticks] * ticks**2
