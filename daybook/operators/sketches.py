"""Approximate statistics computed from fixed-size, mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    expr,
    inline,
    lit,
    percentile_approx,
)

from daybook.functions.times import calendar_periods
from daybook.operators.facts import order_count

MEASURES = ("net", "unit_price", "discount_pct")
PERCENTILES = (1, 50, 90, 99)


def approx_unique_customers(orders: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct customers per day, week, month and overall.

    Builds one HyperLogLog sketch per day and merges them for longer periods, so a returning
    customer is counted once. The default precision has a standard error of 0.8%.
    """
    customer_hash = "if(customer_id IS NULL, NULL, xxhash64(customer_id))"
    daily_sketches = orders.groupBy("sale_date").agg(
        order_count(),
        expr(f"hll_sketch_agg({customer_hash}, {precision}) AS customers"),
    )
    all_time = expr("struct('all' AS grain, date(NULL) AS period_start)")
    return (
        daily_sketches.select(
            "*", inline(array_append(calendar_periods("sale_date"), all_time))
        )
        .groupBy("grain", "period_start")
        .agg(
            expr("sum(order_count) AS order_count"),
            expr("hll_sketch_estimate(hll_union_agg(customers)) AS approx_customers"),
        )
    )


def approx_daily_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2_000
) -> DataFrame:
    """Estimate daily percentiles of net amount, unit price and discount.

    Each result is an observed value, with a relative rank error of at most `1 / accuracy`.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    quantile_aggregates = [
        percentile_approx(col(name).cast("double"), probabilities, accuracy).alias(name)
        for name in MEASURES
    ]
    return (
        orders.groupBy("sale_date")
        .agg(order_count(), *quantile_aggregates)
        .unpivot(["sale_date", "order_count"], list(MEASURES), "measure", "quantiles")
        .selectExpr("*", "posexplode(quantiles) AS (index, approx_value)")
        .withColumn("percentile", lit(list(percentiles))[col("index")])
        .select("sale_date", "measure", "percentile", "order_count", "approx_value")
    )
