"""Revenue fact tables: staged orders aggregated by day, product and region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from daybook.functions.money import ratio, rounded_mean, round_to_cents
from daybook.schema import PRODUCT_COLUMNS


def order_count() -> Column:
    """Build the order count aggregate. Staged orders are unique, so a plain count is exact."""
    return expr("count(*) AS order_count")


def net_revenue() -> Column:
    """Build the net revenue aggregate, rounding only once, after summing."""
    return round_to_cents("sum(net)").alias("net_revenue")


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate orders, distinct customers and revenue for each order date that has sales."""
    return orders.groupBy("sale_date").agg(
        order_count(),
        expr("count(DISTINCT customer_id) AS unique_customers"),
        net_revenue(),
        round_to_cents("sum(gross)").alias("gross_revenue"),
        rounded_mean("sum(net)", "count(*)").alias("avg_order_value"),
    )


def sales_totals(orders: DataFrame, *keys: str) -> DataFrame:
    """Sum sales by `keys` without rounding, so totals roll up exactly to any coarser grain."""
    return orders.groupBy(*keys).agg(
        order_count(),
        expr("sum(qty) AS units"),
        expr("-sum(least(qty, 0)) AS units_returned"),
        expr("sum(net) AS net"),
        expr("sum(unit_price) AS price_total"),
        expr("sum(discount_pct) AS discount_total"),
    )


def daily_sales_totals(orders: DataFrame) -> DataFrame:
    """Compute `sales_totals` by day, product and region, the base grain for the summaries."""
    return sales_totals(orders, "sale_date", *PRODUCT_COLUMNS, "region")


def roll_up_products(totals: DataFrame) -> DataFrame:
    """Roll up `sales_totals` by product. Their keys must include the product columns."""
    total_orders = "sum(order_count)"
    return totals.groupBy(*PRODUCT_COLUMNS).agg(
        expr(f"{total_orders} AS order_count"),
        expr("sum(units) AS total_units_sold"),
        net_revenue(),
        rounded_mean("sum(price_total)", total_orders).alias("avg_unit_price"),
        rounded_mean("100 * sum(discount_total)", total_orders, places=1).alias(
            "avg_discount_pct"
        ),
    )


def roll_up_returns(totals: DataFrame) -> DataFrame:
    """Like `roll_up_products`, for units bought and returned. Returns are negative quantities."""
    bought = "sum(units + units_returned)"
    returned = "sum(units_returned)"
    return totals.groupBy(*PRODUCT_COLUMNS).agg(
        net_revenue(),
        expr(f"{bought} AS units_bought"),
        expr(f"{returned} AS units_returned"),
        ratio(returned, bought).alias("return_rate"),
    )


def roll_up_regions(totals: DataFrame) -> DataFrame:
    """Roll up `sales_totals` by region. Their keys must include `region`."""
    return totals.groupBy("region").agg(
        expr("sum(order_count) AS order_count"), net_revenue()
    )


def product_summary(orders: DataFrame) -> DataFrame:
    """Return totals and unweighted means by id, name and category; renamed products get two rows."""
    return roll_up_products(sales_totals(orders, *PRODUCT_COLUMNS))


def region_summary(orders: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by region, without normalising region names."""
    return roll_up_regions(sales_totals(orders, "region"))


def product_return_rate(orders: DataFrame) -> DataFrame:
    """Compute the ratio of units returned to units sold for each product id.

    Sales files have no field for returns; they arrive as orders with a negative quantity. The
    rate is null for a product with no units sold.
    """
    sold = "sum(greatest(qty, 0))"
    returned = "-sum(least(qty, 0))"
    return orders.groupBy("product_id").agg(
        order_count(),
        expr("count_if(qty < 0) AS return_orders"),
        expr(f"{sold} AS units_sold"),
        expr(f"{returned} AS units_returned"),
        round_to_cents("-sum(if(qty < 0, net, 0))").alias("refunded"),
        ratio(returned, sold).alias("return_rate"),
    )
