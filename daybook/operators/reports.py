"""Finance dashboard metrics, mostly computed from the small revenue fact tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, inline

from daybook.functions.literals import sql_list
from daybook.functions.money import percent_change, ratio, rounded_mean, round_to_cents
from daybook.functions.times import DayRange, calendar_periods
from daybook.operators.ranking import descending_order, top_n, with_row_numbers
from daybook.rules import REGIONS
from daybook.schema import PRODUCT_COLUMNS

TOP_PRODUCTS = 12


def _daily_total_aggregates() -> list[Column]:
    return [
        expr("coalesce(sum(net_revenue), 0) AS total_revenue"),
        expr("coalesce(sum(order_count), 0) AS total_orders"),
        expr("coalesce(sum(unique_customers), 0) AS total_customers"),
        rounded_mean("sum(avg_order_value)", "count(avg_order_value)").alias(
            "avg_order_value"
        ),
    ]


def daily_totals(daily_revenue: DataFrame) -> DataFrame:
    """Aggregate the daily revenue fact table into a single row of KPIs.

    `total_customers` counts each customer once per day, and `avg_order_value` is the unweighted
    mean of the daily averages.
    """
    return daily_revenue.agg(*_daily_total_aggregates())


def headline_kpis(orders: DataFrame) -> DataFrame:
    """Compute `daily_totals`, the distinct customer count and the mean order value in one pass."""
    daily_customer_totals = orders.groupBy("sale_date", "customer_id").agg(
        expr("count(*) AS orders"),
        expr("sum(net) AS net"),
        expr("customer_id IS NOT NULL AS known"),
    )
    grouped_totals = daily_customer_totals.groupingSets(
        [["sale_date"], ["customer_id"]], "sale_date", "customer_id"
    ).agg(
        expr("if(grouping(sale_date) = 0, sum(orders), NULL) AS order_count"),
        expr("if(grouping(sale_date) = 0, count_if(known), NULL) AS unique_customers"),
        expr("if(grouping(sale_date) = 0, sum(net), NULL) AS net"),
    )
    rounded_columns = {
        "net_revenue": round_to_cents("net"),
        "avg_order_value": rounded_mean("net", "order_count"),
    }
    return grouped_totals.withColumns(rounded_columns).agg(
        *_daily_total_aggregates(),
        expr("count(customer_id) AS distinct_customers"),
        rounded_mean("sum(net)", "sum(order_count)").alias("weighted_order_value"),
    )


def daily_revenue_series(daily_revenue: DataFrame) -> DataFrame:
    return daily_revenue.orderBy("sale_date")


def revenue_for_day(daily_revenue: DataFrame, day: date) -> DataFrame:
    """Return the net revenue for `day`, or an empty DataFrame if it had no sales."""
    return daily_revenue.filter(f"sale_date = DATE'{day}'").select(
        "sale_date", "net_revenue"
    )


def top_products(products: DataFrame, limit: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top `limit` rows of the product summary by net revenue."""
    return top_n(
        products, limit, descending_order("net_revenue", *PRODUCT_COLUMNS)
    ).select(
        "position",
        "product_id",
        "product_name",
        "net_revenue",
        "total_units_sold",
        "avg_discount_pct",
    )


def product_ranking(products: DataFrame) -> DataFrame:
    """Rank the product summary by net revenue and by units sold."""
    return with_row_numbers(
        products,
        revenue_position=descending_order("net_revenue", *PRODUCT_COLUMNS),
        units_position=descending_order("total_units_sold", *PRODUCT_COLUMNS),
    ).orderBy("revenue_position")


def return_ranking(returns: DataFrame) -> DataFrame:
    """Rank products by descending return rate, with nulls last."""
    sort_order = descending_order("return_rate", *PRODUCT_COLUMNS)
    return with_row_numbers(returns, position=sort_order).orderBy("position")


def category_mix(products: DataFrame) -> DataFrame:
    """Compute revenue, units sold, revenue share and rank for each category."""
    categories = products.groupBy("category").agg(
        expr("sum(net_revenue) AS revenue"), expr("sum(total_units_sold) AS units")
    )
    ranked = with_row_numbers(
        categories, position=descending_order("revenue", "category")
    )
    return (
        ranked.withColumn("total", ranked.agg(F.sum("revenue")).scalar())
        .withColumn("revenue_share", ratio("revenue", "total"))
        .select("category", "revenue", "units", "revenue_share", "position")
    )


def region_ranking(regions: DataFrame) -> DataFrame:
    """Rank the region summary by descending net revenue."""
    sort_order = descending_order("net_revenue", "region")
    return with_row_numbers(regions, position=sort_order).orderBy("position")


def region_performance(regions: DataFrame) -> DataFrame:
    """Rank regions and compare each with the mean revenue of the valid `REGIONS`.

    Misspelt regions are listed but excluded from the mean, as their low volume would skew it down.
    """
    ranked = region_ranking(regions)
    valid_filter = f"FILTER (WHERE region IN ({sql_list(REGIONS)}))"
    totals = ranked.selectExpr(
        f"struct(sum(net_revenue) AS total, sum(net_revenue) {valid_filter} AS agreed_total,"
        f" count(*) {valid_filter} AS agreed)"
    )
    label_expr = "CASE sign(vs_mean) WHEN 1 THEN 'over' WHEN -1 THEN 'under' WHEN 0 THEN 'even' END"
    return (
        ranked.withColumn("overall", totals.scalar())
        .select("*", "overall.*")
        .select(
            *ranked.columns,
            ratio("net_revenue", "total").alias("share"),
            ratio("net_revenue * agreed - agreed_total", "agreed").alias("vs_mean"),
        )
        .withColumn("performance", expr(label_expr))
    )


def period_over_period(daily_revenue: DataFrame, date_range: DayRange) -> DataFrame:
    """Compare each day, week and month overlapping `date_range` with the previous period.

    Only days within the range are included. A period without sales is flagged as a gap and has
    null revenue rather than zero.
    """
    date_spine = daily_revenue.sparkSession.range(1, numPartitions=1).select(
        explode(date_range.days()).alias("sale_date")
    )
    periods = (
        daily_revenue.filter(date_range.covers("sale_date"))
        .select("sale_date", "net_revenue")
        .unionByName(date_spine, allowMissingColumns=True)
        .select(inline(calendar_periods("sale_date")), "net_revenue")
        .groupBy("grain", "period_start")
        .agg(expr("sum(net_revenue) AS net_revenue"))
    )
    return periods.selectExpr(
        "*",
        "lag(net_revenue) OVER (PARTITION BY grain ORDER BY period_start) AS previous_revenue",
    ).select(
        "*",
        expr("net_revenue - previous_revenue AS delta"),
        percent_change("net_revenue", "previous_revenue").alias("pct_change"),
        expr("net_revenue IS NULL AS is_gap"),
    )
