"""Staging, revenue fact and dashboard queries over the exported raw table."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.times import DayRange
from daybook.operators import dedup, facts, reports, staging
from daybook.operators.changes import diff_snapshots
from daybook.plans import marts
from daybook.plans.dashboard import open_dashboard
from daybook.plans.restate import restate_daily_revenue
from daybook.queries.common import (
    AUDIT_DAY,
    AUDIT_BEFORE_TS,
    merge_in_two_loads,
    new_warehouse,
    format_output,
    raw_sales,
    staged_orders,
)
from daybook.schema import DAILY_REVENUE, DQ_LOG, PRODUCT_COLUMNS, RAW_SALES

REPORTING_RANGE = DayRange(date(2025, 1, 1), date(2025, 2, 28))


def dedup_across_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw sales, keeping the earliest loaded row for each order unchanged."""
    return dedup.dedup_across_files(raw_sales(spark, data_dir))


def cast_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw timestamps, prices and discounts to their staging types without dropping rows."""
    typed_sales = staging.cast_sales(raw_sales(spark, data_dir))
    return format_output(typed_sales.select("row_id", *staging.TYPED_COLUMNS))


def stage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, valid orders with typed columns and line revenue."""
    return format_output(staged_orders(spark, data_dir).select(*staging.STAGED_COLUMNS))


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded gross, discount and net amounts for each order."""
    order_lines = staged_orders(spark, data_dir).selectExpr(
        "order_id", "sale_date", "gross", "gross - net AS discount", "net"
    )
    return format_output(order_lines)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers and revenue by sale date."""
    return format_output(_build_daily_revenue(spark, data_dir))


def daily_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue sorted by date, for the trend chart and its table."""
    return format_output(
        reports.daily_revenue_series(_build_daily_revenue(spark, data_dir))
    )


def revenue_for_day(
    spark: SparkSession, data_dir: str, day: date = AUDIT_DAY
) -> DataFrame:
    """Return the net revenue for the given day."""
    daily = facts.daily_revenue(staged_orders(spark, data_dir, day))
    return format_output(reports.revenue_for_day(daily, day))


def period_over_period(
    spark: SparkSession, data_dir: str, span: DayRange = REPORTING_RANGE
) -> DataFrame:
    """Compare daily, weekly and monthly revenue with the prior period, including empty periods."""
    return format_output(
        reports.period_over_period(_build_daily_revenue(spark, data_dir), span)
    )


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, orders, customers and order value as a single row."""
    return format_output(reports.headline_kpis(staged_orders(spark, data_dir)))


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units, revenue, mean price and mean discount by product."""
    return format_output(_build_product_summary(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 products by revenue."""
    return format_output(reports.top_products(_build_product_summary(spark, data_dir)))


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and by units sold."""
    return format_output(
        reports.product_ranking(_build_product_summary(spark, data_dir))
    )


def product_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate each product's unit return rate, treating negative quantities as returns."""
    return format_output(facts.product_return_rate(staged_orders(spark, data_dir)))


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's revenue, units and share of the total."""
    return format_output(reports.category_mix(_build_product_summary(spark, data_dir)))


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by region."""
    return format_output(_build_region_summary(spark, data_dir))


def region_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by revenue."""
    return format_output(reports.region_ranking(_build_region_summary(spark, data_dir)))


def region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's rank, share and deviation from the mean of the data contract regions."""
    return format_output(
        reports.region_performance(_build_region_summary(spark, data_dir))
    )


def materialize_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all marts and return control totals from the stored tables."""
    warehouse = new_warehouse(spark, data_dir, RAW_SALES)
    return format_output(
        marts.control_totals(marts.build_marts(spark, warehouse.folder))
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, then query them for every dashboard card and chart."""
    warehouse = new_warehouse(spark, data_dir, RAW_SALES, DQ_LOG)
    marts.build_marts(spark, warehouse.folder)
    return open_dashboard(spark, warehouse.folder).panels()


def dashboard_details(
    spark: SparkSession, data_dir: str, span: DayRange = REPORTING_RANGE
) -> DataFrame:
    """Build the marts, then query them for the period comparison and product return rates."""
    warehouse = new_warehouse(spark, data_dir, RAW_SALES)
    marts.build_marts(spark, warehouse.folder)
    dashboard = open_dashboard(spark, warehouse.folder)
    periods = format_output(dashboard.period_comparison(span)).withColumnRenamed(
        "grain", "panel"
    )
    products = format_output(dashboard.return_rates()).selectExpr(
        "*", "'product' AS panel"
    )
    return periods.unionByName(products, allowMissingColumns=True).select(
        *("panel", "position", "period_start", *PRODUCT_COLUMNS),
        *("net_revenue", "previous_revenue", "pct_change"),
        *("units_bought", "units_returned", "return_rate"),
    )


def restate_late_data(
    spark: SparkSession, data_dir: str, cutoff: datetime = AUDIT_BEFORE_TS
) -> DataFrame:
    """Write daily revenue as of `cutoff`, merge later rows, and label each day's merge action."""
    before, after = merge_in_two_loads(spark, data_dir, restate_daily_revenue, cutoff)
    daily_diff = diff_snapshots(
        before.read(DAILY_REVENUE),
        after.read(DAILY_REVENUE),
        ["sale_date"],
        changed="restated",
    )
    previous_revenue = "previous.net_revenue AS previous_net_revenue"
    return format_output(
        daily_diff.selectExpr(*DAILY_REVENUE.columns, previous_revenue, "action")
    )


def _build_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.daily_revenue(staged_orders(spark, data_dir))


def _build_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.product_summary(staged_orders(spark, data_dir))


def _build_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.region_summary(staged_orders(spark, data_dir))
