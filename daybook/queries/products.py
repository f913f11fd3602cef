"""Queries that build and use the SCD Type 2 product history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import history
from daybook.operators.changes import diff_snapshots
from daybook.operators.staging import line_revenue
from daybook.plans import restate
from daybook.queries.common import (
    AUDIT_BEFORE_TS,
    merge_in_two_loads,
    format_output,
    materialize_staged_orders,
    staged_orders,
)
from daybook.schema import PRODUCT_COLUMNS, PRODUCT_HISTORY

_SNAPSHOT_INPUT = (*PRODUCT_COLUMNS, "order_timestamp", "sale_date", "unit_price")


def opening_price_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's name, category and price at its first sale of each day."""
    return format_output(history.opening_price_snapshot(staged_orders(spark, data_dir)))


def product_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one SCD2 version per product and sale date, using the day's opening price."""
    return format_output(history.product_history(staged_orders(spark, data_dir)))


def product_scd2_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one SCD2 version per product and sale date, using the day's mean price."""
    return format_output(
        history.versions(history.daily_mean_snapshot(staged_orders(spark, data_dir)))
    )


def product_scd2_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new SCD2 version only when a product's opening price, name or category changes."""
    snapshots = history.opening_price_snapshot(staged_orders(spark, data_dir))
    return format_output(history.versions(history.changed_snapshots(snapshots)))


def price_as_of_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the product version effective on its sale date."""
    input_columns = ("order_id", *_SNAPSHOT_INPUT, "qty", "discount_pct")
    orders = line_revenue(materialize_staged_orders(spark, data_dir, *input_columns))
    joined = history.price_as_of_join(orders, history.opening_price_snapshot(orders))
    order_columns = ("order_id", "sale_date", "product_id", "unit_price", "net")
    return format_output(
        joined.select(*order_columns, "version_name", "avg_price", "effective_date")
    )


def revenue_at_current_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate how each product's historical revenue would change at its current price."""
    orders = line_revenue(
        materialize_staged_orders(
            spark, data_dir, *_SNAPSHOT_INPUT, "qty", "discount_pct"
        )
    )
    snapshots = history.opening_price_snapshot(orders)
    return format_output(history.revenue_at_current_price(orders, snapshots))


def merge_product_history(
    spark: SparkSession, data_dir: str, cutoff: datetime = AUDIT_BEFORE_TS
) -> DataFrame:
    """Write the history as of `cutoff`, merge later rows, and label each version's merge action."""
    before, after = merge_in_two_loads(
        spark, data_dir, restate.merge_product_history, cutoff
    )
    history_diff = diff_snapshots(
        before.read(PRODUCT_HISTORY), after.read(PRODUCT_HISTORY), history.VERSION_KEY
    )
    return format_output(history_diff.drop("previous"))
