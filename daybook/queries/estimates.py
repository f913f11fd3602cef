"""Approximate aggregates and statistical models for detecting anomalous days, files and orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.times import DayRange
from daybook.operators import drift, forecasts, outliers, pricing, sketches
from daybook.operators.dedup import dedup_across_files
from daybook.operators.file_checks import profile_files
from daybook.operators.staging import cast_sales, is_price_missing
from daybook.queries.common import (
    landing_table,
    format_output,
    raw_sales,
    materialize_staged_orders,
    staged_orders,
)

TRAINING_DAYS = DayRange(date(2025, 1, 1), date(2025, 2, 14))
FORECAST_DAYS = DayRange(date(2025, 2, 15), date(2025, 2, 28))


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts per day, week, month and overall."""
    return sketches.approx_unique_customers(staged_orders(spark, data_dir))


def approx_daily_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of order value, price and discount."""
    return sketches.approx_daily_quantiles(staged_orders(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose unit price is an outlier for the product."""
    orders_df = materialize_staged_orders(
        spark, data_dir, "order_id", "product_id", "unit_price"
    )
    return format_output(outliers.price_outliers(orders_df))


def estimate_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the value of otherwise valid orders by imputing their missing prices."""
    raw_df = raw_sales(spark, data_dir)
    prices_df = pricing.estimate_usual_prices(cast_sales(dedup_across_files(raw_df)))
    missing_price_df = cast_sales(dedup_across_files(raw_df, where=is_price_missing()))
    return format_output(pricing.estimate_missing_prices(missing_price_df, prices_df))


def score_corrupt_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each order by the rarity of its price, quantity and discount combination."""
    id_columns = ("order_id", "order_timestamp", "sale_date", "product_id")
    orders_df = materialize_staged_orders(
        spark, data_dir, *id_columns, "qty", "unit_price", "discount_pct"
    )
    return format_output(
        pricing.score_corrupt_orders(
            orders_df, pricing.estimate_usual_prices(orders_df)
        )
    )


def forecast_region_revenue(
    spark: SparkSession,
    data_dir: str,
    training: DayRange = TRAINING_DAYS,
    horizon: DayRange = FORECAST_DAYS,
) -> DataFrame:
    """Return forecast and actual daily revenue for each valid region over the forecast horizon."""
    orders_df = staged_orders(spark, data_dir)
    return format_output(
        forecasts.forecast_region_revenue(orders_df, training, horizon)
    )


def expected_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each landing file's order count with its feed's historical baseline."""
    profiles_df = profile_files(landing_table(spark, data_dir).blocks())
    return forecasts.expected_file_rows(raw_sales(spark, data_dir), profiles_df)


def match_drifted_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unknown header field to the most likely column in the expected schema."""
    column_profiles = drift.learn_column_shapes(raw_sales(spark, data_dir))
    return drift.match_drifted_columns(landing_table(spark, data_dir), column_profiles)
