"""Cast, validate and price raw rows to build the staged orders used by all revenue metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer, expr

from daybook.functions.times import parse_order_time, sale_month
from daybook.operators.filters import filter_without_pushdown
from daybook.schema import DISCOUNT, PRICE, SALES_COLUMNS

TYPED_COLUMNS = (*SALES_COLUMNS, "_source_file", "_loaded_at")
STAGED_COLUMNS = (*TYPED_COLUMNS, "gross", "net")

# Maps each required column to the rejection reason reported when it is null.
REQUIRED_COLUMN_REASONS = {
    "order_id": "no_order_id",
    "unit_price": "no_price",
    "qty": "no_qty",
    "order_timestamp": "bad_timestamp",
}
IS_VALID = "({})".format(
    " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMN_REASONS)
)


def cast_sales(df: DataFrame) -> DataFrame:
    """Cast the timestamp, price and discount columns, and add `sale_date`.

    Values that fail to parse or overflow their type become null, except discounts, which become 0.
    """
    return _cast_values(df).withColumn("sale_date", expr("date(order_timestamp)"))


def with_sale_date(df: DataFrame) -> DataFrame:
    """Add `sale_date` and `sale_month` to raw rows, leaving the source columns unchanged."""
    # The generator prevents a multi-date filter from re-parsing the timestamp for each date.
    sale_date = explode_outer(array(parse_order_time("order_timestamp").cast("date")))
    return df.withColumn("sale_date", sale_date).withColumn("sale_month", sale_month())


def _cast_values(df: DataFrame) -> DataFrame:
    typed_columns = {
        "order_timestamp": parse_order_time("order_timestamp"),
        "unit_price": expr(f"try_cast(unit_price AS {PRICE})"),
        "discount_pct": expr(
            f"coalesce(try_cast(discount_pct AS {DISCOUNT}), cast(0 AS {DISCOUNT}))"
        ),
    }
    return df.withColumns(typed_columns)


def line_revenue(typed_df: DataFrame) -> DataFrame:
    """Add each row's exact, unrounded `gross` and `net` amounts."""
    return typed_df.selectExpr(
        "*", "qty * unit_price AS gross", "qty * unit_price * (1 - discount_pct) AS net"
    )


def cast_and_price_sales(df: DataFrame) -> DataFrame:
    """Cast all rows and add line revenue. Filter on `IS_VALID` to exclude invalid rows."""
    return line_revenue(cast_sales(df))


def stage_sales(deduplicated_df: DataFrame) -> DataFrame:
    """Build staged orders from deduplicated raw rows.

    Deduplication runs before validation, so an order whose first occurrence is invalid is dropped
    even if a later duplicate is valid.
    """
    return line_revenue(filter_without_pushdown(cast_sales(deduplicated_df), IS_VALID))


def stage_dated_sales(deduplicated_df: DataFrame) -> DataFrame:
    """Like `stage_sales`, for rows that had `with_sale_date` applied before they were stored.

    Reuses the stored `sale_date`, so date filters are pushed down to the scan and the timestamp
    is only parsed by queries that use it.
    """
    is_valid = IS_VALID.replace("order_timestamp", "sale_date")
    return line_revenue(
        filter_without_pushdown(_cast_values(deduplicated_df), is_valid)
    )


def invalid_reason() -> Column:
    """Return the first rejection reason for a typed row, or null if the row is valid."""
    cases = " ".join(
        f"WHEN {name} IS NULL THEN '{reason}'"
        for name, reason in REQUIRED_COLUMN_REASONS.items()
    )
    return expr(f"CASE {cases} END")


def timestamp_matches_day(day: date) -> Column:
    """Match raw rows whose timestamp starts with `day`. Staging them yields that day's orders."""
    return expr(f"startswith(ltrim(order_timestamp), '{day}')")


def is_price_missing() -> Column:
    """Match raw rows whose price is null or cannot be cast."""
    return expr(f"try_cast(unit_price AS {PRICE}) IS NULL")
