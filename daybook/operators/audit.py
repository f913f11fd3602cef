"""Audit queries that trace daily revenue to source files and explain changes between loads."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, xxhash64

from daybook.functions.filenames import extract_date_strings
from daybook.functions.money import percent_change, round_to_cents
from daybook.functions.times import timestamp_ntz_literal
from daybook.operators.facts import net_revenue, order_count
from daybook.operators.quality_log import findings_per_file
from daybook.operators.ranking import descending_order, top_n, with_row_numbers
from daybook.operators.staging import IS_VALID, cast_and_price_sales

TOP_ORDER_LINES = 20


def filename_contains_date(filename: str, day: date) -> Column:
    """Check for the date anywhere in a filename, so resent and renamed files also match."""
    return expr(f"contains({filename}, '{day}')")


def rows_per_source_file(deduped: DataFrame) -> DataFrame:
    """Return the deduplicated row count and latest load time for each source file."""
    return deduped.groupBy(col("_source_file").alias("source_file")).agg(
        expr("count(*) AS row_count"), expr("max(_loaded_at) AS loaded_at")
    )


def file_load_history(registry: DataFrame, day: date) -> DataFrame:
    """List the files whose names contain the given date, in registration order."""
    entries = registry.filter(filename_contains_date("filename", day)).select(
        "filename", "loaded_at"
    )
    return with_row_numbers(entries, position=["loaded_at", "filename"]).orderBy(
        "position"
    )


def top_order_lines(orders: DataFrame, limit: int = TOP_ORDER_LINES) -> DataFrame:
    """Return the top orders by net amount, rounded to cents, to spot price or discount errors."""
    lines = orders.withColumn("line_revenue", round_to_cents("net"))
    return top_n(lines, limit, descending_order("line_revenue", "order_id")).select(
        "position", "order_id", "qty", "unit_price", "discount_pct", "line_revenue"
    )


def files_behind_change(
    orders: DataFrame,
    registry: DataFrame,
    quality_log: DataFrame,
    before: datetime,
    after: datetime,
) -> DataFrame:
    """Break down the revenue change between two times by source file, with quality check counts."""
    changes_by_file = (
        orders.filter(col("_loaded_at") <= timestamp_ntz_literal(after))
        .withColumn("added", col("_loaded_at") > timestamp_ntz_literal(before))
        .groupBy(col("_source_file").alias("source_file"))
        .agg(
            expr("sum(if(added, 0, net)) AS net_before"),
            expr("sum(net) AS net_after"),
            expr("sum(if(added, net, 0)) AS net_change"),
            expr("count_if(added) AS orders_added"),
        )
    )
    registered = registry.selectExpr(
        "filename AS source_file", "loaded_at AS registered_at"
    )
    return (
        changes_by_file.join(registered, "source_file", "left")
        .join(findings_per_file(quality_log).drop("findings"), "source_file", "left")
        .fillna(0, ["failures", "warnings"])
    )


def revenue_audit_trail(
    daily: DataFrame, registry: DataFrame, quality_log: DataFrame
) -> DataFrame:
    """Join daily revenue to the files named for each date and count their failed checks.

    Dates are extracted from the filenames first, turning a substring match into an equi-join.
    """
    files = registry.select(
        col("filename").alias("source_file"),
        col("loaded_at").alias("file_loaded_at"),
        explode(extract_date_strings("filename")).alias("day"),
    )
    return (
        files.join(
            findings_per_file(quality_log.filter("status = 'FAIL'")),
            "source_file",
            "left",
        )
        .join(daily, expr("day = string(sale_date)"))
        .selectExpr(
            "sale_date",
            "net_revenue",
            "order_count",
            "file_loaded_at",
            "source_file",
            "coalesce(failures, 0) AS dq_failures",
        )
    )


def revenue_lineage(orders: DataFrame) -> DataFrame:
    """Trace each day's revenue to its source files, regardless of the dates in their names.

    The audit trail matches on filename only, so it misses rows where `named_for_day` is false.
    """
    return (
        orders.groupBy("sale_date", col("_source_file").alias("source_file"))
        .agg(order_count(), net_revenue(), expr("max(_loaded_at) AS loaded_at"))
        .withColumn("named_for_day", expr("contains(source_file, string(sale_date))"))
    )


def first_seen_discounts(orders: DataFrame) -> DataFrame:
    """Return the first use of each discount per product and the highest discount on prior days."""
    discounts = (
        orders.groupBy(
            xxhash64("product_id", "discount_pct"), "product_id", "discount_pct"
        )
        .agg(
            expr("min(struct(order_timestamp, order_id, _source_file)) AS first"),
            order_count(),
        )
        .selectExpr(
            "product_id",
            "discount_pct",
            "date(first.order_timestamp) AS first_date",
            "first.order_id AS first_order_id",
            "first._source_file AS source_file",
            "order_count",
        )
    )
    prior_days_window = """PARTITION BY product_id ORDER BY unix_date(first_date)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    return discounts.selectExpr(
        "*", f"max(discount_pct) OVER ({prior_days_window}) AS highest_before"
    )


def explain_revenue_change(
    raw: DataFrame, deduped: DataFrame, before: datetime, after: datetime
) -> DataFrame:
    """Split each day's revenue change between two times into arrivals, duplicates and invalid rows.

    A day's amounts sum to its total change. Rows that cannot be priced are counted and valued at 0.
    Duplicates are computed as all arrivals minus deduplicated arrivals, avoiding a row-level join.
    """
    is_loaded = col("_loaded_at") <= timestamp_ntz_literal(after)
    is_new = col("_loaded_at") > timestamp_ntz_literal(before)
    arrivals = cast_and_price_sales(raw.filter(is_loaded & is_new)).selectExpr(
        "sale_date", "net", "'all' AS kind"
    )
    classified = cast_and_price_sales(
        deduped.filter(is_loaded).withColumn("arrived", is_new)
    ).selectExpr(
        "sale_date",
        "net",
        f"""CASE WHEN {IS_VALID} THEN if(arrived, 'counted', 'earlier')
                 WHEN arrived THEN 'invalid'
            END AS kind""",
    )
    daily_totals = (
        arrivals.unionByName(classified)
        .groupBy("sale_date")
        .pivot("kind", ["all", "counted", "invalid", "earlier"])
        .agg(expr("count(*) AS rows"), expr("cast(sum(net) AS decimal(35,8)) AS net"))
        .fillna(0)
    )
    causes = """stack(3,
        'arrivals', all_rows, cast(all_net AS decimal(37,8)),
        'duplicates_removed', all_rows - counted_rows - invalid_rows,
            counted_net + invalid_net - all_net,
        'invalid_excluded', invalid_rows, cast(-invalid_net AS decimal(37,8))
    ) AS (cause, row_count, amount)"""
    return daily_totals.selectExpr(
        "sale_date",
        causes,
        "earlier_net AS net_before",
        "earlier_net + counted_net AS net_after",
    ).filter("row_count > 0")


def revenue_by_load(orders: DataFrame) -> DataFrame:
    """Return each sale date's cumulative revenue as of each load date that added orders to it."""
    running_window = "(PARTITION BY sale_date ORDER BY load_date)"
    return (
        orders.groupBy("sale_date", expr("date(_loaded_at) AS load_date"))
        .agg(expr("count(*) AS orders_added"), expr("sum(net) AS net"))
        .withColumn("net_revenue", round_to_cents(f"sum(net) OVER {running_window}"))
        .selectExpr(
            "* EXCEPT (net)",
            f"lag(net_revenue) OVER {running_window} AS previous_revenue",
        )
        .withColumn("pct_change", percent_change("net_revenue", "previous_revenue"))
    )


def revenue_arrival_lag(orders: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by the number of days from sale to load.

    The unpartitioned windows stay small because there is only one row per day of lag.
    """
    cumulative_share = (
        "sum(order_count) OVER (ORDER BY lag_days) / sum(order_count) OVER ()"
    )
    return (
        orders.groupBy(expr("datediff(date(_loaded_at), sale_date) AS lag_days"))
        .agg(order_count(), net_revenue())
        .selectExpr("*", f"{cumulative_share} AS cumulative_order_share")
    )
