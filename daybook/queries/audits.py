"""Audit queries that trace revenue lineage to files and loads and reconcile excluded rows."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import audit, facts, links, reconciliation
from daybook.operators.dedup import dedup_across_files
from daybook.plans import investigation
from daybook.queries.common import (
    AUDIT_DAY,
    AUDIT_BEFORE_TS,
    AUDIT_AFTER_TS,
    landing_table,
    new_warehouse,
    format_output,
    raw_sales,
    split_at_cutoff,
    staged_orders,
)
from daybook.schema import DQ_LOG, LOADED_FILES, RAW_SALES
from daybook.sources.export import read_table


def investigate_day(
    spark: SparkSession,
    data_dir: str,
    day: date = AUDIT_DAY,
    before: datetime = AUDIT_BEFORE_TS,
    after: datetime = AUDIT_AFTER_TS,
) -> DataFrame:
    """Return the files that changed a day's revenue between two timestamps, with their findings."""
    warehouse = new_warehouse(spark, data_dir, RAW_SALES, LOADED_FILES, DQ_LOG)
    return format_output(
        investigation.investigate_day(warehouse, day, before, after).files_behind_change
    )


def explain_revenue_change(
    spark: SparkSession,
    data_dir: str,
    before: datetime = AUDIT_BEFORE_TS,
    after: datetime = AUDIT_AFTER_TS,
) -> DataFrame:
    """Explain each day's change between two times as new rows minus duplicates and invalid rows."""
    loaded_rows, _ = split_at_cutoff(raw_sales(spark, data_dir), "_loaded_at", after)
    return format_output(
        audit.explain_revenue_change(
            loaded_rows, dedup_across_files(loaded_rows), before, after
        )
    )


def rows_per_source_file(
    spark: SparkSession, data_dir: str, day: date = AUDIT_DAY
) -> DataFrame:
    """Return the deduplicated row count and latest load time per file with `day` in its name."""
    filename_filter = audit.filename_contains_date("_source_file", day)
    return audit.rows_per_source_file(
        dedup_across_files(raw_sales(spark, data_dir), filename_filter)
    )


def file_load_history(
    spark: SparkSession, data_dir: str, day: date = AUDIT_DAY
) -> DataFrame:
    """Return the registration time of each file with `day` in its name."""
    return audit.file_load_history(read_table(spark, data_dir, LOADED_FILES), day)


def top_order_lines(
    spark: SparkSession, data_dir: str, day: date = AUDIT_DAY
) -> DataFrame:
    """Return a day's 20 largest orders."""
    return format_output(audit.top_order_lines(staged_orders(spark, data_dir, day)))


def revenue_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's revenue with the files named for that date and their failed checks."""
    daily_revenue = facts.daily_revenue(staged_orders(spark, data_dir))
    registry = read_table(spark, data_dir, LOADED_FILES)
    dq_log = read_table(spark, data_dir, DQ_LOG)
    return format_output(audit.revenue_audit_trail(daily_revenue, registry, dq_log))


def revenue_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily orders and revenue by source file."""
    return format_output(audit.revenue_lineage(staged_orders(spark, data_dir)))


def first_seen_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first order for each combination of product and discount."""
    return format_output(audit.first_seen_discounts(staged_orders(spark, data_dir)))


def revenue_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restatement history of daily revenue, by load."""
    return format_output(audit.revenue_by_load(staged_orders(spark, data_dir)))


def revenue_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion lag of orders, in days."""
    return format_output(audit.revenue_arrival_lag(staged_orders(spark, data_dir)))


def excluded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows excluded from revenue, with the exclusion reason."""
    return reconciliation.excluded_rows(raw_sales(spark, data_dir))


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return later duplicates that would have changed an order, with their revenue impact."""
    return format_output(reconciliation.ignored_corrections(raw_sales(spark, data_dir)))


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected outcome for each landed file's records if it were loaded now."""
    blocks = landing_table(spark, data_dir).blocks()
    return format_output(
        reconciliation.row_reconciliation(blocks, raw_sales(spark, data_dir))
    )


def registry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files with discrepancies between the raw table, the registry and the quality log."""
    registry = read_table(spark, data_dir, LOADED_FILES)
    dq_log = read_table(spark, data_dir, DQ_LOG)
    return reconciliation.registry_reconciliation(
        raw_sales(spark, data_dir), registry, dq_log
    )


def linked_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components of files that share orders, directly or transitively."""
    return links.linked_files(raw_sales(spark, data_dir))
