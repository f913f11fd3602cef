"""Data quality checks on the raw table and reports on the data quality log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import dedup, quality_log, reconciliation, validation
from daybook.queries.common import format_output, raw_sales, staged_orders
from daybook.schema import DQ_LOG, PRODUCT_CATALOG
from daybook.sources.export import read_table


def check_cross_file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per load date that duplicate a previously loaded order."""
    raw = raw_sales(spark, data_dir)
    return dedup.check_cross_file_duplicates(raw, dedup.dedup_across_files(raw))


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw value that violates the data contract, with the violated rule."""
    catalog = read_table(spark, data_dir, PRODUCT_CATALOG)
    return validation.contract_violations(raw_sales(spark, data_dir), catalog)


def check_product_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders with no catalog entry matching their product ID and name."""
    catalog = read_table(spark, data_dir, PRODUCT_CATALOG)
    return validation.check_product_reference(staged_orders(spark, data_dir), catalog)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile quantity, price and discount per source file: range, mean and standard deviation."""
    return validation.column_profile(raw_sales(spark, data_dir))


def feed_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize files, rows, duplicate and invalid rows, failed files and revenue per feed."""
    raw = raw_sales(spark, data_dir)
    dq_log = read_table(spark, data_dir, DQ_LOG)
    return format_output(
        reconciliation.feed_scorecard(raw, dedup.dedup_across_files(raw), dq_log)
    )


def dq_status_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct finding with its latest run timestamp, failures first."""
    return quality_log.status_panel(read_table(spark, data_dir, DQ_LOG))


def dq_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct findings with FAIL, WARN and PASS status."""
    return quality_log.status_counts(read_table(spark, data_dir, DQ_LOG))


def recent_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failures and warnings logged within 48 hours of the latest run."""
    return quality_log.recent_findings(read_table(spark, data_dir, DQ_LOG))


def dedup_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings for checks that removed duplicate orders."""
    return quality_log.dedup_findings(read_table(spark, data_dir, DQ_LOG))
