"""Landing area queries: file discovery, parsing and data quality checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.times import DayRange, timestamp_ntz_literal
from daybook.operators import (
    dedup,
    deliveries,
    file_checks,
    records,
    registry,
    validation,
)
from daybook.queries.common import (
    DELIVERY_MONTH,
    RUN_TIME,
    restore_landing_folder,
    landing_table,
)
from daybook.schema import LOADED_FILES
from daybook.sources.export import read_table
from daybook.sources.folder import LandingFolder


def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sales files in the main and late-arrival folders, with feed, date, size and hash."""
    return landing_table(spark, data_dir).files()


def file_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and MD5 hash that identify each file during a load."""
    return discover_files(spark, data_dir).select("path", "size_bytes", "file_hash")


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the new and changed files that the next load would process."""
    loaded_files_df = read_table(spark, data_dir, LOADED_FILES)
    pending_df = registry.pending_files(
        discover_files(spark, data_dir), loaded_files_df
    )
    return registry.classify_pending_files(pending_df, loaded_files_df)


def duplicate_content_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files with duplicate content, regardless of name, and the file each one duplicates."""
    loaded_files_df = read_table(spark, data_dir, LOADED_FILES)
    return deliveries.duplicate_content_files(
        discover_files(spark, data_dir), loaded_files_df
    )


def check_missing_dates(
    spark: SparkSession, data_dir: str, expected: DayRange = DELIVERY_MONTH
) -> DataFrame:
    """Check that every expected date has a file and report the missing dates."""
    return deliveries.check_missing_dates(discover_files(spark, data_dir), expected)


def check_delivery_sla(
    spark: SparkSession, data_dir: str, expected: DayRange = DELIVERY_MONTH
) -> DataFrame:
    """Check each feed's daily deliveries against the SLA and report misnamed files."""
    return deliveries.check_delivery_sla(discover_files(spark, data_dir), expected)


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each file's header fields to the columns of the expected schema."""
    return records.align_columns(landing_table(spark, data_dir).headers())


def read_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all loadable files from an on-disk landing folder, keeping values as strings."""
    landing = LandingFolder.scan(spark, restore_landing_folder(spark, data_dir))
    return records.read_records(landing.blocks()).select(*records.RECORD_COLUMNS)


def dedup_within_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first record per order in each file and cast the numeric columns."""
    deduped_df = dedup.dedup_within_file(_read_landing_records(spark, data_dir))
    return records.cast_numeric_columns(deduped_df).select(*records.RECORD_COLUMNS)


def add_lineage(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TIME
) -> DataFrame:
    """Deduplicate each file's records and add file name, hash and load time, as a load does."""
    deduped_df = dedup.dedup_within_file(_read_landing_records(spark, data_dir))
    return records.add_lineage(
        records.cast_numeric_columns(deduped_df), timestamp_ntz_literal(run_ts)
    )


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim values and return each file's distinct records with their occurrence counts."""
    return records.clean_rows(_read_landing_records(spark, data_dir))


def check_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files that are not valid CSV, with the failure reason."""
    return file_checks.check_parse(landing_table(spark, data_dir).headers())


def check_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the extra and missing columns of each parseable file."""
    headers_df = landing_table(spark, data_dir).headers()
    return file_checks.check_schema_drift(file_checks.compare_headers(headers_df))


def check_null_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts for files with missing order IDs, prices or quantities."""
    return file_checks.check_null_spike(_profile_landing_files(spark, data_dir))


def check_file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate order records within each file."""
    return file_checks.check_file_duplicates(_profile_landing_files(spark, data_dir))


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files with too few or too many orders."""
    return file_checks.check_row_count(_profile_landing_files(spark, data_dir))


def check_unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's non-null timestamp and numeric values that fail to parse."""
    return validation.check_unreadable_values(_read_landing_records(spark, data_dir))


def _read_landing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.read_records(landing_table(spark, data_dir).blocks())


def _profile_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_checks.profile_files(landing_table(spark, data_dir).blocks())
