"""Shared inputs, default dates and output formatting for the built-in queries."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import DecimalType, StructField

from daybook.functions.times import DayRange, timestamp_ntz_literal
from daybook.operators.dedup import dedup_across_files
from daybook.operators.staging import stage_sales, timestamp_matches_day
from daybook.plans.raw_table import adopt
from daybook.runtime import scratch_folder, materialize_to_parquet
from daybook.schema import LANDING_FILES, RAW_SALES, Table
from daybook.sources.export import read_table, table_path
from daybook.sources.folder import unpack
from daybook.sources.landing import LandingTable
from daybook.sources.warehouse import Transaction, Snapshot, Warehouse

# The month covered by the files in the landing area, and the timestamp of their load.
DELIVERY_MONTH = DayRange(date(2025, 3, 1), date(2025, 3, 31))
RUN_TIME = datetime(2025, 4, 8, 2)

# The sale date to audit, and the two as-of timestamps at which its revenue is compared.
AUDIT_DAY = date(2025, 2, 17)
AUDIT_BEFORE_TS = datetime(2025, 2, 18, 12)
AUDIT_AFTER_TS = datetime(2025, 2, 19, 12)

# The end date of current versions, 9999-12-31, is out of range for pandas and many reporting tools.
_STRING_DATE_COLUMNS = ("effective_date", "expiry_date")


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_SALES)


def staged_orders(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Deduplicate and stage the exported raw sales, optionally filtered to one day."""
    return stage_sales(
        dedup_across_files(
            raw_sales(spark, data_dir), day and timestamp_matches_day(day)
        )
    )


def materialize_staged_orders(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize the given staged order columns for queries that read them more than once."""
    return materialize_to_parquet(
        staged_orders(spark, data_dir).select(*columns), "staged"
    )


def landing_table(spark: SparkSession, data_dir: str) -> LandingTable:
    return LandingTable.of(read_table(spark, data_dir, LANDING_FILES))


def restore_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the exported landing files to disk and return the folder path."""
    return unpack(read_table(spark, data_dir, LANDING_FILES))


def new_warehouse(spark: SparkSession, data_dir: str, *tables: Table) -> Warehouse:
    """Create a scratch warehouse, seeded with the given exported tables, if any."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    if tables:
        adopt(
            warehouse, **{table.name: table_path(data_dir, table) for table in tables}
        )
    return warehouse


def merge_in_two_loads(
    spark: SparkSession,
    data_dir: str,
    merge: Callable[[Transaction, DataFrame], None],
    cutoff: datetime,
) -> list[Snapshot]:
    """Merge raw rows into a new warehouse in two batches, split by load time at `cutoff`.

    Returns the warehouse snapshot after each batch.
    """
    warehouse = new_warehouse(spark, data_dir)
    snapshots = []
    for batch_df in split_at_cutoff(raw_sales(spark, data_dir), "_loaded_at", cutoff):
        transaction = warehouse.draft()
        merge(transaction, batch_df)
        transaction.publish()
        snapshots.append(warehouse.version())
    return snapshots


def split_at_cutoff(
    df: DataFrame, timestamp_col: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with `timestamp_col` at or before `cutoff` and the rest, including nulls."""
    within_cutoff = col(timestamp_col) <= timestamp_ntz_literal(cutoff)
    return df.where(within_cutoff), df.where(~within_cutoff | isnull(timestamp_col))


def format_output(df: DataFrame) -> DataFrame:
    """Cast decimals to doubles and effective/expiry dates to strings. Apply as the final step."""
    return df.selectExpr(*map(_output_column_expr, df.schema))


def _output_column_expr(field: StructField) -> str:
    if isinstance(field.dataType, DecimalType):
        return f"double({field.name}) AS {field.name}"
    if field.name in _STRING_DATE_COLUMNS:
        return f"string({field.name}) AS {field.name}"
    return field.name
