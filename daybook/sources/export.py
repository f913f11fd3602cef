"""Read exports: folders with one Parquet table per input, such as `raw_sales.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.schema import Table


def table_path(data_dir: str, table: Table) -> str:
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an exported table with its declared schema."""
    return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))
