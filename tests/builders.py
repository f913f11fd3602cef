"""Builders for small test inputs. All orders, customers and files in the tests are synthetic."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from daybook import schema
from daybook.operators.dedup import dedup_across_files
from daybook.operators.staging import stage_sales
from daybook.sources.landing import LandingTable

HEADER = ",".join(schema.SALES_COLUMNS)
DEFAULT_ARRIVED_AT = datetime(2025, 3, 2, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_EXPORT_TABLES = (
    schema.LANDING_FILES,
    schema.RAW_SALES,
    schema.LOADED_FILES,
    schema.DQ_LOG,
    schema.PRODUCT_CATALOG,
)


def order_id(number: int) -> str:
    return f"ORD{number:015d}"


def sale(number: int, **changes: object) -> dict:
    """Build a valid order worth 10 dollars, applying `changes` as field overrides."""
    return {
        "order_id": order_id(number),
        "order_timestamp": "2025-03-01T09:00:00",
        "customer_id": "C00001",
        "product_id": "P001",
        "product_name": "Lamp",
        "category": "Home",
        "qty": 1,
        "unit_price": 10.0,
        "discount_pct": 0.0,
        "region": "North",
        **changes,
    }


def line(number: int, **changes: object) -> str:
    """Format a `sale` as a CSV line. Values are written verbatim, without quoting."""
    values = sale(number, **changes).values()
    return ",".join("" if value is None else str(value) for value in values)


def make_csv(*lines: str, header: str = HEADER) -> str:
    return "\n".join([header, *lines, ""])


def make_orders_csv(order_numbers: Iterable[int], **changes: object) -> str:
    return make_csv(*[line(number, **changes) for number in order_numbers])


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def make_raw_rows(sales: Iterable[dict]) -> list[dict]:
    """Add sequential row IDs and default lineage columns to sales that do not set their own."""
    lineage = {
        "_source_file": "a_2025-03-01.csv",
        "_file_hash": "0",
        "_loaded_at": DEFAULT_ARRIVED_AT,
    }
    return [{"row_id": row_id, **lineage, **row} for row_id, row in enumerate(sales, 1)]


def make_landing_rows(
    files: Mapping[str, str], arrived_at: datetime = DEFAULT_ARRIVED_AT
) -> list[dict]:
    return [
        {"path": path, "arrived_at": arrived_at, "content": content}
        for path, content in files.items()
    ]


def make_arrow_table(table: schema.Table, rows: Iterable[dict]) -> pa.Table:
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_df(
    spark: SparkSession, table: schema.Table, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def make_raw_df(spark: SparkSession, sales: Iterable[dict]) -> DataFrame:
    return make_df(spark, schema.RAW_SALES, make_raw_rows(sales))


def make_staged_df(spark: SparkSession, sales: Iterable[dict]) -> DataFrame:
    return stage_sales(dedup_across_files(make_raw_df(spark, sales)))


def landing(
    spark: SparkSession, files: Mapping[str, str], **options: int
) -> LandingTable:
    return LandingTable.of(
        make_df(spark, schema.LANDING_FILES, make_landing_rows(files)), **options
    )


def write_landing_folder(
    folder: Path, files: Mapping[str, str], arrived_at: datetime = DEFAULT_ARRIVED_AT
) -> str:
    """Write files to a landing folder on disk, with `arrived_at` as their modification time."""
    mtime = arrived_at.replace(tzinfo=timezone.utc).timestamp()
    folder.mkdir(exist_ok=True)
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content.encode())
        os.utime(folder / path, (mtime, mtime))
    return str(folder)


def write_export(folder: Path, **tables: Iterable[dict]) -> str:
    """Write a Parquet export. Omitted tables are written empty."""
    for table in _EXPORT_TABLES:
        arrow_table = make_arrow_table(table, tables.get(table.name, []))
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)
