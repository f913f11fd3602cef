"""Schema definitions for the input tables and the warehouse tables.

All timestamps are `timestamp_ntz` values in UTC, so no result depends on the session time zone.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Table:
    """A table's name and its ordered columns with their Spark SQL types.

    It is stored as Parquet, partitioned by `partition_by` and written with `options`.
    """

    name: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...] = ()
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


PRICE = "decimal(14,4)"
DISCOUNT = "decimal(7,4)"
MONEY = "decimal(30,2)"
VERSION_PRICE = "decimal(13,2)"

# The ten columns of a sales file, in the order defined by the data contract.
SALES_COLUMNS = {
    "order_id": "string",
    "order_timestamp": "string",
    "customer_id": "string",
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "qty": "int",
    "unit_price": "double",
    "discount_pct": "double",
    "region": "string",
}
LINEAGE_COLUMNS = {
    "_source_file": "string",
    "_file_hash": "string",
    "_loaded_at": "timestamp_ntz",
}
PRODUCT_COLUMNS = {
    "product_id": "string",
    "product_name": "string",
    "category": "string",
}
FINDING_COLUMNS = {
    "check_name": "string",
    "status": "string",
    "detail": "string",
    "file": "string",
}

# File-level diagnostics collected during parsing.
DIAGNOSTIC_COLUMNS = {
    "odd_header": "array<string>",
    "fault_code": "int",
    "loadable": "boolean",
    "skipped_records": "int",
}

# Exported tables: a landing area and a warehouse, each saved as plain Parquet.

LANDING_FILES = Table(
    "landing_files",
    {"path": "string", "arrived_at": "timestamp_ntz", "content": "string"},
)
RAW_SALES = Table("raw_sales", {"row_id": "bigint", **SALES_COLUMNS, **LINEAGE_COLUMNS})
LOADED_FILES = Table(
    "loaded_files",
    {"filename": "string", "file_hash": "string", "loaded_at": "timestamp_ntz"},
)
DQ_LOG = Table("dq_log", {"run_ts": "timestamp_ntz", **FINDING_COLUMNS})
PRODUCT_CATALOG = Table(
    "product_catalog", {"product_id": "string", "product_name": "string"}
)

# Tables maintained by ingestion. Columns missing from a seeded table are read as null.

DELIVERIES = Table(
    "delivered_records",
    {
        "path": "string",
        "file_hash": "string",
        "loaded_at": "timestamp_ntz",
        # Spark supports Parquet predicate pushdown on dates, but not on timestamp_ntz.
        "load_date": "date",
        **DIAGNOSTIC_COLUMNS,
        "record_no": "bigint",
        **dict.fromkeys(SALES_COLUMNS, "string"),
    },
)
# A loaded row has a source path and uses its record number as `row_id`; a seeded row has no path.
RAW_RECORD_COLUMNS = {
    **SALES_COLUMNS,
    **LINEAGE_COLUMNS,
    "_source_path": "string",
    "row_id": "bigint",
}
SALE_PERIOD_COLUMNS = {"sale_date": "date", "sale_month": "date"}
ORDERS = Table(
    "raw_sales", {**RAW_RECORD_COLUMNS, **SALE_PERIOD_COLUMNS}, ("sale_month",)
)
SEEDED_ROWS = Table("adopted_rows", RAW_SALES.columns)
SEEDED_DUPLICATES = Table("adopted_duplicates", {"row_id": "bigint"})
DUPLICATE_ROWS = Table("duplicate_rows", {**RAW_RECORD_COLUMNS, "sale_date": "date"})
RETRACTED_FILES = Table(
    "withdrawn_deliveries", {"_source_file": "string", "_file_hash": "string"}
)
RETRACTED_ROWS = Table("withdrawn_rows", RAW_RECORD_COLUMNS)
FILE_REGISTRY = Table(
    "loaded_files", {**LOADED_FILES.columns, "path": "string", "replaced": "boolean"}
)
DQ_FINDINGS = Table(
    "dq_log",
    {**DQ_LOG.columns, "path": "string", "column_name": "string", "measure": "bigint"},
)
LANDING_INDEX = Table(
    "landing_index",
    {
        "path": "string",
        "arrived_at": "timestamp_ntz",
        "size_bytes": "bigint",
        "file_hash": "string",
        "start": "bigint",
        "length": "bigint",
        "checksum": "bigint",
        "header_line": "binary",
        "records_before": "bigint",
    },
)
WATCHED_FILES = Table("watched_files", LANDING_INDEX.columns)
FILE_PROFILES = Table(
    "file_profiles",
    {
        "path": "string",
        **LOADED_FILES.columns,
        "fault": "string",
        "column_count": "int",
        "extra_columns": "string",
        "missing_columns": "string",
        "drifted": "boolean",
        "loadable": "boolean",
        "row_count": "bigint",
        "order_count": "bigint",
        "null_rows": "map<string,bigint>",
    },
)
LOAD_RUNS = Table(
    "load_runs",
    {
        "run_ts": "timestamp_ntz",
        "files_seen": "bigint",
        "files_loaded": "bigint",
        "rows_offered": "bigint",
        "duplicates_removed": "bigint",
        "total_rows": "bigint",
    },
)
GATE_DECISIONS = Table(
    "gate_decisions",
    {
        "run_ts": "timestamp_ntz",
        "path": "string",
        "decision": "string",
        "reason": "string",
        "column_count": "int",
        "duplicate_share": "double",
        "run_halted": "boolean",
    },
)
QUARANTINE = Table(
    "quarantine",
    {
        "run_ts": "timestamp_ntz",
        "path": "string",
        "arrived_at": "timestamp_ntz",
        "size_bytes": "bigint",
        "file_hash": "string",
        "outcome": "string",
        "reason": "string",
        "start": "bigint",
        "header_line": "binary",
        "records_before": "bigint",
        "bytes": "binary",
    },
)
FILE_ALERTS = Table(
    "file_alerts",
    {
        "path": "string",
        "check_name": "string",
        "column_name": "string",
        "arrived_at": "timestamp_ntz",
        "is_late": "boolean",
    },
)
DQ_PANEL = Table(
    "dq_panel",
    {
        **FINDING_COLUMNS,
        "first_run": "timestamp_ntz",
        "last_run": "timestamp_ntz",
        "times_logged": "bigint",
    },
)

# Marts.

DAILY_REVENUE = Table(
    "fct_daily_revenue",
    {
        "sale_date": "date",
        "order_count": "bigint",
        "unique_customers": "bigint",
        "net_revenue": MONEY,
        "gross_revenue": MONEY,
        "avg_order_value": MONEY,
    },
)
DAILY_SALES_TOTALS = Table(
    "agg_daily_sales",
    {
        "sale_date": "date",
        **PRODUCT_COLUMNS,
        "region": "string",
        "order_count": "bigint",
        "units": "bigint",
        "units_returned": "bigint",
        "net": "decimal(38,8)",
        "price_total": "decimal(24,4)",
        "discount_total": "decimal(17,4)",
    },
)
PRODUCT_SUMMARY = Table(
    "fct_product_summary",
    {
        **PRODUCT_COLUMNS,
        "order_count": "bigint",
        "total_units_sold": "bigint",
        "net_revenue": MONEY,
        "avg_unit_price": MONEY,
        "avg_discount_pct": "decimal(7,1)",
    },
)
PRODUCT_RETURNS = Table(
    "fct_product_returns",
    {
        **PRODUCT_COLUMNS,
        "net_revenue": MONEY,
        "units_bought": "bigint",
        "units_returned": "bigint",
        "return_rate": "double",
    },
)
REGION_SUMMARY = Table(
    "fct_region_summary",
    {"region": "string", "order_count": "bigint", "net_revenue": MONEY},
)
CURRENT_PRICES = Table(
    "current_prices",
    {**PRODUCT_COLUMNS, "avg_price": VERSION_PRICE, "effective_date": "date"},
)
PRODUCT_HISTORY = Table(
    "dim_products_scd2",
    {**CURRENT_PRICES.columns, "expiry_date": "date", "is_current": "boolean"},
)
