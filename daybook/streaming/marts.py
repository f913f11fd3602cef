"""Marts updated incrementally from a stream of raw rows or data quality findings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daybook.operators.quality_log import merge_entries, panel_entries
from daybook.plans import restate
from daybook.plans.upsert import rewrite_rows_by_key
from daybook.schema import FINDING_COLUMNS, DQ_PANEL
from daybook.sources.warehouse import Transaction, Warehouse
from daybook.streaming.sink import write_stream


def stream_daily_revenue(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Restate the daily fact table for the dates affected by each micro-batch of raw rows."""
    input_df = raw.select(*restate.REVENUE_INPUT_COLUMNS)
    return write_stream(
        input_df, warehouse, "daily_revenue", restate.restate_daily_revenue, every
    )


def stream_current_prices(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Update the product history and each product's current version from a stream of raw rows."""
    input_df = raw.select(*restate.HISTORY_INPUT_COLUMNS)
    return write_stream(
        input_df, warehouse, "current_prices", restate.update_current_prices, every
    )


def stream_quality_panel(
    log: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert one row per distinct finding, with its first run, last run and occurrence count."""

    def upsert_batch(txn: Transaction, batch_df: DataFrame) -> None:
        def merge_with_batch(existing_df: DataFrame) -> DataFrame:
            return merge_entries(existing_df.unionByName(panel_entries(batch_df)))

        rewrite_rows_by_key(
            txn, DQ_PANEL, batch_df.select(*FINDING_COLUMNS), merge_with_batch
        )

    return write_stream(log, warehouse, "quality_panel", upsert_batch, every)
