"""Compact the parts written by batch and streaming loads without changing any metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from daybook import schema
from daybook.functions.money import round_to_cents
from daybook.operators.staging import IS_VALID, cast_and_price_sales
from daybook.plans import ingest, raw_table, restate
from daybook.runtime import run_concurrently
from daybook.schema import Table
from daybook.sources.warehouse import Transaction, Snapshot, Warehouse

log = logging.getLogger(__name__)

_MERGED_PARTS_KEY = "merged parts"
_UNSORTED_TABLES = (
    schema.CURRENT_PRICES,
    schema.FILE_ALERTS,
    schema.DQ_FINDINGS,
    schema.GATE_DECISIONS,
    schema.LOAD_RUNS,
    schema.PRODUCT_HISTORY,
    schema.DQ_PANEL,
    schema.QUARANTINE,
    schema.FILE_REGISTRY,
)


def compact(spark: SparkSession, warehouse_path: str, full: bool = False) -> None:
    """Merge each table's parts and cluster all orders, including adopted ones, by sale date.

    Adopted duplicates are moved to `duplicate_rows`. Compaction is incremental by default:
    already compacted parts are skipped, so the cost scales with new data. With `full`, those parts
    are merged too and retired rows are purged. Changes are committed atomically at the end, so an
    interrupted job leaves the existing tables intact.
    """
    warehouse = Warehouse(spark, warehouse_path)
    ingest.finish_load(warehouse)
    txn = warehouse.draft()
    raw_table.migrate_adopted_rows(txn)

    compacted_parts = set(txn.notes.get(_MERGED_PARTS_KEY, []))
    merge = partial(_merge_parts, txn, set() if full else compacted_parts)
    jobs = [partial(merge, table, _rebalance) for table in _UNSORTED_TABLES]
    # Records are already in load order, which enables data skipping by date in audits.
    jobs.append(partial(merge, schema.DELIVERIES, lambda rows: rows))
    for ledger in (raw_table.LEDGER, *restate.LEDGERS):
        if full and txn.has(ledger.retired):
            jobs.append(partial(ledger.purge, txn))
        else:
            jobs.append(partial(merge, ledger.table, ledger.by_day))
            jobs.append(partial(merge, ledger.ids, ledger.by_id))
            jobs.append(partial(merge, ledger.retired, _rebalance))
    run_concurrently(spark, *jobs)

    previous_parts = warehouse.version(txn.number - 1).parts
    if txn.parts == previous_parts:
        log.info("there is nothing to merge")
        return
    txn.notes[_MERGED_PARTS_KEY] = sorted(
        _flatten_parts(txn.parts) - (_flatten_parts(previous_parts) - compacted_parts)
    )
    txn.publish()


def daily_control_totals(snapshot: Snapshot) -> DataFrame:
    """Total the retained rows, duplicates, files, orders and revenue per sale date, even null."""
    retained_df = cast_and_price_sales(raw_table.stored_orders(snapshot)).selectExpr(
        "sale_date", "true AS kept", "_source_file", f"if({IS_VALID}, net, NULL) AS net"
    )
    duplicates_df = snapshot.read(schema.DUPLICATE_ROWS).selectExpr(
        "sale_date", "false AS kept"
    )
    return (
        retained_df.unionByName(duplicates_df, allowMissingColumns=True)
        .groupBy("sale_date")
        .agg(
            expr("count_if(kept) AS kept_rows"),
            expr("count_if(NOT kept) AS duplicate_rows"),
            expr("count(DISTINCT _source_file) AS source_files"),
            expr("count(net) AS order_count"),
            round_to_cents("coalesce(sum(net), 0)").alias("net_revenue"),
        )
    )


def _merge_parts(
    draft: Transaction,
    settled: set[str],
    table: Table,
    arrange: Callable[[DataFrame], DataFrame],
) -> None:
    parts = [part for part in draft.parts_of(table) if part not in settled]
    if len(parts) > 1:
        draft.replace_parts(table, parts, arrange(draft.read_parts(table, parts)))


def _rebalance(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance")


def _flatten_parts(parts_by_table: dict[str, list[str]]) -> set[str]:
    return {part for table_parts in parts_by_table.values() for part in table_parts}
