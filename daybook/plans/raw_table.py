"""The warehouse's raw table: the earliest record of every order, with its source file.

Duplicates remain in the adopted rows and the delivered records, where `all_copies` reads them for
audits. Loads never move adopted rows: the first load only indexes their ids to record which rows
survive deduplication. Use `migrate_adopted_rows` to move them.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from daybook.functions.times import DayRange
from daybook.operators.dedup import dedup_across_files, dedup_by_key, aggregate_by_order
from daybook.operators.joins import join_null_safe
from daybook.operators.records import add_lineage, cast_numeric_columns
from daybook.operators.staging import stage_dated_sales, with_sale_date
from daybook.plans.ledger import OrderLedger
from daybook.runtime import materialize_to_parquet
from daybook.schema import (
    SEEDED_DUPLICATES,
    SEEDED_ROWS,
    DELIVERIES,
    DUPLICATE_ROWS,
    DQ_FINDINGS,
    ORDERS,
    FILE_REGISTRY,
    RETRACTED_FILES,
    RETRACTED_ROWS,
)
from daybook.sizing import sized_for
from daybook.sources.warehouse import Transaction, Snapshot, Warehouse

LEDGER = OrderLedger(ORDERS, place=("_source_path", "row_id"))
DELIVERY_KEY_COLUMNS = list(RETRACTED_FILES.columns)

_DIRTY_DAYS_KEY = "days not yet in the marts"

# Adopted rows have no path and sort first; a new row's id is its position in its file.
_DEDUP_ORDER = "isnotnull(_source_path), _loaded_at, _source_path, row_id"


def adopt(
    warehouse: Warehouse,
    raw_sales: str | None = None,
    loaded_files: str | None = None,
    dq_log: str | None = None,
) -> None:
    """Seed an empty warehouse by registering existing Parquet tables in place.

    The raw table may contain duplicate orders, which readers skip, but `row_id` must be unique.
    """
    txn = warehouse.draft()
    if txn.parts:
        raise ValueError(f"the warehouse in {warehouse.folder} is not empty")
    for table, path in (
        (SEEDED_ROWS, raw_sales),
        (FILE_REGISTRY, loaded_files),
        (DQ_FINDINGS, dq_log),
    ):
        if path is not None:
            txn.adopt(table, path)
    txn.publish()


def has_unindexed_adopted_rows(snapshot: Snapshot) -> bool:
    """Return whether there are adopted rows that no load has indexed yet."""
    return snapshot.has(SEEDED_ROWS) and not snapshot.has(LEDGER.ids)


def tune_partitions_for_orders(snapshot: Snapshot) -> AbstractContextManager[None]:
    """Return a context manager that bounds task size for jobs over all stored orders."""
    return sized_for(snapshot.read(SEEDED_ROWS), snapshot.read(ORDERS))


def was_adopted() -> Column:
    """Return a predicate matching orders that were adopted rather than loaded from a file."""
    return col("_source_path").isNull()


def stored_orders(snapshot: Snapshot, where: Column | None = None) -> DataFrame:
    """Return one row per order, valid or not, with `sale_date`, optionally filtered by `where`."""
    if has_unindexed_adopted_rows(snapshot):
        return dedup_across_files(with_sale_date(_read_adopted_rows(snapshot)), where)
    adopted_orders = (
        _read_adopted_orders(snapshot) if snapshot.has(SEEDED_DUPLICATES) else None
    )
    orders = LEDGER.read(snapshot, adopted_orders)
    return orders if where is None else orders.filter(where)


def staged_orders(snapshot: Snapshot, where: Column | None = None) -> DataFrame:
    """Return the `stored_orders` that count toward revenue, typed and priced."""
    return stage_dated_sales(stored_orders(snapshot, where))


def all_copies(snapshot: Snapshot, loaded_on: DayRange | None = None) -> DataFrame:
    """Return all adopted and loaded rows, including duplicates, in the exported raw table schema.

    `loaded_on` optionally filters by load date. Here `row_id` is a struct that locates the row:
    its load time, path and record number, or a null path and the original id for an adopted row.
    As long as run timestamps increase, an order's lowest `row_id` identifies the record kept by
    deduplication. Retracted rows are excluded.
    """
    row_locator = expr(
        "struct(_loaded_at AS loaded_at, _source_path AS path, row_id AS record_no)"
    )
    return (
        _copies(snapshot, loaded_on)
        .withColumn("row_id", row_locator)
        .select(*SEEDED_ROWS.columns)
    )


def row_count(snapshot: Snapshot) -> int:
    """Return the stored row count, including adopted duplicates that the first load will drop."""
    if has_unindexed_adopted_rows(snapshot):
        return snapshot.read(SEEDED_ROWS).count()
    return LEDGER.size(snapshot)


def growth(snapshot: Snapshot, deliveries: DataFrame) -> int:
    """Return the change in `row_count` that `append_orders` would cause. Reads only order ids."""
    order_ids = deliveries.filter("record_no IS NOT NULL").select("order_id")
    is_unindexed = has_unindexed_adopted_rows(snapshot)
    existing = (
        snapshot.read(SEEDED_ROWS)
        if is_unindexed
        else LEDGER.holders(snapshot, order_ids)
    )
    combined_ids = existing.selectExpr("order_id", "1 AS stored").unionByName(
        order_ids, allowMissingColumns=True
    )
    counts_by_order = aggregate_by_order(combined_ids, "count(stored) AS stored")
    return counts_by_order.selectExpr("count(*) - coalesce(sum(stored), 0)").first()[0]


def prepare_for_load(txn: Transaction) -> int:
    """Index any adopted rows for `append_orders` and return the `row_count` before indexing."""
    rows_before = row_count(txn)
    _index_adopted_rows(txn)
    return rows_before


def append_orders(
    txn: Transaction, deliveries: DataFrame, may_displace: bool = False
) -> None:
    """Deduplicate delivered records and append the new orders.

    Within the batch, precedence is by earliest load time, then lowest path, then first line. An
    existing order is always kept, unless `may_displace` applies the same ordering to it too.
    """
    # A single shuffle deduplicates both within and across files.
    raw_rows = _to_raw_rows(deliveries)
    deduped_orders = with_sale_date(dedup_by_key(raw_rows, ["order_id"], _DEDUP_ORDER))
    _mark_days_dirty(
        txn,
        LEDGER.admit(txn, deduped_orders, raw_rows.select("order_id"), may_displace),
    )


def migrate_adopted_rows(txn: Transaction) -> None:
    """Move deduplicated adopted rows into the raw table's own files and archive the duplicates."""
    _index_adopted_rows(txn)
    if txn.has(SEEDED_DUPLICATES):
        duplicates = _read_adopted_rows(txn).join(
            txn.read(SEEDED_DUPLICATES), "row_id", "left_semi"
        )
        txn.append(DUPLICATE_ROWS, with_sale_date(duplicates))
        txn.append(ORDERS, LEDGER.by_day(_read_adopted_orders(txn)))
        txn.forget(SEEDED_DUPLICATES)


def withdraw(txn: Transaction, deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Retract all rows of the given deliveries and promote each affected order's next record.

    Returns the retracted orders and their replacements.
    """
    _index_adopted_rows(txn)
    new_retractions = deliveries.select(*DELIVERY_KEY_COLUMNS).subtract(
        txn.read(RETRACTED_FILES)
    )
    all_rows = _copies(txn)
    orders = stored_orders(txn)
    new_retractions = txn.append(RETRACTED_FILES, new_retractions).rows
    txn.append(
        RETRACTED_ROWS,
        all_rows.join(new_retractions, DELIVERY_KEY_COLUMNS, "left_semi"),
    )

    retracted_orders = materialize_to_parquet(
        orders.join(new_retractions, DELIVERY_KEY_COLUMNS, "left_semi"), "withdrawn"
    )
    order_ids = retracted_orders.select("order_id")
    candidates = join_null_safe(_copies(txn), order_ids, ["order_id"], "left_semi")
    replacements = materialize_to_parquet(
        with_sale_date(dedup_by_key(candidates, ["order_id"], _DEDUP_ORDER)), "heirs"
    )
    _mark_days_dirty(txn, LEDGER.retire(txn, retracted_orders))
    _mark_days_dirty(
        txn, LEDGER.admit(txn, replacements, order_ids, may_displace=False)
    )
    return retracted_orders, replacements


def get_dirty_days(snapshot: Snapshot) -> set[date]:
    """Return the sale dates that gained or lost an order since the marts were last refreshed."""
    return set(map(date.fromisoformat, snapshot.notes.get(_DIRTY_DAYS_KEY, [])))


def clear_dirty_days(txn: Transaction) -> None:
    txn.notes[_DIRTY_DAYS_KEY] = []


def _mark_days_dirty(txn: Transaction, days: set[date]) -> None:
    txn.notes[_DIRTY_DAYS_KEY] = sorted(map(str, get_dirty_days(txn) | days))


def _index_adopted_rows(txn: Transaction) -> None:
    """Index adopted rows and record their duplicates, once. Reads only ids and load times."""
    if has_unindexed_adopted_rows(txn):
        adopted_keys = _read_adopted_rows(txn).select(
            "order_id", "_loaded_at", "_source_path", "row_id"
        )
        with sized_for(adopted_keys):
            index_entries = LEDGER.enlist(txn, dedup_across_files(adopted_keys))
            txn.append(
                SEEDED_DUPLICATES,
                adopted_keys.join(index_entries, "row_id", "left_anti"),
            )


def _read_adopted_rows(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(SEEDED_ROWS).withColumn(
        "_source_path", lit(None).cast("string")
    )


def _read_adopted_orders(snapshot: Snapshot) -> DataFrame:
    duplicates = snapshot.read(SEEDED_DUPLICATES)
    return with_sale_date(
        _read_adopted_rows(snapshot).join(duplicates, "row_id", "left_anti")
    )


def _copies(snapshot: Snapshot, loaded_on: DayRange | None = None) -> DataFrame:
    delivered = snapshot.read(DELIVERIES)
    adopted = _read_adopted_rows(snapshot)
    if loaded_on:
        delivered = delivered.filter(loaded_on.covers("load_date"))
        adopted = adopted.filter(loaded_on.covers("date(_loaded_at)"))
    all_rows = _to_raw_rows(delivered).unionByName(adopted)
    return all_rows.join(
        snapshot.read(RETRACTED_FILES), DELIVERY_KEY_COLUMNS, "left_anti"
    )


def _to_raw_rows(deliveries: DataFrame) -> DataFrame:
    records = cast_numeric_columns(deliveries.filter("record_no IS NOT NULL"))
    return add_lineage(records, col("loaded_at")).withColumnsRenamed(
        {"path": "_source_path", "record_no": "row_id"}
    )
