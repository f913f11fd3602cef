"""An append-only table that maintains one active row per order."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from daybook.operators.joins import join_null_safe
from daybook.operators.ranges import build_key_range_filter
from daybook.schema import Table
from daybook.sources.warehouse import Transaction, Snapshot, WriteResult

# Up to this many ids, a full index scan is faster than building a key range filter.
SHORT_HISTORY = 1_000_000
IDS_PER_PAGE = 2_000
# A full scan is also faster for a batch above both this row count and this share of the history.
BULK_ROWS = 500_000
BULK_SHARE = 1 / 8

# Metrics collected during a write. The set stays small because it holds only distinct dates.
_TOTALS = {
    "orders": "count(*)",
    "days": "concat_ws(' ', cast(collect_set(sale_date) AS array<string>))",
    "earliest": "string(min(_loaded_at))",
    "latest": "string(max(_loaded_at))",
}


@dataclass(frozen=True)
class OrderLedger:
    """Keeps the earliest record per order by `_loaded_at`, breaking ties on the `place` columns.

    Rows are clustered by sale month and date, so a query for a few days skips most of the data.
    A narrow, sorted index table holds their ids, and lookups for new orders read only the matching
    key ranges. Rows are deleted by writing tombstones to a third table, which is anti-joined on
    read, so history is never rewritten.
    """

    table: Table
    place: tuple[str, ...]

    @property
    def ids(self) -> Table:
        columns = {name: self.table.columns[name] for name in (*self._key, "sale_date")}
        small_page_options = {"parquet.page.row.count.limit": str(IDS_PER_PAGE)}
        return Table(f"{self.table.name}_ids", columns, options=small_page_options)

    @property
    def retired(self) -> Table:
        return Table(f"{self.table.name}_retired", self.ids.columns)

    def read(
        self, version: Snapshot, external_rows: DataFrame | None = None
    ) -> DataFrame:
        """Return the active rows from the table and from any `external_rows` (see `enlist`)."""
        rows = version.read(self.table)
        return self._counting(
            version, rows if external_rows is None else rows.unionByName(external_rows)
        )

    def holders(self, version: Snapshot, order_ids: DataFrame) -> DataFrame:
        """Return the active index entries for `order_ids`. The result may include other orders."""
        index_entries = version.read(self.ids)
        if self.size(version) > SHORT_HISTORY and not self._is_bulk(version, order_ids):
            index_entries = index_entries.filter(
                build_key_range_filter(order_ids, "order_id")
            )
        return self._counting(version, index_entries)

    def size(self, version: Snapshot) -> int:
        """Return the order count from metadata, without scanning the table."""
        return self._summary(version)["orders"]

    def admit(
        self,
        txn: Transaction,
        deduped_orders: DataFrame,
        order_ids: DataFrame,
        may_displace: bool,
    ) -> set[date]:
        """Merge deduplicated orders, skipping those whose existing record takes precedence.

        The existing record is kept unless `may_displace` is set and the new one sorts before it.
        `order_ids` is a cheaper source of the same order ids and may contain duplicates. Returns
        the sale dates that gained or lost an order.
        """
        existing = self.holders(txn, order_ids)
        summary = self._summary(txn)
        if summary["orders"]:
            deduped_orders = self._unbeaten(deduped_orders, existing, may_displace)
        inserted = self._add_ids(
            txn, txn.append(self.table, self.by_day(deduped_orders)).rows
        )
        affected_days = _written_sale_dates(inserted)
        if (
            may_displace
            and inserted.totals["orders"]
            and inserted.totals["earliest"] <= summary["latest"]
        ):
            superseded = join_null_safe(
                existing, inserted.rows.select("order_id"), ["order_id"], "semi"
            )
            affected_days |= self.retire(txn, superseded)
        return affected_days

    def enlist(self, txn: Transaction, deduped_orders: DataFrame) -> DataFrame:
        """Seed an empty ledger's index with externally stored orders and return the new entries."""
        return self._add_ids(
            txn, deduped_orders.withColumn("sale_date", lit(None))
        ).rows

    def retire(self, txn: Transaction, rows: DataFrame) -> set[date]:
        """Write tombstones for `rows`, which must be active, and return their sale dates."""
        tombstones = txn.append(self.retired, rows, **_TOTALS)
        summary = self._summary(txn)
        remaining = summary["orders"] - tombstones.totals["orders"]
        txn.notes[self.table.name] = summary | {"orders": remaining}
        return _written_sale_dates(tombstones)

    def purge(self, txn: Transaction) -> None:
        """Rewrite the table and its index in full, dropping tombstoned rows."""
        rows = txn.replace(self.table, self.by_day(self.read(txn))).rows
        txn.replace(self.ids, self.by_id(rows))
        txn.forget(self.retired)

    @staticmethod
    def by_day(rows: DataFrame) -> DataFrame:
        """Cluster rows by sale date. Spark splits skewed partitions and coalesces small ones."""
        return rows.hint("rebalance", "sale_date").sortWithinPartitions(
            "sale_month", "sale_date"
        )

    @staticmethod
    def by_id(rows: DataFrame) -> DataFrame:
        return rows.orderBy("order_id")

    @property
    def _key(self) -> list[str]:
        return ["order_id", "_loaded_at", *self.place]

    def _summary(self, version: Snapshot) -> dict:
        return version.notes.get(self.table.name, {"orders": 0, "latest": ""})

    def _is_bulk(self, version: Snapshot, order_ids: DataFrame) -> bool:
        return order_ids.count() > max(BULK_ROWS, self.size(version) * BULK_SHARE)

    def _counting(self, version: Snapshot, rows: DataFrame) -> DataFrame:
        if not version.has(self.retired):
            return rows
        return join_null_safe(rows, version.read(self.retired), self._key, "left_anti")

    def _add_ids(self, txn: Transaction, rows: DataFrame) -> WriteResult:
        inserted = txn.append(
            self.ids, rows.sortWithinPartitions("order_id"), **_TOTALS
        )
        summary = self._summary(txn)
        txn.notes[self.table.name] = {
            "orders": summary["orders"] + inserted.totals["orders"],
            "latest": max(summary["latest"], inserted.totals["latest"] or ""),
        }
        return inserted

    def _unbeaten(
        self, incoming: DataFrame, existing: DataFrame, may_displace: bool
    ) -> DataFrame:
        # Both sides have one row per order, so the join key is not skewed.
        tie_breaker = self.place[0]
        existing_keys = existing.selectExpr(
            "order_id AS _id", "_loaded_at AS _since", f"{tie_breaker} AS _tie"
        )
        keep_existing = "true"
        if may_displace:
            # Adopted rows have a null tie-breaker and always take precedence.
            keep_existing = f"""(_tie IS NULL OR _since < _loaded_at
                            OR _since = _loaded_at AND _tie <= {tie_breaker})"""
        # Deduplication left the incoming rows partitioned by id, which a null-safe join cannot
        # reuse. Join on plain equality and check the single null-id order, if any, separately.
        null_id_entry = broadcast(existing_keys.filter("_id IS NULL"))
        to_insert = incoming.join(
            existing_keys, expr(f"_id = order_id AND {keep_existing}"), "left_anti"
        )
        return to_insert.join(
            null_id_entry, expr(f"_id <=> order_id AND {keep_existing}"), "left_anti"
        )


def _written_sale_dates(write_result: WriteResult) -> set[date]:
    return set(map(date.fromisoformat, write_result.totals["days"].split()))
