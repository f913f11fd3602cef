"""Warehouse audits that trace the outcome of every adopted or loaded row."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from daybook.operators import audit, dedup, links, outliers, reconciliation, validation
from daybook.operators.registry import current_entries
from daybook.plans import raw_table
from daybook.schema import DAILY_REVENUE, DELIVERIES, DQ_FINDINGS, FILE_REGISTRY
from daybook.sources.warehouse import Snapshot, Warehouse


@dataclass(frozen=True)
class AuditInputs:
    """Input tables for the audits, read from a single warehouse snapshot."""

    version: Snapshot
    product_catalog: DataFrame | None = None

    @property
    def copies(self) -> DataFrame:
        return raw_table.all_copies(self.version)

    @property
    def first_copies(self) -> DataFrame:
        return raw_table.stored_orders(self.version)

    @property
    def orders(self) -> DataFrame:
        return raw_table.staged_orders(self.version)

    @property
    def registry(self) -> DataFrame:
        return current_entries(self.version.read(FILE_REGISTRY))

    @property
    def log(self) -> DataFrame:
        return self.version.read(DQ_FINDINGS)

    @property
    def catalog(self) -> DataFrame:
        if self.product_catalog is None:
            raise ValueError("this audit needs a product catalogue")
        return self.product_catalog


AUDITS: dict[str, Callable[[AuditInputs], DataFrame]] = {
    "column_profile": lambda inputs: validation.column_profile(inputs.copies),
    "contract_violations": lambda inputs: validation.contract_violations(
        inputs.copies, inputs.catalog
    ),
    "duplicates_per_load": lambda inputs: dedup.check_cross_file_duplicates(
        inputs.copies, inputs.first_copies
    ),
    "excluded_rows": lambda inputs: reconciliation.excluded_rows(inputs.copies),
    "feed_scorecard": lambda inputs: reconciliation.feed_scorecard(
        inputs.copies, inputs.first_copies, inputs.log
    ),
    "first_seen_discounts": lambda inputs: audit.first_seen_discounts(inputs.orders),
    "ignored_corrections": lambda inputs: reconciliation.ignored_corrections(
        inputs.copies
    ),
    "linked_files": lambda inputs: links.linked_files(inputs.copies),
    "price_outliers": lambda inputs: outliers.price_outliers(inputs.orders),
    "product_reference": lambda inputs: validation.check_product_reference(
        inputs.orders, inputs.catalog
    ),
    "registry_reconciliation": lambda inputs: reconciliation.registry_reconciliation(
        inputs.copies, inputs.registry, inputs.log
    ),
    "revenue_arrival_lag": lambda inputs: audit.revenue_arrival_lag(inputs.orders),
    "revenue_audit_trail": lambda inputs: audit.revenue_audit_trail(
        inputs.version.read(DAILY_REVENUE), inputs.registry, inputs.log
    ),
    "revenue_by_load": lambda inputs: audit.revenue_by_load(inputs.orders),
    "revenue_lineage": lambda inputs: audit.revenue_lineage(inputs.orders),
    "unreadable_values": lambda inputs: validation.check_unreadable_values(
        inputs.version.read(DELIVERIES)
    ),
}


def run_audit(
    warehouse: Warehouse, name: str, catalog: DataFrame | None = None
) -> DataFrame:
    """Run one of the `AUDITS` against the latest warehouse snapshot without modifying it."""
    return AUDITS[name](AuditInputs(warehouse.version(), catalog))
