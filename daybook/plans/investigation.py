"""Root-cause analysis of changes in a warehouse's daily revenue."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from daybook.functions.times import DayRange, as_utc, sold_on
from daybook.operators import audit, facts, quality_log, reports
from daybook.operators.registry import current_entries
from daybook.operators.staging import with_sale_date
from daybook.plans.raw_table import all_copies, staged_orders, stored_orders
from daybook.schema import DQ_FINDINGS, FILE_REGISTRY
from daybook.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Investigation:
    """Results and supporting evidence from a single warehouse snapshot, in display order."""

    present_revenue: DataFrame
    files_behind_change: DataFrame
    recent_findings: DataFrame
    dedup_findings: DataFrame
    rows_per_source_file: DataFrame
    file_load_history: DataFrame
    top_order_lines: DataFrame


def investigate_day(
    warehouse: Warehouse, day: date, before: datetime, after: datetime
) -> Investigation:
    """Identify the files that changed a day's revenue between two timestamps, with evidence."""
    snapshot = warehouse.version()
    orders = staged_orders(snapshot, where=sold_on([day]))
    orders_from_day_files = stored_orders(
        snapshot, where=audit.filename_contains_date("_source_file", day)
    )
    registry = current_entries(snapshot.read(FILE_REGISTRY))
    dq_log = snapshot.read(DQ_FINDINGS)
    return Investigation(
        present_revenue=reports.revenue_for_day(facts.daily_revenue(orders), day),
        files_behind_change=audit.files_behind_change(
            orders, registry, dq_log, before, after
        ),
        recent_findings=quality_log.recent_findings(dq_log),
        dedup_findings=quality_log.dedup_findings(dq_log),
        rows_per_source_file=audit.rows_per_source_file(orders_from_day_files),
        file_load_history=audit.file_load_history(registry, day),
        top_order_lines=audit.top_order_lines(orders),
    )


def explain_change(
    warehouse: Warehouse, before: datetime, after: datetime, day: date | None = None
) -> DataFrame:
    """Break down the revenue change between two load times by cause, for one day or every day."""
    snapshot = warehouse.version()
    loaded_rows = all_copies(
        snapshot, loaded_on=DayRange(as_utc(before).date(), as_utc(after).date())
    )
    if day is None:
        return audit.explain_revenue_change(
            loaded_rows, stored_orders(snapshot), before, after
        )
    deduped_orders = stored_orders(snapshot, where=sold_on([day]))
    rows_for_day = with_sale_date(loaded_rows).filter(sold_on([day]))
    return audit.explain_revenue_change(rows_for_day, deduped_orders, before, after)
