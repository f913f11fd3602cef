"""Incremental mart maintenance from raw rows that may be duplicated or arrive out of order.

Only the earliest record of an order counts, and it is attributed to its sale date however late it
arrives. Each mart therefore keeps a narrow ledger of all orders and restates the days affected by
incoming rows. It must receive every raw row from the start; the result then equals a full rebuild,
regardless of how the rows are ordered or batched.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from daybook.functions.times import sale_month
from daybook.operators.dedup import dedup_across_files
from daybook.operators.history import current_prices
from daybook.operators.staging import IS_VALID, cast_sales, line_revenue
from daybook.plans.ledger import OrderLedger
from daybook.plans.models import HISTORY_MODEL, REVENUE_MODEL
from daybook.plans.upsert import rewrite_rows_by_key
from daybook.schema import (
    CURRENT_PRICES,
    DISCOUNT,
    PRICE,
    PRODUCT_COLUMNS,
    SALE_PERIOD_COLUMNS,
    Table,
)
from daybook.sources.warehouse import Transaction

_ROW_KEY_COLUMNS = {
    "order_id": "string",
    "_loaded_at": "timestamp_ntz",
    "row_id": "bigint",
}
_STAGING_INPUT_COLUMNS = (
    *_ROW_KEY_COLUMNS,
    "order_timestamp",
    "qty",
    "unit_price",
    "discount_pct",
)

# The raw columns that each mart needs.
REVENUE_INPUT_COLUMNS = (*_STAGING_INPUT_COLUMNS, "customer_id")
HISTORY_INPUT_COLUMNS = (*_STAGING_INPUT_COLUMNS, *PRODUCT_COLUMNS)


def _build_ledger(name: str, columns: Mapping[str, str]) -> OrderLedger:
    columns = {
        **_ROW_KEY_COLUMNS,
        "unit_price": PRICE,
        **columns,
        **SALE_PERIOD_COLUMNS,
    }
    return OrderLedger(Table(name, columns, ("sale_month",)), place=("row_id",))


_REVENUE_LEDGER = _build_ledger(
    "revenue_orders", {"customer_id": "string", "qty": "int", "discount_pct": DISCOUNT}
)
_HISTORY_LEDGER = _build_ledger(
    "history_orders", {"order_timestamp": "timestamp_ntz", **PRODUCT_COLUMNS}
)
LEDGERS = (_REVENUE_LEDGER, _HISTORY_LEDGER)


def restate_daily_revenue(draft: Transaction, arrivals: DataFrame) -> None:
    """Idempotently merge raw rows into the daily revenue fact table."""
    if affected_days := _merge_into_ledger(draft, _REVENUE_LEDGER, arrivals):
        REVENUE_MODEL.store(
            draft, line_revenue(_REVENUE_LEDGER.read(draft)), affected_days
        )


def merge_product_history(draft: Transaction, arrivals: DataFrame) -> None:
    """Idempotently merge raw rows into the product history table.

    A late-arriving order may correct a past version or insert one between two others, so validity
    ranges are recomputed around the restated days.
    """
    if affected_days := _merge_into_ledger(draft, _HISTORY_LEDGER, arrivals):
        HISTORY_MODEL.store(draft, _HISTORY_LEDGER.read(draft), affected_days)


def update_current_prices(draft: Transaction, arrivals: DataFrame) -> None:
    """Merge raw rows into the history and update each affected product's current version.

    The history is needed because a product falls back to an earlier day if the only order of its
    latest day is superseded.
    """
    if affected_days := _merge_into_ledger(draft, _HISTORY_LEDGER, arrivals):
        products, versions = HISTORY_MODEL.restate(
            draft, _HISTORY_LEDGER.read(draft), affected_days
        )
        rewrite_rows_by_key(
            draft, CURRENT_PRICES, products, lambda _: current_prices(versions)
        )


def _merge_into_ledger(
    draft: Transaction, ledger: OrderLedger, arrivals: DataFrame
) -> set[date]:
    # An invalid first record gets a null date: marts ignore it, but it still blocks duplicates.
    deduped_orders = (
        cast_sales(dedup_across_files(arrivals))
        .withColumn("sale_date", expr(f"if({IS_VALID}, sale_date, NULL)"))
        .withColumn("sale_month", sale_month())
    )
    return ledger.admit(
        draft, deduped_orders, arrivals.select("order_id"), may_displace=True
    )
