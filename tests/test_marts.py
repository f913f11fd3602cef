"""Incrementally updated marts must match a full rebuild."""

from __future__ import annotations

import random
from datetime import date, datetime

import pytest

from daybook.operators import facts
from daybook.plans import ingest, restate
from daybook.plans.dashboard import open_dashboard
from daybook.plans.ingest import LoadRun
from daybook.schema import (
    CURRENT_PRICES,
    DAILY_REVENUE,
    PRODUCT_HISTORY,
    RAW_SALES,
    REGION_SUMMARY,
)
from tests.awkward import make_edge_case_raw_rows
from tests.builders import (
    make_df,
    landing,
    make_raw_df,
    sale,
    make_staged_df,
)
from tests.compare import rows

NIGHTLY_RUNS = [LoadRun(datetime(2025, 3, day, 2)) for day in (2, 3, 4)]


def test_dashboard_requires_built_marts(spark, warehouse):
    with pytest.raises(ValueError, match="not been built"):
        open_dashboard(spark, warehouse.folder)


@pytest.mark.parametrize(
    "merge, table, rebuild",
    [
        (restate.restate_daily_revenue, DAILY_REVENUE, facts.daily_revenue),
    ],
)
def test_merge_handles_out_of_order_and_replayed_rows(
    spark, warehouse, merge, table, rebuild
):
    raw_rows = make_edge_case_raw_rows(600)
    random.Random(5).shuffle(raw_rows)
    for batch in (raw_rows[:200], raw_rows[200:400], raw_rows[400:], raw_rows[100:500]):
        txn = warehouse.draft()
        merge(txn, make_df(spark, RAW_SALES, batch))
        txn.publish()
    assert rows(warehouse.read(table)) == rows(rebuild(make_staged_df(spark, raw_rows)))


def test_current_price_reverts_when_latest_order_is_superseded(spark, warehouse):
    sales = [
        sale(1, order_timestamp="2025-03-01", unit_price=5.0),
        sale(2, order_timestamp="2025-03-02", unit_price=None),
        sale(2, order_timestamp="2025-03-02", unit_price=7.0),
    ]
    raw_df, prices = make_raw_df(spark, sales), []
    for batch_df in (raw_df.filter("row_id <> 2"), raw_df.filter("row_id = 2")):
        txn = warehouse.draft()
        restate.update_current_prices(txn, batch_df)
        txn.publish()
        prices += rows(warehouse.read(CURRENT_PRICES), "effective_date", "avg_price")
    assert prices == [(date(2025, 3, 2), 7), (date(2025, 3, 1), 5)]
