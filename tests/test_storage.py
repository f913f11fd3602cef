"""Test load I/O against a large history, and the jobs that reorganize or correct stored data."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrame

from daybook.functions.times import sold_on
from daybook.operators import ranges
from daybook.operators.staging import with_sale_date
from daybook.plans import ingest, ledger, raw_table, restate
from daybook.plans.ingest import LoadRun
from daybook.plans.raw_table import LEDGER
from daybook.plans.upsert import rewrite_rows_by_key
from daybook.schema import (
    SEEDED_DUPLICATES,
    CURRENT_PRICES,
    DUPLICATE_ROWS,
    DQ_FINDINGS,
    ORDERS,
    PRODUCT_HISTORY,
    FILE_REGISTRY,
    Table,
)
from daybook.sources.warehouse import Warehouse
from tests.builders import (
    make_csv,
    landing,
    line,
    md5,
    order_id,
    make_orders_csv,
    make_raw_df,
    make_raw_rows,
    sale,
    write_export,
)
from tests.compare import get_physical_plan, rows

NIGHTLY_RUNS = [LoadRun(datetime(2025, 7, day)) for day in range(1, 5)]
MARCH_1 = date(2025, 3, 1)
APRIL_1 = date(2025, 4, 1)


def sum_scan_metric(df: DataFrame, metric: str) -> int:
    """Execute a shuffle-free plan and sum the given metric across its scan nodes."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply(metric).value() for n in range(scans.size())
    )


@pytest.fixture
def adopted(warehouse, tmp_path) -> Warehouse:
    """Seed the warehouse with orders 1 and 2, plus an April duplicate of order 1 from another file."""
    later_duplicate = sale(1, order_timestamp="2025-04-01", qty=3, _source_file="b.csv")
    export = write_export(
        tmp_path, raw_sales=make_raw_rows([sale(1), sale(2), later_duplicate])
    )
    raw_table.adopt(warehouse, raw_sales=f"{export}/raw_sales.parquet")
    return warehouse


def test_first_load_does_not_rewrite_seeded_rows(spark, adopted):
    report = ingest.ingest(
        adopted, landing(spark, {"new.csv": make_orders_csv([2, 3])}), NIGHTLY_RUNS[0]
    )
    assert (report.duplicates_removed, report.total_rows) == (2, 3)
    assert rows(adopted.read(ORDERS), "order_id") == [(order_id(3),)]
    assert rows(adopted.read(SEEDED_DUPLICATES)) == [(3,)]
    assert "unit_price" not in LEDGER.ids.columns
    stored_df = raw_table.stored_orders(adopted.version())
    assert rows(stored_df, "order_id", "qty") == [(order_id(n), 1) for n in (1, 2, 3)]


def test_small_batch_scans_small_fraction_of_large_history(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(ledger, "SHORT_HISTORY", 0)
    history_df = spark.range(400_000, numPartitions=2).selectExpr(
        "format_string('ORD%015d', id % 4 * 1000000000 + id div 4) AS order_id",
        "TIMESTAMP_NTZ'2025-01-01' AS _loaded_at",
        "string(NULL) AS _source_path",
        "id AS row_id",
    )
    LEDGER.enlist(txn := warehouse.draft(), history_df)
    txn.publish()

    order_numbers = [
        feed * 10**9 + n for feed in range(4) for n in range(99_990, 100_010)
    ]
    order_numbers += [7, 2 * 10**9 + 55_555]
    existing_df = LEDGER.holders(
        warehouse.version(), make_raw_df(spark, map(sale, order_numbers))
    )
    assert sum_scan_metric(existing_df, "numOutputRows") < 40_000
    report = ingest.ingest(
        warehouse,
        landing(spark, {"a.csv": make_orders_csv(order_numbers)}),
        NIGHTLY_RUNS[0],
    )
    assert (report.duplicates_removed, report.total_rows) == (42, 400_040)


def test_bulk_load_skips_key_range_filter_on_history(spark, adopted, monkeypatch):
    monkeypatch.setattr(ledger, "SHORT_HISTORY", 0)
    raw_table.prepare_for_load(txn := adopted.draft())
    batch_df = spark.range(600_000).selectExpr(
        "format_string('ORD%015d', id) AS order_id"
    )
    existing_df = LEDGER.holders(txn, batch_df)
    assert "GreaterThanOrEqual(order_id" not in get_physical_plan(existing_df)
    assert rows(existing_df, "order_id") == [(order_id(1),), (order_id(2),)]
    assert "GreaterThanOrEqual(order_id" in get_physical_plan(
        LEDGER.holders(txn, batch_df.limit(9))
    )


@pytest.mark.parametrize("max_groups", [1, 20_000])
def test_key_range_filter_covers_all_sparse_keys(spark, monkeypatch, max_groups):
    monkeypatch.setattr(ranges, "MAX_GROUPS", max_groups)
    rng = random.Random(0)
    alphabet = "abz09'\\$ {}\n\0é😀Ａ"
    keys = ["".join(rng.choices(alphabet, k=rng.randint(0, 20))) for _ in range(2_000)]
    keys_df = spark.createDataFrame(
        zip([*keys, "${spark.app.name}", None]), "key string"
    )
    assert (
        keys_df.filter(ranges.build_key_range_filter(keys_df, "key")).count() == 2_002
    )
    assert (
        keys_df.filter(ranges.build_key_range_filter(keys_df.limit(0), "key")).count()
        == 1
    )


def test_single_day_read_of_backfill_prunes_to_month_partition(spark, warehouse):
    days = [date(2025, 1, 1) + timedelta(days=offset) for offset in range(181)]
    files = {
        "a.csv": make_csv(*[line(n, order_timestamp=day) for n, day in enumerate(days)])
    }
    ingest.ingest(warehouse, landing(spark, files), NIGHTLY_RUNS[0])
    data_files = warehouse.read(ORDERS).inputFiles()
    single_day_df = raw_table.stored_orders(
        warehouse.version(), sold_on([date(2025, 3, 17)])
    )
    assert single_day_df.count() == 1
    march_file_count = sum("sale_month=2025-03-01" in file for file in data_files)
    assert (
        sum_scan_metric(single_day_df, "numFiles")
        == march_file_count
        <= len(data_files) / 5
    )


def test_skewed_day_is_written_by_multiple_tasks(spark):
    single_day_df = spark.range(400_000, numPartitions=8).selectExpr(
        "xxhash64(id)", "'2025-03-01' AS order_timestamp"
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        assert LEDGER.by_day(with_sale_date(single_day_df)).rdd.getNumPartitions() >= 4
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")


def test_rewrite_updates_only_matched_keys_and_reuses_unchanged_parts(spark, warehouse):
    table = Table("counts", {"key": "int", "n": "int"})
    txn = warehouse.draft()
    matched_rows = []
    txn.append(table, spark.sql("VALUES (1, 1), (NULL, 1) AS t(key, n)"))
    txn.append(table, spark.sql("VALUES (2, 1) AS t(key, n)"))
    parts = [txn.parts_of(table)]

    def increment(matched_df: DataFrame) -> DataFrame:
        matched_rows.extend(rows(matched_df))
        return matched_df.selectExpr("key", "n + 1 AS n")

    for _ in range(2):
        rewrite_rows_by_key(txn, table, spark.sql("SELECT int(NULL) AS key"), increment)
        parts.append(txn.parts_of(table))
    assert matched_rows == [(None, 1), (None, 2)]
    assert rows(txn.read(table)) == [(1, 1), (2, 1), (None, 3)]
    assert parts[0][1] in parts[2] and parts[1][:2] == parts[2][:2]


def test_product_without_new_orders_is_not_rewritten(spark, warehouse):
    txn = warehouse.draft()
    tables = (PRODUCT_HISTORY, CURRENT_PRICES)
    restate.update_current_prices(txn, make_raw_df(spark, [sale(1)]))
    parts_before = [txn.parts_of(table) for table in tables]
    other_product_sale = sale(2, product_id="P002", order_timestamp="2025-04-01")
    restate.update_current_prices(txn, make_raw_df(spark, [other_product_sale]))
    assert [txn.parts_of(table)[:1] for table in tables] == parts_before
    current_rows = rows(txn.read(CURRENT_PRICES), "product_id", "effective_date")
    assert current_rows == [("P001", MARCH_1), ("P002", APRIL_1)]
