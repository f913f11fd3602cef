"""Tasks must stay small as inputs grow. Lowered thresholds make the sample export count as large."""

from __future__ import annotations

import re
from collections import defaultdict
from contextlib import ExitStack
from datetime import datetime
from math import ceil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from daybook import sizing
from daybook.plans import guarded
from daybook.plans.ingest import LoadRun
from daybook.queries import audits, files, loads, revenue
from daybook.queries.common import landing_table, raw_sales
from daybook.schema import DAILY_SALES_TOTALS, QUARANTINE
from daybook.sources.warehouse import Transaction
from tests.builders import (
    landing,
    make_landing_rows,
    order_id,
    make_orders_csv,
    make_raw_rows,
    sale,
    write_export,
)
from tests.compare import (
    assert_results_equal,
    get_physical_plan,
    rows,
    run_reference_sql,
)


@pytest.fixture
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(sizing, "SCAN_BYTES", 16 << 10)
    monkeypatch.setattr(sizing, "PARTITION_BYTES", 4 << 10)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def compute_skew_ratio(df: DataFrame) -> float:
    """Return the largest partition's row count relative to an even split at the session's partition count."""
    row_counts = [
        count for (count,) in rows(df.groupBy(spark_partition_id()).count(), "count")
    ]
    return (
        max(row_counts)
        * int(df.sparkSession.conf.get(sizing.PARTITIONS))
        / sum(row_counts)
    )


def assert_matches_sql_with_small_tasks(spark, query, export: str) -> None:
    result = query(spark, export)
    assert compute_skew_ratio(result) < 0.8
    assert_results_equal(result, run_reference_sql(query, export))


def test_add_lineage_scales_partitions_with_input(spark, small_tasks, sample_export):
    assert_matches_sql_with_small_tasks(spark, files.add_lineage, sample_export)


def test_large_landing_table_is_parsed_with_more_tasks(
    spark, small_tasks, sample_export
):
    landing_area = landing_table(spark, sample_export)
    num_tasks = landing_area.blocks().rdd.getNumPartitions()
    assert (
        sizing.stored_bytes(landing_area.source) / num_tasks <= sizing.PARTITION_BYTES
    )
    assert num_tasks > int(spark.conf.get(sizing.PARTITIONS))


def test_clean_rows_scales_partitions_with_input(spark, small_tasks, sample_export):
    assert_matches_sql_with_small_tasks(spark, files.clean_rows, sample_export)


def test_dedup_across_files_scales_partitions_with_input(
    spark, small_tasks, sample_export
):
    assert_matches_sql_with_small_tasks(
        spark, revenue.dedup_across_files, sample_export
    )


@pytest.mark.parametrize("hot_id", [order_id(0), None])
def test_only_hot_keys_are_sorted_before_shuffle(spark, small_tasks, tmp_path, hot_id):
    sales = [sale(n, order_id=hot_id) if n % 2 else sale(n) for n in range(1, 8_000)]
    export = write_export(tmp_path, raw_sales=make_raw_rows(sales))
    result = revenue.dedup_across_files(spark, export)
    assert get_physical_plan(result).count(", Partial") == 1
    assert get_physical_plan(result).count("REPARTITION_BY_NUM") == 1
    assert_results_equal(result, run_reference_sql(revenue.dedup_across_files, export))


def test_overlapping_jobs_restore_session_config(spark, small_tasks, sample_export):
    raw_df = raw_sales(spark, sample_export)
    original_conf = spark.conf.getAll
    with ExitStack() as first_job, pytest.raises(ZeroDivisionError):
        first_job.enter_context(sizing.sized_for(raw_df))
        with sizing.sized_for(raw_df, raw_df):
            first_job.close()
            assert sizing.estimate_shuffle_partitions(raw_df, raw_df) is None
            raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


def test_ignored_corrections_shuffles_raw_rows_once(spark, tmp_path):
    sales = [sale(1), sale(2), sale(1, qty=2)]
    export = write_export(tmp_path, raw_sales=make_raw_rows(sales))
    result = audits.ignored_corrections(spark, export)
    assert result.inputFiles() == raw_sales(spark, export).inputFiles()
    assert get_physical_plan(result).count("hashpartitioning") == 1
    assert rows(result, "row_id", "changed_columns", "kept_net") == [(3, "qty", 10.0)]


@pytest.mark.parametrize("query", [audits.ignored_corrections, audits.excluded_rows])
def test_retained_row_for_hot_key_is_broadcast_to_duplicates(
    spark, small_tasks, tmp_path, query
):
    sales = [sale(0 if n % 2 else n // 3, qty=n % 3 or None) for n in range(8_000)]
    export = write_export(tmp_path, raw_sales=make_raw_rows(sales))
    result = query(spark, export)
    assert "BroadcastHashJoin" in get_physical_plan(result)
    assert_results_equal(result, run_reference_sql(query, export))


def test_dedup_within_file_scales_partitions_with_input(
    spark, small_tasks, sample_export
):
    assert_matches_sql_with_small_tasks(spark, files.dedup_within_file, sample_export)


@pytest.fixture
def writing_tasks(monkeypatch) -> dict[str, int]:
    """Track the maximum number of tasks used by a single write to each warehouse table."""
    max_tasks, original_write = {}, Transaction._write

    def spy_write(txn, table, df, *args):
        max_tasks[table.name] = max(
            max_tasks.get(table.name, 0), df.rdd.getNumPartitions()
        )
        return original_write(txn, table, df, *args)

    monkeypatch.setattr(Transaction, "_write", spy_write)
    return max_tasks


def test_large_mart_build_uses_more_tasks(
    spark, small_tasks, writing_tasks, sample_export
):
    result = revenue.materialize_marts(spark, sample_export)
    assert writing_tasks["dim_products_scd2"] > int(spark.conf.get(sizing.PARTITIONS))
    assert_results_equal(
        result, run_reference_sql(revenue.materialize_marts, sample_export)
    )


def test_large_dashboard_build_uses_more_tasks(
    spark, small_tasks, writing_tasks, sample_export
):
    result = revenue.dashboard_details(spark, sample_export)
    assert writing_tasks["fct_daily_revenue"] > int(spark.conf.get(sizing.PARTITIONS))
    assert_results_equal(
        result, run_reference_sql(revenue.dashboard_details, sample_export)
    )


def test_large_quarantine_load_uses_more_tasks(
    spark, small_tasks, writing_tasks, sample_export
):
    result = loads.quarantine_files(spark, sample_export)
    min_tasks = min(writing_tasks["raw_sales"], writing_tasks["file_profiles"])
    assert min_tasks > int(spark.conf.get(sizing.PARTITIONS))
    assert_results_equal(
        result, run_reference_sql(loads.quarantine_files, sample_export)
    )


def test_large_quarantine_release_uses_more_tasks(
    spark, small_tasks, writing_tasks, warehouse
):
    drifted_csv = make_orders_csv(range(5_000)).replace("unit_price", "price")
    landing_area = landing(spark, {"a.csv": drifted_csv})
    guarded.ingest_with_quarantine(
        warehouse, landing_area, LoadRun(datetime(2025, 4, 1))
    )
    writing_tasks.clear()
    outcomes_df = guarded.release_quarantine(warehouse, LoadRun(datetime(2025, 4, 2)))
    assert writing_tasks["raw_sales"] > int(spark.conf.get(sizing.PARTITIONS))
    assert rows(outcomes_df, "outcome", "rows_added") == [("released", 5_000)]


def test_large_scan_limits_file_content_buffered_per_task(
    spark, small_tasks, monkeypatch, tmp_path
):
    monkeypatch.setattr(sizing, "PARTITION_BYTES", 512)
    csv_files = {
        f"{n}.csv": make_orders_csv([*range(n, 20_000, 100), n]) for n in range(100)
    }
    export = write_export(tmp_path, landing_files=make_landing_rows(csv_files))
    table_path = f"{export}/landing_files.parquet"
    pq.write_table(pq.read_table(table_path), table_path, row_group_size=1)
    landing_area = landing_table(spark, export)
    assert sizing.estimate_shuffle_partitions(landing_area.source) > 200

    scan_tasks = ceil(sizing.stored_bytes(landing_area.source) / sizing.SCAN_BYTES)
    block_counts = rows(landing_area.blocks().groupBy(spark_partition_id()).count())
    assert all(
        task < scan_tasks and count <= 2 * 100 / scan_tasks
        for task, count in block_counts
    )
    assert_matches_sql_with_small_tasks(spark, files.dedup_within_file, export)


@pytest.fixture
def small_merges(spark, monkeypatch):
    """Lower the size thresholds, leaving AQE coalescing on with a 1-byte minimum partition size."""
    monkeypatch.setattr(sizing, "PARTITION_BYTES", 4 << 10)
    monkeypatch.setattr(sizing, "MERGED_BYTES", 1 << 10)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")


def test_large_mart_partitions_are_not_coalesced(
    spark, small_merges, writing_tasks, tmp_path
):
    timestamps = [f"2025-02-{day:02d}T10:00:00" for day in range(1, 29)]
    sales = [
        sale(n, product_id=f"P{n % 101}", order_timestamp=timestamps[n % 28])
        for n in range(6_000)
    ]
    export = write_export(tmp_path, raw_sales=make_raw_rows(sales))
    original_conf = spark.conf.getAll
    result = revenue.dashboard_details(spark, export)
    assert writing_tasks[DAILY_SALES_TOTALS.name] > int(
        spark.conf.get(sizing.PARTITIONS)
    )
    assert writing_tasks[DAILY_SALES_TOTALS.name] == sizing.estimate_shuffle_partitions(
        raw_sales(spark, export)
    )
    assert spark.conf.getAll == original_conf
    assert_results_equal(result, run_reference_sql(revenue.dashboard_details, export))


def test_validation_quarantine_and_release_use_small_input_splits(
    spark, small_tasks, monkeypatch, warehouse, tmp_path
):
    split_sizes = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        for step in re.findall(
            r"/(screened|quarantine\w*)(?:-\w+|/part=[\w-]+)$", path
        ):
            split_sizes[step].append(sizing._get_max_partition_bytes(spark))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    drifted_csv = make_orders_csv(range(12_000)).replace("unit_price", "price")
    export = write_export(
        tmp_path, landing_files=make_landing_rows({"a.csv": drifted_csv, "b.csv": ""})
    )
    landing_area = landing_table(spark, export)
    guarded.ingest_with_quarantine(
        warehouse, landing_area, LoadRun(datetime(2025, 4, 1))
    )
    outcomes_df = guarded.release_quarantine(warehouse, LoadRun(datetime(2025, 4, 2)))
    small_split = [sizing.SCAN_BYTES]
    assert split_sizes == {
        "screened": 2 * small_split,
        QUARANTINE.name: 3 * small_split,
    }
    assert rows(outcomes_df, "outcome", "rows_added") == [
        ("held", 0),
        ("released", 12_000),
    ]
