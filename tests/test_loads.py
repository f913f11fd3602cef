"""Ingestion must load each order exactly once, despite redeliveries and mid-run failures."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

import pytest

from daybook.functions.times import DayRange
from daybook.plans import guarded, ingest, raw_table
from daybook.plans.ingest import LoadRun
from daybook.schema import (
    DQ_FINDINGS,
    GATE_DECISIONS,
    LOAD_RUNS,
    QUARANTINE,
    FILE_REGISTRY,
)
from daybook.sources.warehouse import ConcurrentWriteError, Transaction, Warehouse
from tests.builders import (
    HEADER,
    make_csv,
    landing,
    line,
    md5,
    order_id,
    make_orders_csv,
)
from tests.compare import rows
from tests.failures import losing_shuffle_output

EXPECTED_DAYS = DayRange(date(2025, 3, 1), date(2025, 3, 3))
MONDAY, TUESDAY, WEDNESDAY = (
    LoadRun(datetime(2025, 3, day, 2), EXPECTED_DAYS) for day in (3, 4, 5)
)

# Synthetic input files; the last three are deliberately malformed or have schema drift.
MIXED_FILES = {
    "a_2025-03-01.csv": make_orders_csv([1, 2, 2]),
    "late_arrivals/a_2025-03-01.csv": make_orders_csv([2, 3], qty=5),
    "b_2025-03-01.csv": make_csv(line(4, region='"North')),
    "c_2025-03-01.csv": make_csv(line(5), header=HEADER.replace("qty", "units")),
    "d_2025-03-01.csv": make_csv(line(6) + ",web", header=HEADER + ",channel"),
}


def orders(warehouse: Warehouse, *columns: str) -> list[tuple]:
    return rows(raw_table.stored_orders(warehouse.version()), *columns)


def everything(warehouse: Warehouse) -> list[list[tuple]]:
    tables = (FILE_REGISTRY, DQ_FINDINGS, LOAD_RUNS)
    return [orders(warehouse), *[rows(warehouse.read(table)) for table in tables]]


@pytest.fixture(scope="module")
def undisturbed(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("undisturbed")))
    ingest.ingest(warehouse, landing(spark, MIXED_FILES), MONDAY)
    return warehouse


def test_malformed_files_do_not_block_valid_files(undisturbed):
    assert orders(undisturbed, "order_id", "qty") == [
        (order_id(1), 1),
        (order_id(2), 1),
        (order_id(3), 5),
        (order_id(5), 1),
    ]
    assert rows(undisturbed.read(LOAD_RUNS)) == [(MONDAY.time, 5, 3, 5, 1, 4)]


def test_rerun_skips_loaded_files_and_retries_failed_files(
    spark, warehouse, undisturbed
):
    ingest.ingest(warehouse, landing(spark, MIXED_FILES), MONDAY)
    report = ingest.ingest(warehouse, landing(spark, MIXED_FILES), TUESDAY)
    assert (report.files_seen, report.files_loaded, report.total_rows) == (5, 0, 4)
    assert everything(warehouse)[:2] == everything(undisturbed)[:2]
    assert rows(
        warehouse.read(DQ_FINDINGS).filter("day(run_ts) = 4"), "check_name", "file"
    ) == [
        ("Duplicates (cross-file)", ""),
        ("Freshness/Missing Files", ""),
        ("Parse", "b_2025-03-01.csv"),
        ("Schema Drift", "d_2025-03-01.csv"),
    ]


def test_repeated_run_is_detected_across_time_zones(spark, undisturbed):
    version_before = undisturbed.version().number
    tokyo_time = datetime(2025, 3, 3, 11, tzinfo=timezone(timedelta(hours=9)))
    report = ingest.ingest(
        undisturbed, landing(spark, MIXED_FILES), LoadRun(tokyo_time)
    )
    assert (report.files_loaded, report.repeated) == (3, True)
    assert undisturbed.version().number == version_before


def test_repeated_run_timestamp_loads_new_files_without_duplicate_findings(
    spark, warehouse
):
    ingest.ingest(warehouse, landing(spark, MIXED_FILES), MONDAY)
    updated_landing = landing(
        spark, MIXED_FILES | {"e.csv": make_orders_csv([7, 8, 9])}
    )
    reports = [ingest.ingest(warehouse, updated_landing, MONDAY) for _ in range(2)]
    assert [
        (report.files_loaded, report.total_rows, report.repeated) for report in reports
    ] == [
        (1, 7, False),
        (1, 7, True),
    ]
    assert warehouse.read(DQ_FINDINGS).filter("check_name = 'Parse'").count() == 1


def test_resent_file_inserts_new_orders_without_updating_existing_orders(
    spark, warehouse
):
    original = make_orders_csv([1])
    resent = make_orders_csv([1, 2], unit_price=99)
    ingest.ingest(warehouse, landing(spark, {"a.csv": original}), MONDAY)
    ingest.ingest(warehouse, landing(spark, {"a.csv": resent}), TUESDAY)
    assert orders(warehouse, "order_id", "unit_price", "_file_hash", "_loaded_at") == [
        (order_id(1), 10, md5(original), MONDAY.time),
        (order_id(2), 99, md5(resent), TUESDAY.time),
    ]
    assert rows(warehouse.read(FILE_REGISTRY), "replaced", "file_hash") == [
        (False, md5(resent)),
        (True, md5(original)),
    ]
    assert (
        ingest.ingest(
            warehouse, landing(spark, {"a.csv": original}), WEDNESDAY
        ).files_loaded
        == 0
    )


def test_null_order_ids_deduplicate_to_one_row_across_loads(spark, warehouse):
    for file_name, run in (("b.csv", MONDAY), ("a.csv", TUESDAY)):
        ingest.ingest(
            warehouse,
            landing(spark, {file_name: make_orders_csv([1, 2], order_id=None)}),
            run,
        )
    assert orders(warehouse, "order_id", "_source_file") == [(None, "b.csv")]


@pytest.mark.parametrize(
    "table",
    ["delivered_records", "file_profiles", "raw_sales", "loaded_files", "dq_log"],
)
def test_restart_recovers_from_failure_after_any_write(
    spark, warehouse, undisturbed, monkeypatch, table
):
    original_write = Transaction._write

    def write_then_fail(txn, target, *args):
        result = original_write(txn, target, *args)
        if target.name == table:
            raise ConnectionError("the cluster is gone")
        return result

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Transaction, "_write", write_then_fail)
        ingest.ingest(warehouse, landing(spark, MIXED_FILES), MONDAY)
    assert warehouse.read(FILE_REGISTRY).isEmpty()

    restarted = Warehouse(spark, warehouse.folder)
    ingest.ingest(restarted, landing(spark, MIXED_FILES), MONDAY)
    assert everything(restarted) == everything(undisturbed)


def test_load_is_unaffected_by_repeated_shuffle_output_loss(
    spark, warehouse, undisturbed
):
    with losing_shuffle_output(spark, times=20, pause=0.2):
        ingest.ingest(warehouse, landing(spark, MIXED_FILES), MONDAY)
    assert everything(warehouse) == everything(undisturbed)


def test_next_run_completes_pending_load_after_source_files_are_deleted(
    spark, warehouse, undisturbed
):
    ingest.begin_load(warehouse, landing(spark, MIXED_FILES), MONDAY)
    ingest.ingest(warehouse, landing(spark, {}), TUESDAY)
    assert everything(warehouse)[:2] == everything(undisturbed)[:2]
    assert (
        rows(warehouse.read(DQ_FINDINGS).filter("day(run_ts) = 3"))
        == everything(undisturbed)[2]
    )


def test_only_first_concurrent_transaction_commits(warehouse):
    first_txn = warehouse.draft()
    second_txn = warehouse.draft()
    first_txn.notes["by"], second_txn.notes["by"] = "first", "second"
    first_txn.publish()
    with pytest.raises(ConcurrentWriteError):
        second_txn.publish()
    assert warehouse.version().notes == {"by": "first"}


def test_latest_version_is_highest_number_when_older_versions_are_missing(warehouse):
    for version in (9, 10):
        Transaction(warehouse, version, {}, {"number": version}).publish()
    assert warehouse.version().notes == {"number": 10}
    warehouse.draft().publish()
    assert warehouse.version().number == 11


def test_dry_run_logs_same_findings_without_loading(spark, warehouse, undisturbed):
    findings = ingest.check_load(warehouse, landing(spark, MIXED_FILES), MONDAY)
    assert rows(findings) == rows(undisturbed.read(DQ_FINDINGS))
    assert everything(warehouse) == [[], [], rows(findings), []]


def test_adopt_rejects_non_empty_warehouse(undisturbed, sample_export):
    with pytest.raises(ValueError, match="not empty"):
        raw_table.adopt(undisturbed, dq_log=f"{sample_export}/dq_log.parquet")


def test_failed_quality_gate_persists_only_gate_decisions(spark, warehouse):
    assert (
        guarded.ingest_with_quality_gate(
            warehouse, landing(spark, MIXED_FILES), MONDAY
        ).report
        is None
    )
    assert rows(
        warehouse.read(GATE_DECISIONS).dropna(subset="reason"), "path", "reason"
    ) == [
        ("a_2025-03-01.csv", "duplicates"),
        ("d_2025-03-01.csv", "column_count"),
    ]
    assert everything(warehouse) == [[], [], [], []]

    corrected_landing = landing(spark, {"a_2025-03-01.csv": make_orders_csv([1, 2])})
    assert (
        guarded.ingest_with_quality_gate(
            warehouse, corrected_landing, TUESDAY
        ).report.total_rows
        == 2
    )


def test_quarantined_files_load_after_schema_drift_is_approved(spark, warehouse):
    shifted_csv = make_csv(
        f"web,{line(7, qty=4)}", header=f"channel,{HEADER.replace('qty', 'n')}"
    )
    landing_area = landing(spark, MIXED_FILES | {"e_2025-03-01.csv": shifted_csv})
    guarded.ingest_with_quarantine(warehouse, landing_area, MONDAY)

    renames = {"units": "qty", "channel": ""}
    result = guarded.ingest_with_quarantine(
        warehouse, landing_area, replace(TUESDAY, renames=renames)
    )
    assert rows(result.verdicts, "path", "reason") == [
        ("b_2025-03-01.csv", "unreadable"),
        ("c_2025-03-01.csv", None),
        ("d_2025-03-01.csv", None),
        ("e_2025-03-01.csv", "schema_drift"),
    ]
    ingest.ingest(warehouse, landing_area, replace(WEDNESDAY, renames=renames))
    assert orders(warehouse, "order_id", "qty", "region")[3:] == [
        (order_id(5), 1, "North"),
        (order_id(6), 1, "North"),
        (order_id(7), 4, "North"),
    ]


def test_logs_failure_for_every_quarantined_path(spark, warehouse):
    drifted_csv = MIXED_FILES["c_2025-03-01.csv"]
    duplicate_column_csv = make_csv(line(1) + ",2", header=HEADER + ",qty")
    files = {
        "a.csv": duplicate_column_csv,
        "c.csv": drifted_csv,
        "late_arrivals/c.csv": drifted_csv,
    }
    result = guarded.ingest_with_quarantine(warehouse, landing(spark, files), MONDAY)
    assert rows(result.verdicts, "path", "reason") == [
        (path, "schema_drift") for path in files
    ]
    failures_df = warehouse.read(DQ_FINDINGS).filter("status = 'FAIL' AND path <> ''")
    assert rows(failures_df, "path", "check_name") == [
        (path, "Schema Drift") for path in files
    ]
    assert orders(warehouse) == []
