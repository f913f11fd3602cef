"""Streams must reach the same final state regardless of batching, restarts and failures."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from daybook.functions.times import DayRange
from daybook.plans import raw_table
from daybook.rules import QuarantinePolicy
from daybook.schema import (
    DAILY_REVENUE,
    DQ_LOG,
    DQ_FINDINGS,
    LANDING_FILES,
    DQ_PANEL,
    QUARANTINE,
    FILE_REGISTRY,
    Table,
)
from daybook.sources.warehouse import ConcurrentWriteError, Transaction
from daybook.streaming.ingest import IngestConfig, stream_ingest, watch_folder
from daybook.streaming.marts import stream_quality_panel
from daybook.streaming.sink import publish_with_retries, write_stream
from daybook.streaming.sources import read_table_stream
from tests.builders import (
    DEFAULT_ARRIVED_AT,
    HEADER,
    make_arrow_table,
    make_csv,
    make_landing_rows,
    line,
    make_orders_csv,
    write_landing_folder,
)
from tests.compare import rows

EXPECTED_DAYS = DayRange(date(2025, 3, 1), date(2025, 3, 3))


def write_stream_input(input_dir: Path, table: Table, records: list[dict]) -> str:
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, records), input_dir / f"{uuid.uuid4().hex}.parquet"
    )
    return str(input_dir)


def test_watch_folder_loads_files_regardless_of_age(warehouse, tmp_path):
    folder = write_landing_folder(
        tmp_path / "in box", {"a 1.csv": make_orders_csv([1]), "notes.txt": "x"}
    )
    watch_folder(folder, warehouse).awaitTermination()
    old_mtime = DEFAULT_ARRIVED_AT - timedelta(days=400)
    write_landing_folder(
        tmp_path / "in box", {"late_arrivals/b%.csv": make_orders_csv([2])}, old_mtime
    )
    watch_folder(folder, warehouse).awaitTermination()
    assert rows(
        raw_table.stored_orders(warehouse.version()), "_source_path", "_loaded_at"
    ) == [
        ("a 1.csv", DEFAULT_ARRIVED_AT),
        ("late_arrivals/b%.csv", old_mtime),
    ]


@pytest.mark.parametrize(
    "policy, held, winner",
    [
        (QuarantinePolicy(gate=True), [("a.csv", "duplicates")], "b.csv"),
        (QuarantinePolicy(quarantine=True), [("b.csv", "schema_drift")], "a.csv"),
        (
            QuarantinePolicy(True, True),
            [("a.csv", "duplicates"), ("b.csv", "schema_drift")],
            "c.csv",
        ),
    ],
)
def test_watch_folder_excludes_quarantined_files_from_dedup(
    warehouse, tmp_path, policy, held, winner
):
    drifted_csv = make_csv(line(1), header=HEADER.replace("qty", "units"))
    files = {
        "a.csv": make_orders_csv([1, 1]),
        "b.csv": drifted_csv,
        "c.csv": make_orders_csv([1]),
    }
    folder = write_landing_folder(tmp_path / "landing", files)
    watch_folder(
        folder, warehouse, loading=IngestConfig(EXPECTED_DAYS, policy=policy)
    ).awaitTermination()

    assert rows(raw_table.stored_orders(warehouse.version()), "_source_file") == [
        (winner,)
    ]
    expected_quarantine = [
        (path, reason, files[path].encode()) for path, reason in held
    ]
    assert (
        rows(warehouse.read(QUARANTINE), "path", "reason", "bytes")
        == expected_quarantine
    )
    assert rows(warehouse.read(FILE_REGISTRY), "path") == sorted(
        zip(set(files) - set(dict(held)))
    )
    failures_df = warehouse.read(DQ_FINDINGS).filter("status = 'FAIL' AND path <> ''")
    assert rows(failures_df, "path") == [("a.csv",), ("b.csv",)]


@pytest.mark.parametrize("published", [False, True])
def test_batch_failing_before_or_after_commit_is_applied_exactly_once(
    spark, warehouse, tmp_path, monkeypatch, published
):
    finding = {"check_name": "Parse", "status": "FAIL", "detail": "", "file": "a.csv"}
    for day in (1, 2, 3):
        input_dir = write_stream_input(
            tmp_path / "inbox", DQ_LOG, [{"run_ts": datetime(2025, 3, day), **finding}]
        )
    log_stream = read_table_stream(spark, input_dir, DQ_LOG, maxFilesPerTrigger=1)
    original_publish = Transaction.publish

    def fail_on_second_batch(txn: Transaction) -> None:
        if published or txn.number != 2:
            original_publish(txn)
        if txn.number == 2:
            raise ConnectionError("the cluster is gone")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "publish", fail_on_second_batch)
        stream_quality_panel(log_stream, warehouse).awaitTermination()
    stream_quality_panel(log_stream, warehouse).awaitTermination()
    assert rows(warehouse.read(DQ_PANEL), "first_run", "last_run", "times_logged") == [
        (datetime(2025, 3, 1), datetime(2025, 3, 3), 3)
    ]


def test_batch_is_retried_after_write_conflict(spark, warehouse, tmp_path):
    def count_rows(txn: Transaction, batch_df) -> None:
        txn.notes["rows"] = txn.notes.get("rows", 0) + batch_df.count()
        if txn.number == 1:
            concurrent_txn = warehouse.draft()
            concurrent_txn.notes["rows"] = 10
            concurrent_txn.publish()

    input_dir = write_stream_input(
        tmp_path / "inbox", LANDING_FILES, make_landing_rows({"a.csv": ""})
    )
    file_stream = read_table_stream(spark, input_dir, LANDING_FILES)
    write_stream(file_stream, warehouse, "count", count_rows).awaitTermination()
    assert warehouse.version().notes["rows"] == 11


def test_publish_raises_when_retries_are_exhausted(warehouse):
    def force_write_conflict(txn: Transaction) -> bool:
        warehouse.draft().publish()
        return True

    with pytest.raises(ConcurrentWriteError):
        publish_with_retries(warehouse, force_write_conflict)
