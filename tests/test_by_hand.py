"""Test built-in queries against hand-calculated results for a small synthetic export."""

from __future__ import annotations

from datetime import datetime

import pytest

from daybook.queries import audits, files, products, streams
from tests.builders import (
    DEFAULT_ARRIVED_AT,
    HEADER,
    make_csv,
    make_landing_rows,
    line,
    md5,
    make_orders_csv,
    make_raw_rows,
    sale,
    write_export,
)
from tests.compare import rows

KNOWN_FILE = make_orders_csv([1])
# The third column is renamed and the first two are swapped; cut.csv is deliberately truncated.
REORDERED_HEADER = "order_timestamp,order_id,buyer" + HEADER.partition("customer_id")[2]
FILES = {
    "a.csv": make_csv(
        line(1),
        line(10, qty=2),
        line(10, qty=2, region=" North\t"),
        line(11, unit_price=None),
    ),
    "b.csv": make_orders_csv([10, 12]),
    "known.csv": KNOWN_FILE,
    "renamed.csv": KNOWN_FILE,
    "late_arrivals/b.csv": make_orders_csv([10, 12]),
    "shuffled.csv": REORDERED_HEADER,
    "cut.csv": '"order_i',
}


@pytest.fixture(scope="module")
def export(tmp_path_factory) -> str:
    stored_sales = [
        sale(
            1,
            _source_file="known.csv",
            _file_hash=md5(KNOWN_FILE),
            unit_price=8.0,
            qty=2,
        ),
        sale(2, _source_file="a.csv", _file_hash="old", order_timestamp="2025-03-02"),
        sale(
            3, _source_file="stray.csv", order_timestamp="2025-03-03", unit_price=12.0
        ),
    ]
    registered_hashes = {
        "known.csv": md5(KNOWN_FILE),
        "a.csv": "older",
        "empty.csv": "0",
    }
    passed_check = {
        "run_ts": DEFAULT_ARRIVED_AT,
        "check_name": "Schema Drift",
        "status": "PASS",
        "detail": "",
    }
    return write_export(
        tmp_path_factory.mktemp("by_hand"),
        landing_files=make_landing_rows(FILES),
        raw_sales=make_raw_rows(stored_sales),
        loaded_files=[
            {
                "filename": name,
                "file_hash": file_hash,
                "loaded_at": datetime(2025, 3, 1),
            }
            for name, file_hash in registered_hashes.items()
        ],
        dq_log=[{**passed_check, "file": name} for name in ("known.csv", "a.csv")],
    )


def test_pending_files_lists_new_and_changed_files_once(spark, export):
    assert rows(files.pending_files(spark, export), "path", "reason") == [
        ("a.csv", "changed"),
        ("b.csv", "new"),
        ("cut.csv", "new"),
        ("renamed.csv", "new"),
        ("shuffled.csv", "new"),
    ]


def test_detects_duplicate_content_regardless_of_filename(spark, export):
    assert rows(
        files.duplicate_content_files(spark, export), "path", "duplicate_of"
    ) == [
        ("known.csv", "known.csv"),
        ("late_arrivals/b.csv", "b.csv"),
        ("renamed.csv", "known.csv"),
    ]


def test_columns_are_aligned_by_name_and_then_by_position(spark, export):
    aligned = files.align_columns(spark, export).filter("path = 'shuffled.csv'")
    assert rows(aligned, "source_position", "source_name", "column_name", "matched_by")[
        :4
    ] == [
        (1, "order_timestamp", "order_timestamp", "name"),
        (2, "order_id", "order_id", "name"),
        (3, "buyer", "customer_id", "position"),
        (4, "product_id", "product_id", "name"),
    ]


def test_deduplicates_rows_after_trimming_whitespace(spark, export):
    cleaned = files.clean_rows(spark, export).filter("path = 'a.csv'")
    assert rows(cleaned, "record_no", "region", "copies") == [
        (1, "North", 1),
        (2, "North", 2),
        (4, "North", 1),
    ]


def test_row_reconciliation_assigns_one_outcome_per_record(spark, export):
    outcome_columns = (
        "repeated_in_file",
        "already_stored",
        "in_other_file",
        "invalid",
        "counted",
    )
    actual = audits.row_reconciliation(spark, export)
    assert rows(actual, "path", "received", *outcome_columns, "net_revenue") == [
        ("a.csv", 4, 1, 1, 0, 1, 1, 20),
        ("b.csv", 2, 0, 0, 1, 0, 1, 10),
        ("known.csv", 1, 0, 1, 0, 0, 0, 0),
        ("late_arrivals/b.csv", 2, 0, 0, 2, 0, 0, 0),
        ("renamed.csv", 1, 0, 1, 0, 0, 0, 0),
        ("shuffled.csv", 0, 0, 0, 0, 0, 0, 0),
    ]


def test_reports_mismatches_between_raw_rows_registry_and_dq_log(spark, export):
    assert rows(audits.registry_reconciliation(spark, export)) == [
        ("a.csv", "hash_mismatch", 1, "old", "older"),
        ("empty.csv", "no_rows", 0, None, "0"),
        ("stray.csv", "unchecked", 1, "0", None),
        ("stray.csv", "unregistered", 1, "0", None),
    ]


def test_each_failed_check_raises_one_alert(spark, export):
    assert rows(streams.stream_file_alerts(spark, export)) == [
        ("a.csv", "Duplicates (intra-file)", "", DEFAULT_ARRIVED_AT, False),
        ("a.csv", "Null Spike", "unit_price", DEFAULT_ARRIVED_AT, False),
        ("cut.csv", "Parse", "", DEFAULT_ARRIVED_AT, False),
        ("shuffled.csv", "Schema Drift", "", DEFAULT_ARRIVED_AT, False),
    ]


def test_current_price_overstates_historical_revenue(spark, export):
    assert rows(products.revenue_at_current_price(spark, export)) == [
        ("P001", 12, 38, 38, 48, 10)
    ]
