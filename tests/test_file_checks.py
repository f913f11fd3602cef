"""Test each file check exactly at its threshold and just beyond it."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from daybook.functions.times import DayRange
from daybook.operators import deliveries, file_checks, findings
from daybook.rules import QualityThresholds
from daybook.runtime import pin
from daybook.schema import LANDING_FILES
from daybook.sources.landing import LandingTable
from tests.builders import HEADER, make_csv, make_df, landing, line, make_orders_csv
from tests.compare import rows


def make_csv_with_null_prices(null_count: int) -> str:
    return make_csv(
        *[line(n, unit_price=None if n < null_count else 1) for n in range(100)]
    )


@pytest.fixture(scope="module")
def profiles(spark):
    files = {
        **{
            f"nulls-{count}.csv": make_csv_with_null_prices(count)
            for count in (0, 5, 6)
        },
        **{
            f"rows-{count}.csv": make_orders_csv(range(count))
            for count in (99, 15_000, 15_001)
        },
        **{
            f"repeats-{n}.csv": make_orders_csv([*range(100 - n), *[0] * n])
            for n in (10, 11)
        },
        "header-only.csv": HEADER,
        "no-ids.csv": make_orders_csv(range(3), order_id=None),
        "wide.csv": make_csv(line(1) + ",web", header=HEADER + ",channel"),
    }
    return pin(file_checks.profile_files(landing(spark, files).blocks()))


def test_null_spike_fails_above_five_percent(profiles):
    assert rows(
        file_checks.check_null_spike(profiles), "path", "column_name", "status"
    ) == [
        ("no-ids.csv", "order_id", "FAIL"),
        ("nulls-5.csv", "unit_price", "WARN"),
        ("nulls-6.csv", "unit_price", "FAIL"),
    ]


def test_row_count_is_checked_after_deduplication(profiles):
    assert rows(
        file_checks.check_row_count(profiles), "path", "row_count", "direction"
    ) == [
        ("header-only.csv", 0, "low"),
        ("no-ids.csv", 1, "low"),
        ("repeats-10.csv", 90, "low"),
        ("repeats-11.csv", 89, "low"),
        ("rows-15001.csv", 15_001, "high"),
        ("rows-99.csv", 99, "low"),
    ]


def test_duplicate_count_excludes_first_occurrence_and_treats_null_ids_as_equal(
    profiles,
):
    failed = file_checks.check_file_duplicates(profiles).filter("status = 'FAIL'")
    assert rows(failed, "path", "duplicates") == [
        ("no-ids.csv", 2),
        ("repeats-10.csv", 10),
        ("repeats-11.csv", 11),
    ]


def test_gate_halts_above_ten_percent_duplicates_or_on_column_count_mismatch(profiles):
    decisions = file_checks.gate_decisions(profiles)
    assert rows(decisions.filter("decision = 'HALT'"), "path", "reason") == [
        ("no-ids.csv", "duplicates"),
        ("repeats-11.csv", "duplicates"),
        ("wide.csv", "column_count"),
    ]
    assert set(rows(decisions, "run_halted")) == {(True,)}


def test_thresholds_are_configurable(profiles):
    thresholds = QualityThresholds(max_null_share=1, min_rows=0, max_rows=20_000)
    assert set(rows(file_checks.check_null_spike(profiles, thresholds), "status")) == {
        ("WARN",)
    }
    assert file_checks.check_row_count(profiles, thresholds).count() == 0


def test_null_threshold_is_configurable_per_column(spark):
    thresholds = QualityThresholds(column_null_shares={"qty": 0.5, "region": 0.2})
    content = make_csv(
        line(1, qty=None, unit_price=None, region=None, category=None), line(2)
    )
    profiles = file_checks.profile_files(
        landing(spark, {"a.csv": content}).blocks(), limits=thresholds
    )
    assert rows(
        file_checks.check_null_spike(profiles, thresholds), "column_name", "status"
    ) == [
        ("qty", "WARN"),
        ("region", "FAIL"),
        ("unit_price", "FAIL"),
    ]
    with pytest.raises(ValueError, match="revenue"):
        QualityThresholds(column_null_shares={"revenue": 0.1})


def test_missing_file_is_reported_only_after_deadline(spark):
    files = landing(
        spark, {"late_arrivals/a_2025-03-01.csv": "", "notes.csv": ""}
    ).files()
    expected_days = DayRange(date(2025, 3, 1), date(2025, 3, 2))
    deadline = datetime(2025, 3, 3, 4)

    def get_findings(as_of: datetime) -> list[tuple]:
        return rows(
            findings.delivery_findings(files, expected_days, as_of),
            "check_name",
            "file",
        )

    arrival_findings = [
        ("File Name", "notes.csv"),
        ("Late Arrival", "a_2025-03-01.csv"),
    ]
    assert get_findings(datetime(2025, 3, 1)) == []
    assert get_findings(deadline) == arrival_findings
    overdue_finding = ("Delivery Deadline", "a_2025-03-02.csv")
    assert get_findings(deadline + timedelta.resolution) == [
        overdue_finding,
        *arrival_findings,
    ]


def test_delivery_sla_is_checked_with_microsecond_precision(spark):
    microsecond = timedelta(microseconds=1)
    arrivals = {
        "a_2025-03-01.csv": datetime(2025, 3, 2, 2),
        "a_2025-03-02.csv": datetime(2025, 3, 3, 2) + microsecond,
        "late_arrivals/a_2025-03-03.csv": datetime(2025, 3, 4, 4),
        "a_2025-03-04.csv": datetime(2025, 3, 5, 4) + microsecond,
        "a_2025-02-30.csv": datetime(2025, 3, 1),
    }
    records = [
        {"path": path, "arrived_at": time, "content": ""}
        for path, time in arrivals.items()
    ]
    files = LandingTable.of(make_df(spark, LANDING_FILES, records)).files()
    expected_days = DayRange(date(2025, 3, 1), date(2025, 3, 5))
    actual = rows(
        deliveries.check_delivery_sla(files, expected_days), "file_date", "status"
    )
    assert [status for _, status in actual] == [
        "PASS",
        "WARN",
        "WARN",
        "FAIL",
        "FAIL",
        "MISNAMED",
    ]
    assert rows(deliveries.check_missing_dates(files, expected_days)) == [
        ("FAIL", 5, 1, "2025-03-05")
    ]
