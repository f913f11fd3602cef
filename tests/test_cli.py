"""End-to-end CLI tests that run commands in the order an operator would."""

from __future__ import annotations

import shutil

import pytest

from daybook.cli import HALTED_EXIT_CODE, main
from tests.builders import (
    HEADER,
    make_csv,
    line,
    md5,
    make_orders_csv,
    write_landing_folder,
)
from tests.compare import rows

FILES = {
    "a_2025-03-01.csv": make_orders_csv([1, 2]),
    "b_2025-03-01.csv": make_csv(line(3) + ",web", header=HEADER + ",channel"),
}


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments: object, status: int = 0) -> str:
        assert main([str(argument) for argument in arguments]) == status
        return capsys.readouterr().out

    return run_command


def test_nightly_refresh_reporting_and_maintenance_workflow(spark, run, tmp_path):
    landing = write_landing_folder(tmp_path / "landing", FILES)
    warehouse = tmp_path / "warehouse"
    base_args = (landing, warehouse, "--run-time", "2025-03-02T02:00")
    run_args = (*base_args, "--trust-file-times")
    threshold_args = ("--min-rows", 1, "--null-share", "region=0.2")

    assert "not agreed [channel]" in run("check", *run_args, *threshold_args)
    assert "column_count" in run(
        "refresh", *run_args, "--policy", "gate", status=HALTED_EXIT_CODE
    )
    refresh_output = run("refresh", *run_args, "--policy", "quarantine")
    assert "files_loaded: 1" in refresh_output
    assert "schema_drift" in refresh_output

    assert "not delivered" in run(
        "deliveries", *base_args, "--expect", "2025-02-28", "2025-03-01"
    )
    assert "a_2025-03-01.csv" in run("audit", warehouse, "revenue_lineage")
    assert "North" in run("report", warehouse, "regions", "2025-03-01", "2025-03-31")
    dashboard_output = run(
        "dashboard", warehouse, "--compare", "2025-03-01", "2025-03-02"
    )
    assert all(
        name in dashboard_output
        for name in ("total_revenue", "pct_change", "return_rate")
    )
    report = run(
        "investigate", warehouse, "2025-03-01", "2025-03-01T12:00", "2025-03-02T12:00"
    )
    assert "a_2025-03-01.csv" in report
    assert "arrivals" in report

    statement = (
        "SELECT path FROM quarantine UNION ALL SELECT filename FROM loaded_files"
    )
    run("sql", warehouse, statement, "--output", tmp_path / "out")
    assert rows(spark.read.parquet(str(tmp_path / "out" / "result"))) == [
        (n,) for n in FILES
    ]

    revenue_args = ("sql", warehouse, "SELECT net_revenue FROM fct_daily_revenue")
    assert "released" in run("release", warehouse, "--rename", "channel=")
    assert "30.00" in run(*revenue_args)
    run(
        "withdraw",
        warehouse,
        "--delivery",
        f"a_2025-03-01.csv={md5(FILES['a_2025-03-01.csv'])}",
    )
    run("compact", warehouse, "--everything")
    run("build-marts", warehouse)
    assert "10.00" in run(*revenue_args)


def test_adopt_imports_existing_warehouse(run, tmp_path, sample_export):
    run("adopt", tmp_path, "--raw-sales", f"{sample_export}/raw_sales.parquet")
    (tmp_path / "north.sql").write_text(
        "SELECT * FROM fct_region_summary WHERE region = 'North'"
    )
    assert "fct_region_summary" in run("build-marts", tmp_path, "--models", tmp_path)
    run(
        "sql",
        tmp_path,
        "SELECT region FROM north",
        "--output",
        tmp_path,
        "--format",
        "csv",
    )
    assert [file.read_text() for file in tmp_path.glob("result/*.csv")] == [
        "region\nNorth\n"
    ]


def test_watch_processes_available_files(run, tmp_path):
    run(
        "watch",
        write_landing_folder(tmp_path / "landing", FILES),
        tmp_path / "warehouse",
    )
    count_args = ("sql", tmp_path / "warehouse", "SELECT count(*) FROM raw_sales")
    assert "20.00" in run(
        "sql", tmp_path / "warehouse", "SELECT * FROM fct_daily_revenue"
    )
    assert "|       2|" in run(*count_args)
    assert "|       0|" in run(*count_args, "--version", 0)


def test_follow_ingests_external_dq_log(run, tmp_path, sample_export):
    (tmp_path / "log").mkdir()
    shutil.copyfile(f"{sample_export}/dq_log.parquet", tmp_path / "log" / "1.parquet")
    run("follow", tmp_path / "log", tmp_path / "warehouse", "dq_panel")
    assert "FAIL" in run(
        "sql", tmp_path / "warehouse", "SELECT DISTINCT status FROM dq_panel"
    )


def test_runs_builtin_query(run, sample_export):
    assert "failures" in run("query", sample_export, "dq_status_counts")


def test_builtin_query_accepts_date_overrides(run, sample_export):
    query_args = ("query", sample_export, "check_missing_dates", "--set")
    assert "2025-04-01,2025-04-02" in run(*query_args, "expected=2025-04-01,2025-04-02")
    with pytest.raises(ValueError, match="takes expected, not day"):
        run(*query_args, "day=2025-04-01")
