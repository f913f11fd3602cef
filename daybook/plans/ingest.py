"""Incremental ingestion: load each new or changed sales file into the warehouse exactly once.

A load has two steps, committed separately. `load_orders` parses all pending files once,
validates them and appends their new orders; `record_load` then updates the registry and the
quality log from the results that the first step stored. If a run is interrupted, the next one
resumes after the last committed step, so the expensive first step is never repeated.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from daybook.functions.filenames import base_name
from daybook.functions.times import DayRange, as_utc, timestamp_ntz_literal, is_in_days
from daybook.operators.deliveries import missing_days
from daybook.operators.file_checks import profile_deliveries
from daybook.operators.findings import file_findings, run_findings
from daybook.operators.records import read_records_with_diagnostics, rename_columns
from daybook.operators.registry import pending_files, upsert_registry
from daybook.plans import raw_table
from daybook.plans.upsert import rewrite_rows_by_key
from daybook.rules import DEFAULT_THRESHOLDS, QualityThresholds
from daybook.runtime import pin, run_concurrently, materialize_to_parquet
from daybook.schema import (
    DELIVERIES,
    DIAGNOSTIC_COLUMNS,
    FILE_PROFILES,
    DQ_FINDINGS,
    LANDING_INDEX,
    LOAD_RUNS,
    ORDERS,
    FILE_REGISTRY,
)
from daybook.sizing import sized_for
from daybook.sources.folder import LandingFolder
from daybook.sources.landing import LandingArea
from daybook.sources.warehouse import Transaction, Snapshot, Warehouse, WriteResult

log = logging.getLogger(__name__)

# A file counts as loaded if it yields at least one row, even if that row is a duplicate.
_HAS_LOADABLE_ROWS = "loadable AND row_count > 0"
_ROWS_OFFERED_EXPR = "coalesce(sum(order_count), 0)"
_LAST_LOAD_KEY = "last load"


@dataclass(frozen=True)
class LoadRun:
    """Settings for one load, identified by its run time.

    `expected` is the range of days that should have a file; if unset, the missing-file check is
    skipped. `delivered_days` are known to have had a file, even if it is no longer in the landing
    area. With `by_arrival`, each file's arrival time is used as its load time, so its orders may
    supersede those of a file that was ingested first. `renames` maps reviewed header names to
    canonical column names, or to '' to drop a column.
    """

    time: datetime
    expected: DayRange | None = None
    limits: QualityThresholds = DEFAULT_THRESHOLDS
    by_arrival: bool = False
    renames: Mapping[str, str] = field(default_factory=dict)
    delivered_days: Collection[str] = ()


@dataclass(frozen=True)
class LoadReport:
    """Metrics for one load. `rows_offered` is counted after deduplication within each file.

    `repeated` is true if this was a rerun that loaded nothing.
    """

    run_ts: datetime
    files_seen: int
    files_loaded: int
    rows_offered: int
    duplicates_removed: int
    total_rows: int
    repeated: bool = False


def ingest_folder(
    spark: SparkSession,
    landing_folder: str,
    warehouse_folder: str,
    run_ts: datetime,
    expected_days: DayRange | None = None,
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
) -> LoadReport:
    """Load a landing folder into the warehouse at `warehouse_folder`, creating missing tables.

    By default a file is expected for every day of the month up to the day before the run.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    run = LoadRun(run_ts, expected_days or DayRange.month_so_far(run_ts), thresholds)
    return ingest(warehouse, scan_landing(warehouse, landing_folder), run)


def scan_landing(
    warehouse: Warehouse, folder: str, trust_file_times: bool = False
) -> LandingArea:
    """List and hash the files in a landing folder for a load.

    Change detection is content-based, so every file is read. For folders that retain old files
    indefinitely, `trust_file_times` caches the hashes in the warehouse and reads only the files
    whose size or modification time has changed.
    """
    if not trust_file_times:
        return LandingFolder.scan(warehouse.spark, folder)
    txn = warehouse.draft()
    landing = LandingFolder.scan(
        warehouse.spark, folder, earlier=txn.read(LANDING_INDEX)
    )
    txn.replace(LANDING_INDEX, landing.index)
    txn.publish()
    return landing


def ingest(warehouse: Warehouse, landing: LandingArea, run: LoadRun) -> LoadReport:
    """Run one load, first completing any load that was left open.

    Retrying the latest run completes it without repeating work. The retry loads only the files
    that have landed or changed since, and reports on those if there are any.
    """
    finish_load(warehouse)
    load_started = begin_load(warehouse, landing, run)
    return replace(finish_load(warehouse), repeated=not load_started)


def is_latest_run(snapshot: Snapshot, run: LoadRun) -> bool:
    """Return whether `run` is the latest load, finished or not."""
    return (
        snapshot.notes.get(_LAST_LOAD_KEY, {}).get("run_ts")
        == as_utc(run.time).isoformat()
    )


def begin_load(warehouse: Warehouse, landing: LandingArea, run: LoadRun) -> bool:
    """Commit pending files' new orders and leave the load open. Return False for a no-op rerun."""
    txn = warehouse.draft()
    files = get_unprocessed_files(txn, _pending(txn, landing), run)
    if files is None:
        return False
    load_orders(txn, landing, read_files(landing.only(files), run), run)
    txn.publish()
    return True


def get_unprocessed_files(
    snapshot: Snapshot, files: DataFrame, run: LoadRun
) -> DataFrame | None:
    """Return the `files` this run has not processed, or None for a rerun with none left."""
    if not is_latest_run(snapshot, run):
        return files
    run_day_deliveries = snapshot.read(DELIVERIES).filter(
        is_in_days("load_date", [as_utc(run.time).date()])
    )
    processed = run_day_deliveries.filter(
        col("loaded_at") == timestamp_ntz_literal(run.time)
    ).select("path", "file_hash")
    unprocessed = pin(
        files.join(processed.distinct(), ["path", "file_hash"], "left_anti")
    )
    return None if unprocessed.isEmpty() else unprocessed


def finish_load(warehouse: Warehouse) -> LoadReport | None:
    """Complete an open load from stored state alone. Return the latest load's report, if any."""
    txn = warehouse.draft()
    if record_load(txn):
        txn.publish()
    return (
        _build_load_report(txn.notes[_LAST_LOAD_KEY])
        if _LAST_LOAD_KEY in txn.notes
        else None
    )


def check_load(warehouse: Warehouse, landing: LandingArea, run: LoadRun) -> DataFrame:
    """Run all quality checks and log their findings without loading or registering any files.

    Returns the same findings that `ingest` would log.
    """
    finish_load(warehouse)
    txn = warehouse.draft()
    checked_columns = (
        "path",
        *DIAGNOSTIC_COLUMNS,
        "record_no",
        *run.limits.null_shares,
    )

    def read_pending() -> DataFrame:
        pending = landing.only(_pending(txn, landing))
        return materialize_to_parquet(
            read_files(pending, run).select(*checked_columns), "deliveries"
        )

    deliveries, (_, missing_dates) = run_concurrently(
        txn.spark, read_pending, lambda: _count_files(landing, run)
    )
    profiles, row_count_delta = run_concurrently(
        txn.spark,
        lambda: pin(profile_deliveries(deliveries, limits=run.limits)),
        lambda: raw_table.growth(txn, deliveries),
    )
    incoming_row_count = profiles.selectExpr(_ROWS_OFFERED_EXPR).first()[0]
    run_level_findings = run_findings(
        txn.spark, incoming_row_count - row_count_delta, missing_dates
    )
    findings = file_findings(profiles, run.limits).unionByName(run_level_findings)
    write_result = txn.append(
        DQ_FINDINGS, findings.withColumn("run_ts", timestamp_ntz_literal(run.time))
    )
    txn.publish()
    return write_result.rows


def profile_pending_files(
    snapshot: Snapshot, landing: LandingArea, run: LoadRun
) -> DataFrame:
    """Profile the files that are new or changed since they were last loaded, storing nothing."""
    return build_file_profiles(
        read_files(landing.only(_pending(snapshot, landing)), run), run
    )


def load_orders(
    txn: Transaction, landing: LandingArea, records: DataFrame, run: LoadRun
) -> None:
    """Store a batch of records from `read_files`, along with its file profiles and new orders."""
    if _is_load_open(txn):
        raise RuntimeError("the previous load has to be finished first")

    def store_records() -> WriteResult:
        return txn.append(DELIVERIES, records, records="count(record_no)")

    records_result, (files_seen, missing_dates), rows_before = run_concurrently(
        txn.spark,
        store_records,
        lambda: _count_files(landing, run),
        lambda: raw_table.prepare_for_load(txn),
    )

    def store_profiles() -> WriteResult:
        metric_exprs = {
            "files_loaded": f"count_if({_HAS_LOADABLE_ROWS})",
            "rows_offered": _ROWS_OFFERED_EXPR,
        }
        return txn.replace(
            FILE_PROFILES, build_file_profiles(records_result.rows, run), **metric_exprs
        )

    def store_orders() -> None:
        if records_result.totals["records"] or not txn.has(ORDERS):
            raw_table.append_orders(
                txn, records_result.rows, may_displace=run.by_arrival
            )

    with sized_for(records_result.rows, txn.read(raw_table.LEDGER.ids)):
        profiles_result, _ = run_concurrently(txn.spark, store_profiles, store_orders)
    total_rows = raw_table.row_count(txn)
    txn.notes[_LAST_LOAD_KEY] = {
        "open": True,
        "run_ts": as_utc(run.time).isoformat(),
        "limits": asdict(run.limits),
        "missing_days": missing_dates,
        "counts": {
            "files_seen": files_seen,
            **profiles_result.totals,
            "duplicates_removed": rows_before
            + profiles_result.totals["rows_offered"]
            - total_rows,
            "total_rows": total_rows,
        },
    }


def record_load(txn: Transaction) -> bool:
    """Write the open load's registry entries, findings and summary. Return False if none is open."""
    if not _is_load_open(txn):
        return False
    spark = txn.spark
    load_state = txn.notes[_LAST_LOAD_KEY]
    profiles = txn.read(FILE_PROFILES)
    report = _build_load_report(load_state)

    def log_findings() -> None:
        run_level_findings = run_findings(
            spark, report.duplicates_removed, load_state["missing_days"]
        )
        findings = file_findings(
            profiles, QualityThresholds(**load_state["limits"])
        ).unionByName(run_level_findings)
        txn.append(
            DQ_FINDINGS,
            findings.withColumn("run_ts", timestamp_ntz_literal(report.run_ts)),
        )

    def log_run() -> None:
        count_exprs = [
            f"{count}L AS {name}" for name, count in load_state["counts"].items()
        ]
        summary = spark.range(1, numPartitions=1).selectExpr(*count_exprs)
        txn.append(
            LOAD_RUNS,
            summary.withColumn("run_ts", timestamp_ntz_literal(report.run_ts)),
        )

    run_concurrently(
        spark, log_findings, lambda: register_files(txn, profiles), log_run
    )
    load_state["open"] = False
    log.info(
        "loaded %d files; the raw table has %d rows",
        report.files_loaded,
        report.total_rows,
    )
    return True


def register_files(txn: Transaction, profiles: DataFrame) -> None:
    """Upsert files with loadable rows into the registry; the others stay pending for retry."""
    loaded_files = profiles.filter(_HAS_LOADABLE_ROWS)
    filenames = loaded_files.select("filename")
    rewrite_rows_by_key(
        txn,
        FILE_REGISTRY,
        filenames,
        lambda entries: upsert_registry(entries, loaded_files),
    )


def read_files(landing: LandingArea, run: LoadRun) -> DataFrame:
    """Read the raw records of all files, with per-file diagnostics."""
    loaded_at = col("arrived_at") if run.by_arrival else timestamp_ntz_literal(run.time)
    blocks = rename_columns(landing.blocks(), run.renames)
    load_time_columns = {"loaded_at": loaded_at, "load_date": loaded_at.cast("date")}
    return read_records_with_diagnostics(blocks).withColumns(load_time_columns)


def build_file_profiles(deliveries: DataFrame, run: LoadRun) -> DataFrame:
    """Aggregate `read_files` output to one row per file for quality checks and the registry."""
    profiles = profile_deliveries(deliveries, ["file_hash", "loaded_at"], run.limits)
    return profiles.withColumn("filename", base_name("path"))


def _pending(snapshot: Snapshot, landing: LandingArea) -> DataFrame:
    return pending_files(landing.files(), snapshot.read(FILE_REGISTRY))


def _count_files(landing: LandingArea, run: LoadRun) -> tuple[int, list[str] | None]:
    """Return the number of files, loaded or not, and the expected days with no file."""
    missing_days_expr = missing_days(run.expected) if run.expected else lit(None)
    file_count, missing_dates = (
        landing.files().agg(F.count("*"), missing_days_expr).first()
    )
    return file_count, missing_dates and [
        day for day in missing_dates if day not in run.delivered_days
    ]


def _is_load_open(snapshot: Snapshot) -> bool:
    return snapshot.notes.get(_LAST_LOAD_KEY, {}).get("open", False)


def _build_load_report(load_state: dict) -> LoadReport:
    return LoadReport(
        datetime.fromisoformat(load_state["run_ts"]), **load_state["counts"]
    )
