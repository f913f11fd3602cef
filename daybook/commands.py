"""CLI command handlers. Each takes a session and parsed arguments and returns named DataFrames."""

from __future__ import annotations

import argparse
from collections.abc import Mapping
from dataclasses import asdict
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.times import DayRange
from daybook.plans import compaction, guarded, ingest, marts, raw_table, withdrawal
from daybook.plans.audits import run_audit
from daybook.plans.dashboard import open_dashboard
from daybook.plans.delivery_check import check_deliveries
from daybook.plans.investigation import explain_change, investigate_day
from daybook.plans.period_reports import run_report
from daybook.queries.catalog import all_queries, parse_query_arguments
from daybook.rules import QualityThresholds, QuarantinePolicy
from daybook.schema import (
    DQ_LOG,
    LANDING_FILES,
    PRODUCT_CATALOG,
    RAW_SALES,
    RETRACTED_FILES,
)
from daybook.sources.folder import list_sales_files
from daybook.sources.warehouse import Warehouse
from daybook.streaming import marts as streamed
from daybook.streaming.ingest import IngestConfig, stream_file_alerts, watch_folder
from daybook.streaming.sources import read_table_stream

Arguments = argparse.Namespace
Results = Mapping[str, DataFrame]

SCALAR_LIMITS = ("max_null_share", "max_duplicate_share", "min_rows", "max_rows")
COMPARISON_PERIOD = timedelta(weeks=13)

# Quarantine rules for each `--policy`. In a batch load, the quality gate halts the run instead.
POLICIES = {
    "lenient": None,
    "quarantine": QuarantinePolicy(quarantine=True),
    "gate": QuarantinePolicy(gate=True),
    "strict": QuarantinePolicy(quarantine=True, gate=True),
}

# Target tables for `follow`, each mapped to its source table and streaming job.
STREAMS = {
    "current_prices": (RAW_SALES, streamed.stream_current_prices),
    "daily_revenue": (RAW_SALES, streamed.stream_daily_revenue),
    "dq_panel": (DQ_LOG, streamed.stream_quality_panel),
    "file_alerts": (LANDING_FILES, stream_file_alerts),
}


class LoadHalted(Exception):
    """Raised when the quality gate halts a load; `verdicts` lists the failing files."""

    def __init__(self, verdicts: DataFrame) -> None:
        super().__init__("the load was halted for review")
        self.verdicts = verdicts


def load(spark: SparkSession, args: Arguments) -> Results:
    """Load new and changed files from a landing folder."""
    warehouse = Warehouse(spark, args.warehouse)
    run = _build_run(args)
    results = {}
    landing = ingest.scan_landing(warehouse, args.landing, args.trust_file_times)
    if args.policy == "lenient":
        summary = ingest.ingest(warehouse, landing, run)
    elif POLICIES[args.policy].quarantine:
        outcome = guarded.ingest_with_quarantine(
            warehouse, landing, run, POLICIES[args.policy]
        )
        summary, results["quarantined"] = outcome.report, outcome.verdicts.dropna(
            subset="reason"
        )
    else:
        outcome = guarded.ingest_with_quality_gate(warehouse, landing, run)
        if outcome.report is None:
            raise LoadHalted(outcome.verdicts.dropna(subset="reason"))
        summary = outcome.report
    print(", ".join(f"{name}: {value}" for name, value in asdict(summary).items()))
    return results


def refresh(spark: SparkSession, args: Arguments) -> Results:
    """Load files, then update the marts. Use for nightly runs or to backfill a new warehouse."""
    results = load(spark, args)
    marts.update_marts(spark, args.warehouse, args.models)
    return results


def check(spark: SparkSession, args: Arguments) -> Results:
    """Run and log data quality checks without loading data; show failures and warnings."""
    warehouse = Warehouse(spark, args.warehouse)
    landing = ingest.scan_landing(warehouse, args.landing, args.trust_file_times)
    findings_df = ingest.check_load(warehouse, landing, _build_run(args))
    return {
        "findings": findings_df.filter("status <> 'PASS'").orderBy(
            "status", "path", "check_name"
        )
    }


def deliveries(spark: SparkSession, args: Arguments) -> Results:
    """Log and show each feed's missed deadlines, late arrivals and misnamed files."""
    warehouse, (run_time, expected_days) = Warehouse(
        spark, args.warehouse
    ), _resolve_schedule(args)
    findings_df = check_deliveries(
        warehouse, list_sales_files(spark, args.landing), expected_days, run_time
    )
    return {"findings": findings_df.orderBy("status", "path", "check_name")}


def watch(spark: SparkSession, args: Arguments) -> Results:
    """Load files as they arrive and update the marts; without --every, stop once caught up."""
    warehouse = Warehouse(spark, args.warehouse)
    expected_days = args.expect and DayRange(*args.expect)
    update_marts = partial(marts.restate_marts, sql_models=args.models)
    policy = POLICIES[args.policy]
    config = IngestConfig(
        expected_days, _build_limits(args), dict(args.rename), policy, update_marts
    )
    watch_folder(args.landing, warehouse, args.every, config).awaitTermination()
    return {}


def release(spark: SparkSession, args: Arguments) -> Results:
    """Load the quarantined files whose columns can be mapped, then update the marts."""
    run = ingest.LoadRun(
        datetime.now(timezone.utc),
        limits=_build_limits(args),
        renames=dict(args.rename),
    )
    outcomes_df = guarded.release_quarantine(Warehouse(spark, args.warehouse), run)
    marts.update_marts(spark, args.warehouse, args.models)
    return {"files": outcomes_df.orderBy("outcome", "path")}


def withdraw(spark: SparkSession, args: Arguments) -> Results:
    """Retract deliveries from revenue and show the affected sale dates."""
    retractions_df = spark.createDataFrame(args.delivery, RETRACTED_FILES.ddl)
    if args.null_spikes:
        all_copies_df = raw_table.all_copies(Warehouse(spark, args.warehouse).version())
        retractions_df = retractions_df.union(
            withdrawal.null_spike_deliveries(all_copies_df)
        )
    daily_impact_df = withdrawal.withdraw_deliveries(
        spark, args.warehouse, retractions_df, args.models
    ).by_day()
    return {
        "days": daily_impact_df.filter(
            "orders_withdrawn + orders_reinstated > 0"
        ).orderBy("sale_date")
    }


def compact(spark: SparkSession, args: Arguments) -> Results:
    """Compact the parts written by loads and reorganize adopted orders by sale date."""
    compaction.compact(spark, args.warehouse, args.everything)
    return {}


def follow(spark: SparkSession, args: Arguments) -> Results:
    """Incrementally update one table from Parquet files that another system adds to a folder."""
    source_table, start_stream = STREAMS[args.name]
    source_df = read_table_stream(spark, args.source, source_table)
    start_stream(
        source_df, Warehouse(spark, args.warehouse), args.every
    ).awaitTermination()
    return {}


def adopt(spark: SparkSession, args: Arguments) -> Results:
    """Initialize a warehouse from existing Parquet tables without copying them."""
    warehouse = Warehouse(spark, args.warehouse)
    raw_table.adopt(warehouse, args.raw_sales, args.loaded_files, args.dq_log)
    return {}


def build_marts(spark: SparkSession, args: Arguments) -> Results:
    """Rebuild all marts from the full raw table and show their control totals."""
    rebuilt_marts = marts.build_marts(spark, args.warehouse, args.models)
    return {"control_totals": marts.control_totals(rebuilt_marts)}


def dashboard(spark: SparkSession, args: Arguments) -> Results:
    """Show the finance dashboard's metrics and detail tables."""
    finance_dashboard = open_dashboard(spark, args.warehouse)
    today = datetime.now(timezone.utc).date()
    date_range = DayRange(*args.compare or (today - COMPARISON_PERIOD, today))
    return {
        "panels": finance_dashboard.panels(),
        **finance_dashboard.detail_tables(date_range),
    }


def report(spark: SparkSession, args: Arguments) -> Results:
    """Run a sales report for a date range."""
    warehouse = Warehouse(spark, args.warehouse)
    return {
        args.name: run_report(warehouse, args.name, DayRange(args.first, args.last))
    }


def investigate(spark: SparkSession, args: Arguments) -> Results:
    """Explain why a day's revenue changed between two points in time."""
    warehouse = Warehouse(spark, args.warehouse)
    causes_df = explain_change(warehouse, args.before, args.after, args.day)
    return {
        "causes": causes_df,
        **vars(investigate_day(warehouse, args.day, args.before, args.after)),
    }


def audit(spark: SparkSession, args: Arguments) -> Results:
    """Run an audit over all data loaded into a warehouse."""
    catalog_df = args.catalog and spark.read.schema(PRODUCT_CATALOG.ddl).parquet(
        args.catalog
    )
    return {
        args.name: run_audit(Warehouse(spark, args.warehouse), args.name, catalog_df)
    }


def sql(spark: SparkSession, args: Arguments) -> Results:
    """Run Spark SQL over the tables and marts of a warehouse."""
    marts.open_tables(spark, args.warehouse, args.version)
    return {"result": spark.sql(args.statement)}


def query(spark: SparkSession, args: Arguments) -> Results:
    """Run a predefined query over a folder of exported tables."""
    query_fn = all_queries()[args.name]
    return {
        args.name: query_fn(
            spark, args.export, **parse_query_arguments(query_fn, dict(args.set))
        )
    }


def _build_run(args: Arguments) -> ingest.LoadRun:
    return ingest.LoadRun(
        *_resolve_schedule(args), _build_limits(args), renames=dict(args.rename)
    )


def _resolve_schedule(args: Arguments) -> tuple[datetime, DayRange]:
    run_time = args.run_time or datetime.now(timezone.utc)
    return run_time, (
        DayRange(*args.expect) if args.expect else DayRange.month_so_far(run_time)
    )


def _build_limits(args: Arguments) -> QualityThresholds:
    null_shares = {column: float(share) for column, share in args.null_share}
    scalar_limits = {name: getattr(args, name) for name in SCALAR_LIMITS}
    return QualityThresholds(**scalar_limits, column_null_shares=null_shares)
