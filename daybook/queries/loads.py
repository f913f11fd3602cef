"""Load queries that run on a temporary copy of the exported warehouse and return the results."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, to_date

from daybook.functions.money import round_to_cents
from daybook.functions.times import timestamp_ntz_literal
from daybook.operators import facts, reconciliation
from daybook.operators.changes import diff_snapshots
from daybook.operators.registry import current_entries
from daybook.plans import compaction, guarded, ingest, marts, withdrawal
from daybook.plans.audits import run_audit
from daybook.plans.delivery_check import check_deliveries
from daybook.plans.ingest import LoadRun
from daybook.plans.investigation import explain_change
from daybook.plans.raw_table import (
    adopt,
    all_copies,
    staged_orders,
    stored_orders,
    was_adopted,
)
from daybook.queries.common import (
    DELIVERY_MONTH,
    RUN_TIME,
    restore_landing_folder,
    landing_table,
    new_warehouse,
    format_output,
    raw_sales,
)
from daybook.runtime import scratch_folder
from daybook.schema import (
    DAILY_REVENUE,
    DQ_LOG,
    DQ_FINDINGS,
    LANDING_FILES,
    LINEAGE_COLUMNS,
    LOAD_RUNS,
    LOADED_FILES,
    RAW_SALES,
    FILE_REGISTRY,
    SALES_COLUMNS,
)
from daybook.sources.export import read_table
from daybook.sources.landing import LandingTable
from daybook.sources.warehouse import Warehouse

NIGHTLY_RUNS = (datetime(2025, 3, 10, 2), datetime(2025, 3, 19, 2), RUN_TIME)


def incremental_ingest(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TIME
) -> DataFrame:
    """Ingest the landing folder into the existing warehouse and return the updated raw table."""
    warehouse = _existing_warehouse(spark, data_dir)
    landing = restore_landing_folder(spark, data_dir)
    ingest.ingest_folder(spark, landing, warehouse.folder, run_ts, DELIVERY_MONTH)
    return stored_orders(warehouse.version()).select(*SALES_COLUMNS, *LINEAGE_COLUMNS)


def append_raw(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TIME
) -> DataFrame:
    """Return the orders a load appends to the existing raw table, with their source paths."""
    warehouse = _partially_loaded_warehouse(spark, data_dir, run_ts)
    new_orders = stored_orders(warehouse.version(), where=~was_adopted())
    return new_orders.select(*SALES_COLUMNS, *LINEAGE_COLUMNS, "_source_path")


def ingest_findings(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TIME
) -> DataFrame:
    """Return the findings one load appends to the data quality log, with their metrics."""
    warehouse = _existing_warehouse(spark, data_dir)
    landing = landing_table(spark, data_dir)
    return ingest.check_load(warehouse, landing, LoadRun(run_ts, DELIVERY_MONTH))


def append_dq_log(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TIME
) -> DataFrame:
    """Run one load and return the full data quality log, with existing findings unchanged."""
    warehouse = _existing_warehouse(spark, data_dir)
    ingest.ingest(
        warehouse, landing_table(spark, data_dir), LoadRun(run_ts, DELIVERY_MONTH)
    )
    return warehouse.read(DQ_FINDINGS)


def upsert_registry(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TIME
) -> DataFrame:
    """Upsert pending files into the file registry and return every entry with its merge action."""
    draft = new_warehouse(spark, data_dir, LOADED_FILES).draft()
    before = draft.read(FILE_REGISTRY)
    profiles = ingest.profile_pending_files(
        draft, landing_table(spark, data_dir), LoadRun(run_ts)
    )
    ingest.register_files(draft, profiles)
    draft.publish()
    after = current_entries(draft.read(FILE_REGISTRY))
    return diff_snapshots(before, after, ["filename"]).drop("previous")


def resume_ingest(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TIME
) -> DataFrame:
    """Simulate recovery: stop a load after the raw write, restart it, and rerun a day later.

    Returns each file's row count, registry entry and finding count for the restarted run.
    These must match the results of an uninterrupted load.
    """
    interrupted = _existing_warehouse(spark, data_dir)
    landing = landing_table(spark, data_dir)
    ingest.begin_load(interrupted, landing, LoadRun(run_ts, DELIVERY_MONTH))

    warehouse = Warehouse(spark, interrupted.folder)
    ingest.ingest(warehouse, landing, LoadRun(run_ts, DELIVERY_MONTH))
    ingest.ingest(
        warehouse, landing, LoadRun(run_ts + timedelta(days=1), DELIVERY_MONTH)
    )

    version = warehouse.version()
    return reconciliation.file_inventory(
        stored_orders(version),
        current_entries(version.read(FILE_REGISTRY)),
        version.read(DQ_FINDINGS).filter(
            col("run_ts") == timestamp_ntz_literal(run_ts)
        ),
    )


def scheduled_ingest(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = NIGHTLY_RUNS
) -> DataFrame:
    """Load the files available at each run time into a new warehouse and return one row per run."""
    warehouse = new_warehouse(spark, data_dir)
    files = read_table(spark, data_dir, LANDING_FILES)
    for run_ts in run_times:
        landing = LandingTable.of(
            files.filter(col("arrived_at") <= timestamp_ntz_literal(run_ts))
        )
        ingest.ingest(warehouse, landing, LoadRun(run_ts, DELIVERY_MONTH))

    version = warehouse.version()
    revenue_by_run = (
        staged_orders(version)
        .groupBy(col("_loaded_at").alias("run_ts"))
        .agg(expr("sum(net) AS net"))
    )
    cumulative_revenue = round_to_cents("coalesce(sum(net) OVER (ORDER BY run_ts), 0)")
    runs = version.read(LOAD_RUNS).join(revenue_by_run, "run_ts", "left")
    return format_output(
        runs.select(*LOAD_RUNS.columns, cumulative_revenue.alias("net_revenue"))
    )


def backfill_warehouse(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TIME
) -> DataFrame:
    """Backfill a new warehouse and all marts from the landing folder and return daily revenue."""
    warehouse = new_warehouse(spark, data_dir)
    marts.refresh(
        spark,
        restore_landing_folder(spark, data_dir),
        warehouse.folder,
        run_ts,
        DELIVERY_MONTH,
    )
    return format_output(warehouse.read(DAILY_REVENUE))


def nightly_refresh(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TIME
) -> DataFrame:
    """Refresh the existing warehouse and return daily revenue with each day's pre-load revenue."""
    warehouse = _existing_warehouse(spark, data_dir)
    marts.refresh(
        spark,
        restore_landing_folder(spark, data_dir),
        warehouse.folder,
        run_ts,
        DELIVERY_MONTH,
    )
    before = facts.daily_revenue(
        staged_orders(warehouse.version(), where=was_adopted())
    )
    previous_revenue = before.selectExpr(
        "sale_date", "net_revenue AS previous_net_revenue"
    )
    return format_output(
        warehouse.read(DAILY_REVENUE).join(previous_revenue, "sale_date", "left")
    )


def quality_gate(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TIME
) -> DataFrame:
    """Attempt a gated load into a new warehouse and return the gate result per readable file."""
    warehouse = new_warehouse(spark, data_dir)
    landing = landing_table(spark, data_dir)
    return guarded.ingest_with_quality_gate(
        warehouse, landing, LoadRun(run_ts, DELIVERY_MONTH)
    ).verdicts


def quarantine_files(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TIME
) -> DataFrame:
    """Load a new warehouse with strict validation and mark each file accepted or quarantined."""
    warehouse = new_warehouse(spark, data_dir)
    landing = landing_table(spark, data_dir)
    return guarded.ingest_with_quarantine(
        warehouse, landing, LoadRun(run_ts, DELIVERY_MONTH)
    ).verdicts


def release_quarantine(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TIME
) -> DataFrame:
    """Load with strict validation, then a day later release files whose columns can be mapped.

    Returns the outcome for each quarantined file.
    """
    warehouse = new_warehouse(spark, data_dir)
    landing = landing_table(spark, data_dir)
    guarded.ingest_with_quarantine(warehouse, landing, LoadRun(run_ts, DELIVERY_MONTH))
    outcomes = guarded.release_quarantine(
        warehouse, LoadRun(run_ts + timedelta(days=1))
    )
    return format_output(outcomes.drop("file_hash"))


def compact_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the raw table by load date, compact it, and return its daily control totals."""
    raw_dir = scratch_folder(spark, "nightly")
    warehouse = new_warehouse(spark, data_dir)
    raw = raw_sales(spark, data_dir).withColumn("night", to_date("_loaded_at"))
    raw.hint("rebalance", "night").write.partitionBy("night").parquet(raw_dir)
    adopt(warehouse, raw_sales=raw_dir)
    compaction.compact(spark, warehouse.folder)
    return format_output(compaction.daily_control_totals(warehouse.version()))


def withdraw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, roll back every delivery with a null spike, and return the daily impact."""
    warehouse = new_warehouse(spark, data_dir, RAW_SALES)
    marts.build_marts(spark, warehouse.folder)
    deliveries = withdrawal.null_spike_deliveries(all_copies(warehouse.version()))
    return format_output(
        withdrawal.withdraw_deliveries(spark, warehouse.folder, deliveries).by_day()
    )


def delivery_findings(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return the delivery check findings: missed deadlines, late arrivals and misnamed files."""
    warehouse = new_warehouse(spark, data_dir, DQ_LOG)
    landing = landing_table(spark, data_dir)
    return check_deliveries(warehouse, landing.files(), DELIVERY_MONTH, as_of)


def explain_load(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TIME
) -> DataFrame:
    """Break down one load's daily revenue change: new rows minus duplicates and invalid rows."""
    warehouse = _partially_loaded_warehouse(spark, data_dir, run_ts)
    return format_output(
        explain_change(warehouse, run_ts - timedelta.resolution, run_ts)
    )


def dropped_records(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TIME
) -> DataFrame:
    """Return one load's excluded records with their source path, record number and reason.

    Duplicates also include the path and record number of the retained record. That path is null
    if the retained record was imported from the existing raw table.
    """
    excluded = run_audit(
        _partially_loaded_warehouse(spark, data_dir, run_ts), "excluded_rows"
    )
    return excluded.filter("row_id.path IS NOT NULL").selectExpr(
        "row_id.path",
        "row_id.record_no",
        "order_id",
        "reason",
        "kept_row_id.path AS kept_path",
        "kept_row_id.record_no AS kept_record_no",
    )


def _partially_loaded_warehouse(
    spark: SparkSession, data_dir: str, run_ts: datetime
) -> Warehouse:
    warehouse = _existing_warehouse(spark, data_dir)
    ingest.begin_load(warehouse, landing_table(spark, data_dir), LoadRun(run_ts))
    return warehouse


def _existing_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return new_warehouse(spark, data_dir, RAW_SALES, LOADED_FILES, DQ_LOG)
