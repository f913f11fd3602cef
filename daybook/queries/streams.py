"""Streaming jobs replayed over an export; each query returns the table its job wrote.

A replay feeds in a table's rows up to a cutoff, runs the stream until it has processed them, feeds
in the remaining rows, and restarts the stream from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daybook.operators.reconciliation import with_contributions
from daybook.operators.registry import add_arrival_outcomes
from daybook.plans.marts import restate_marts
from daybook.plans.raw_table import stored_orders, was_adopted
from daybook.plans.restate import HISTORY_INPUT_COLUMNS, REVENUE_INPUT_COLUMNS
from daybook.queries.common import (
    DELIVERY_MONTH,
    AUDIT_BEFORE_TS,
    landing_table,
    new_warehouse,
    format_output,
    split_at_cutoff,
)
from daybook.rules import QuarantinePolicy
from daybook.runtime import scratch_folder, materialize_to_parquet
from daybook.schema import (
    CURRENT_PRICES,
    DAILY_REVENUE,
    DQ_LOG,
    FILE_ALERTS,
    LANDING_FILES,
    LINEAGE_COLUMNS,
    LOADED_FILES,
    DQ_PANEL,
    QUARANTINE,
    RAW_SALES,
    FILE_REGISTRY,
    SALES_COLUMNS,
    Table,
)
from daybook.sources.export import read_table
from daybook.sources.folder import unpack
from daybook.sources.warehouse import Snapshot, Warehouse
from daybook.streaming import ingest, marts
from daybook.streaming.ingest import IngestConfig
from daybook.streaming.sources import read_table_stream

# For each streamed table, the ordering column and the cutoff at which the stream restarts.
_RESTARTS = {
    LANDING_FILES.name: ("arrived_at", datetime(2025, 3, 19, 2)),
    RAW_SALES.name: ("_loaded_at", AUDIT_BEFORE_TS),
    DQ_LOG.name: ("run_ts", AUDIT_BEFORE_TS),
}


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every file in arrival order and return the raw table."""
    snapshot = _replay_as_stream(spark, data_dir, LANDING_FILES, ingest.stream_ingest)
    return stored_orders(snapshot).select(*SALES_COLUMNS, *LINEAGE_COLUMNS)


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every file in arrival order, refreshing all marts, and return daily revenue."""
    start_stream = partial(
        ingest.stream_ingest, loading=IngestConfig(then=restate_marts)
    )
    return format_output(
        _replay_as_stream(spark, data_dir, LANDING_FILES, start_stream).read(
            DAILY_REVENUE
        )
    )


def stream_guarded_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with the quality gate and quarantine; return file outcomes and missing file dates."""
    config = IngestConfig(
        DELIVERY_MONTH, policy=QuarantinePolicy(quarantine=True, gate=True)
    )
    start_stream = partial(ingest.stream_ingest, loading=config)
    snapshot = _replay_as_stream(spark, data_dir, LANDING_FILES, start_stream)
    quarantined = (
        snapshot.read(QUARANTINE)
        .filter("start = 0")
        .select("path", "outcome", "reason")
    )
    files = landing_table(spark, data_dir).files().select("path", "file_date")
    missing_dates = ingest.find_missing_file_dates(snapshot, DELIVERY_MONTH).selectExpr(
        "'' AS path", "file_date", "'missing' AS outcome", "NULL AS reason"
    )
    outcomes = (
        files.join(quarantined, "path", "left")
        .fillna("accepted", "outcome")
        .union(missing_dates)
    )
    return format_output(
        with_contributions(outcomes, stored_orders(snapshot), path="_source_path")
    )


def watch_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch a folder where resent files overwrite the originals; return what each arrival added.

    The earliest file with each name is written first. Once the stream has processed those and
    stopped, the remaining files overwrite them and the stream is restarted.
    """
    warehouse = new_warehouse(spark, data_dir, RAW_SALES, LOADED_FILES, DQ_LOG)
    landing = landing_table(spark, data_dir)
    folder = None
    arrivals = materialize_to_parquet(
        _assign_landing_paths(landing.files()), "arrivals"
    )
    for batch_filter in ("path = place", "path <> place"):
        files = landing.rows.select("path", "content").join(
            arrivals.filter(batch_filter), "path"
        )
        folder = unpack(
            files.selectExpr("place AS path", "arrived_at", "content"), folder
        )
        ingest.watch_folder(
            folder, warehouse, loading=IngestConfig(DELIVERY_MONTH)
        ).awaitTermination()

    snapshot = warehouse.version()
    outcomes = with_contributions(
        add_arrival_outcomes(arrivals, snapshot.read(FILE_REGISTRY)),
        stored_orders(snapshot, where=~was_adopted()),
        place="_source_path",
        arrived_at="_loaded_at",
    )
    return format_output(
        outcomes.select(
            "path", "file_hash", "outcome", "rows_added", "net_added", "registry_hash"
        )
    )


def stream_file_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each check that a file failed on arrival."""
    return _replay_as_stream(
        spark, data_dir, LANDING_FILES, ingest.stream_file_alerts
    ).read(FILE_ALERTS)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily revenue fact table, maintained from a stream of raw rows."""
    snapshot = _replay_as_stream(
        spark, data_dir, RAW_SALES, marts.stream_daily_revenue, REVENUE_INPUT_COLUMNS
    )
    return format_output(snapshot.read(DAILY_REVENUE))


def stream_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's current version, maintained from a stream of raw rows."""
    snapshot = _replay_as_stream(
        spark, data_dir, RAW_SALES, marts.stream_current_prices, HISTORY_INPUT_COLUMNS
    )
    return format_output(snapshot.read(CURRENT_PRICES))


def stream_dq_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality panel, maintained from a stream of check results."""
    return _replay_as_stream(spark, data_dir, DQ_LOG, marts.stream_quality_panel).read(
        DQ_PANEL
    )


def _assign_landing_paths(files: DataFrame) -> DataFrame:
    """Set each file's target path (`place`) to that of the earliest file with the same name.

    A folder source orders arrivals only by timestamp, so ties are spaced one microsecond apart.
    """
    tie_offset = "row_number() OVER (PARTITION BY arrived_at ORDER BY path) - 1"
    return files.selectExpr(
        "path",
        "filename",
        "file_hash",
        "first(path) OVER (PARTITION BY filename ORDER BY arrived_at, path) AS place",
        f"timestampadd(MICROSECOND, {tie_offset}, arrived_at) AS arrived_at",
    )


def _replay_as_stream(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    start: Callable[[DataFrame, Warehouse], StreamingQuery],
    columns: Sequence[str] = ("*",),
) -> Snapshot:
    source_dir = scratch_folder(spark, "inbox")
    warehouse = new_warehouse(spark, data_dir)
    rows = read_table(spark, data_dir, table).select(*columns)
    for batch in split_at_cutoff(rows, *_RESTARTS[table.name]):
        batch.write.mode("append").parquet(source_dir)
        start(read_table_stream(spark, source_dir, table), warehouse).awaitTermination()
    return warehouse.version()
