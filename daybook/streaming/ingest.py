"""Streaming ingestion and validation of incoming sales files."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.filenames import parse_file_date
from daybook.functions.times import DayRange
from daybook.operators.file_checks import profile_files
from daybook.operators.findings import file_alerts
from daybook.operators.registry import pending_files_by_arrival
from daybook.plans.guarded import ScreenedFiles
from daybook.plans.ingest import LoadRun, load_orders, read_files, record_load
from daybook.rules import DEFAULT_THRESHOLDS, QualityThresholds, QuarantinePolicy
from daybook.runtime import measure, pin
from daybook.schema import FILE_ALERTS, FILE_REGISTRY, WATCHED_FILES
from daybook.sources.folder import LandingFolder
from daybook.sources.landing import LandingArea, LandingTable
from daybook.sources.warehouse import Transaction, Snapshot, Warehouse
from daybook.streaming.sink import publish_with_retries, start_stream, write_stream
from daybook.streaming.sources import ticks

_DELIVERED_DAYS_KEY = "days with a streamed file"
_CHECKED_DAYS_KEY = "days last expected by the watch"


@dataclass(frozen=True)
class IngestConfig:
    """Streaming ingestion settings. `expected`, `limits` and `renames` are passed to `LoadRun`.

    `policy` is evaluated per file, so a quarantined file does not block the others. `then` is a
    post-load hook, such as `marts.restate_marts`, that runs in the same transaction as the load.
    """

    expected: DayRange | None = None
    limits: QualityThresholds = DEFAULT_THRESHOLDS
    renames: Mapping[str, str] = field(default_factory=dict)
    policy: QuarantinePolicy | None = None
    then: Callable[[Transaction], object] | None = None


def stream_ingest(
    files: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    loading: IngestConfig = IngestConfig(),
) -> StreamingQuery:
    """Load a stream of `path`, `arrived_at` and `content` into the raw table, registry and log.

    Equivalent to running a batch load on every arrival: duplicate orders resolve to the file that
    arrived first, even if the stream delivers it out of order.
    """

    def load_batch(txn: Transaction, batch_df: DataFrame) -> None:
        _load_new_files(txn, LandingTable.of(batch_df), loading)

    return write_stream(files, warehouse, "ingest", load_batch, every)


def watch_folder(
    landing_folder: str,
    warehouse: Warehouse,
    every: str | None = None,
    loading: IngestConfig = IngestConfig(),
) -> StreamingQuery:
    """Ingest new and modified files from a landing folder, as `stream_ingest` does for a stream.

    Spark's file source ignores empty files, names that start with an underscore and files that are
    overwritten in place. Each trigger therefore lists the folder like a batch load and reads files
    whose size or timestamp differs from the stored listing. By default a file is expected for each
    day of the month to date. A trigger with no changed files and no new day commits nothing.
    """

    def poll_folder(txn: Transaction) -> bool:
        expected = loading.expected or DayRange.month_so_far(datetime.now(timezone.utc))
        date_range = f"{expected.first} {expected.last}"
        seen_df = txn.read(WATCHED_FILES)
        folder = LandingFolder.scan(txn.spark, landing_folder, earlier=seen_df)
        join_keys = ["path", "arrived_at", "size_bytes"]
        changed_files = measure(
            folder.files().select(*join_keys).join(seen_df, join_keys, "left_anti")
        )
        if not changed_files.count and txn.notes.get(_CHECKED_DAYS_KEY) == date_range:
            return False
        _load_new_files(
            txn, folder.only(changed_files.rows), replace(loading, expected=expected)
        )
        txn.replace(WATCHED_FILES, folder.index)
        txn.notes[_CHECKED_DAYS_KEY] = date_range
        return True

    def on_tick(tick_df: DataFrame, batch_id: int) -> None:
        publish_with_retries(warehouse, poll_folder)

    return start_stream(
        ticks(warehouse.spark), warehouse, "folder_watch", on_tick, every
    )


def find_missing_file_dates(snapshot: Snapshot, expected: DayRange) -> DataFrame:
    """Return each expected `file_date` that does not appear in any streamed file's name."""
    calendar_df = snapshot.spark.range(1).select(
        explode(expected.days()).alias("file_date")
    )
    delivered_days = snapshot.notes.get(_DELIVERED_DAYS_KEY, [])
    return calendar_df.filter(~col("file_date").cast("string").isin(delivered_days))


def stream_file_alerts(
    files: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    limits: QualityThresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Validate each streamed file without loading it, and write one alert per failed check."""

    def append_alerts(txn: Transaction, batch_df: DataFrame) -> None:
        profiles_df = pin(
            profile_files(LandingTable.of(batch_df).blocks(), ["arrived_at"], limits)
        )
        txn.append(FILE_ALERTS, file_alerts(profiles_df, limits))

    return write_stream(files, warehouse, "file_alerts", append_alerts, every)


def _load_new_files(
    txn: Transaction, landing: LandingArea, loading: IngestConfig
) -> None:
    # A batch load may have been interrupted; register its files before selecting pending ones.
    record_load(txn)
    # Safe to collect: the number of distinct file dates is bounded by the calendar.
    (file_dates,) = (
        landing.files()
        .agg(collect_set(parse_file_date("filename").cast("string")))
        .first()
    )
    txn.notes[_DELIVERED_DAYS_KEY] = sorted(
        {*txn.notes.get(_DELIVERED_DAYS_KEY, []), *file_dates}
    )
    run = LoadRun(
        datetime.now(timezone.utc),
        loading.expected,
        loading.limits,
        by_arrival=True,
        renames=loading.renames,
        delivered_days=txn.notes[_DELIVERED_DAYS_KEY],
    )
    pending_df = pending_files_by_arrival(landing.files(), txn.read(FILE_REGISTRY))
    if loading.policy:
        ScreenedFiles.of(landing, pending_df, run).load_or_hold(txn, loading.policy)
    else:
        load_orders(txn, landing, read_files(landing.only(pending_df), run), run)
        record_load(txn)
    if loading.then:
        loading.then(txn)
