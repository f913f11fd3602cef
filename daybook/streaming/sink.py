"""A streaming sink that applies each micro-batch to a warehouse exactly once.

Orders can arrive arbitrarily late, so no watermark could safely evict streaming state. State is
therefore stored in warehouse tables, where it is compact and available to batch queries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daybook.sources.warehouse import ConcurrentWriteError, Transaction, Warehouse

MAX_PUBLISH_ATTEMPTS = 5


def publish_with_retries(
    warehouse: Warehouse, apply_changes: Callable[[Transaction], bool]
) -> None:
    """Run `apply_changes` in a transaction and commit unless it returns False.

    On a write conflict, retry from the latest snapshot, up to `MAX_PUBLISH_ATTEMPTS` attempts.
    """
    for attempt in range(1, MAX_PUBLISH_ATTEMPTS + 1):
        try:
            if apply_changes(txn := warehouse.draft()):
                txn.publish()
            return
        except ConcurrentWriteError:
            if attempt == MAX_PUBLISH_ATTEMPTS:
                raise


def write_stream(
    source_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start the stream `name`, or resume it from its checkpoint in the warehouse.

    `every` is the trigger interval, such as '5 minutes'; if omitted, the stream processes all
    available data and stops. Each batch ID is committed atomically with the batch's changes, so a
    batch that Spark replays after a failure is detected and skipped.
    """
    progress_key = f"stream {name}"

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        def apply_once(txn: Transaction) -> bool:
            if batch_id <= txn.notes.get(progress_key, -1):
                return False
            apply_batch(txn, batch_df)
            txn.notes[progress_key] = batch_id
            return True

        publish_with_retries(warehouse, apply_once)

    return start_stream(source_df, warehouse, name, on_batch, every)


def start_stream(
    source_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    on_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        source_df.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{warehouse.folder}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
