"""Scale scan and shuffle partition counts to the input size.

Spark splits scans by compressed size and shuffles into a fixed number of partitions. Sales rows
are about fifteen times larger in memory than in Parquet, so with the defaults, the memory that a
sort or aggregation task needs grows with the input.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# Target on-disk input bytes per scan task and per shuffle partition.
SCAN_BYTES = 16 << 20
PARTITION_BYTES = 8 << 20
# Target shuffle bytes per task when adaptive query execution coalesces small partitions.
MERGED_BYTES = 16 << 20

PARTITIONS = "spark.sql.shuffle.partitions"
SPLIT = "spark.sql.files.maxPartitionBytes"
MERGED = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

_lock = Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


def stored_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's source files without opening them."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    nodes = map(leaves.apply, range(leaves.size()))
    relations = [
        node.relation() for node in nodes if node.nodeName() == "LogicalRelation"
    ]
    return sum(
        relation.sizeInBytes() for relation in relations if _is_file_relation(relation)
    )


def estimate_shuffle_partitions(*inputs: DataFrame) -> int | None:
    """Return the shuffle partition count the inputs need, or None if tasks are already small."""
    spark = inputs[0].sparkSession
    total_bytes = sum(map(stored_bytes, inputs))
    required = ceil(total_bytes / PARTITION_BYTES)
    configured = int(spark.conf.get(PARTITIONS))
    split_bytes = min(
        total_bytes / spark.sparkContext.defaultParallelism,
        _get_max_partition_bytes(spark),
    )
    return (
        None
        if required <= configured and split_bytes <= SCAN_BYTES
        else max(required, configured)
    )


def is_buffered_when_shuffled(rows: DataFrame) -> bool:
    """Return whether shuffling these rows makes each map task buffer its output in memory.

    Tasks write directly to files only if the partition count is within the bypass merge threshold.
    """
    spark = rows.sparkSession
    num_partitions = estimate_shuffle_partitions(rows) or int(
        spark.conf.get(PARTITIONS)
    )
    return num_partitions > _get_bypass_merge_threshold(spark)


def repartition_if_large(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a large input by `keys`, replacing the shuffle of the next window or grouping.

    No map-side aggregation runs before this shuffle, so the keys must not be heavily skewed.
    """
    num_partitions = estimate_shuffle_partitions(rows)
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


@contextmanager
def sized_for(*inputs: DataFrame) -> Iterator[None]:
    """Temporarily tune the session so that task size stays bounded regardless of input size.

    The original settings are restored when the last overlapping context exits.
    """
    spark = inputs[0].sparkSession
    with _lock:
        if num_partitions := estimate_shuffle_partitions(*inputs):
            current_settings = {
                key: spark.conf.get(key, None) for key in (PARTITIONS, SPLIT, MERGED)
            }
            _original_settings.setdefault(spark, current_settings)
            spark.conf.set(PARTITIONS, num_partitions)
            spark.conf.set(SPLIT, min(_get_max_partition_bytes(spark), SCAN_BYTES))
            spark.conf.set(
                MERGED, min(_get_coalesced_partition_bytes(spark), MERGED_BYTES)
            )
        _active_context_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                _restore_settings(spark, _original_settings.pop(spark, {}))


def _restore_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _is_file_relation(relation: object) -> bool:
    return relation.getClass().getSimpleName() == "HadoopFsRelation"


def _get_max_partition_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def _get_coalesced_partition_bytes(spark: SparkSession) -> int:
    parse_byte_size = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    return parse_byte_size(spark.conf.get(MERGED))


def _get_bypass_merge_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
