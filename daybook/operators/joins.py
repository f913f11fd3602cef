"""Skew-aware joins for data in which one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, ceil, col, count, expr, pmod, xxhash64

from daybook.runtime import measure, pin, run_with_metrics

BROADCAST_BYTES = 32 << 20
MIN_SHARD_ROWS = 64
SHARDS_PER_TASK = 32
HOT_KEY_SAMPLE = 1 / 16


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table with one row per key to rows whose keys may be heavily skewed.

    The lookup is materialized and measured first. A small one is broadcast to avoid shuffling
    `rows`; a large one falls back to `salted_join`. The join is null-safe.
    """
    measured = measure(lookup)
    if measured.bytes <= BROADCAST_BYTES:
        return join_null_safe(rows, broadcast(measured.rows), keys, how)
    return salted_join(rows, measured.rows, keys, salt_by, how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup table of any size, with one row per key, salting hot keys to avoid skew.

    Each hot key is split into as many shards as it needs by hashing `salt_by`, and only those
    keys' lookup rows are replicated. `hot` is the result of `find_hot_keys`; if omitted, it is
    estimated from a sample. It only affects load balancing: a missed key is joined unsalted.
    """
    if hot is None:
        hot = estimate_hot_keys(rows.select(*keys).sample(HOT_KEY_SAMPLE, seed=0), keys)
    shard_ids = expr("explode(sequence(0L, _shards - 1))")
    replicated = (
        _with_shard_count(lookup, keys, hot)
        .withColumn("_shard", shard_ids)
        .drop("_shards")
    )
    salted = with_shard(rows, keys, hot, salt_by).drop("_shards")
    return join_null_safe(
        salted, replicated.hint("merge"), [*keys, "_shard"], how
    ).drop("_shard")


def find_hot_keys(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash and shard count of each key whose `n_rows` exceeds half an average task.

    There are at most twice as many hot keys as shuffle partitions, so they are safe to broadcast.
    Shards are much smaller than a task because hashing distributes them unevenly across tasks.
    """
    num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates, metrics = run_with_metrics(
        counts.select(xxhash64(*keys).alias("_key_hash"), "n_rows"),
        lambda hashed: pin(hashed.filter(col("n_rows") > MIN_SHARD_ROWS)),
        total="coalesce(sum(n_rows), 0)",
    )
    rows_per_task = metrics["total"] / num_partitions
    shard_count = ceil(
        col("n_rows") / max(MIN_SHARD_ROWS, rows_per_task / SHARDS_PER_TASK)
    )
    hot = candidates.filter(col("n_rows") > rows_per_task / 2)
    return hot.select("_key_hash", shard_count.alias("_shards"))


def estimate_hot_keys(sample: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the hot keys from a sample taken with fraction `HOT_KEY_SAMPLE`."""
    estimated_count = (count("*") / HOT_KEY_SAMPLE).alias("n_rows")
    return find_hot_keys(sample.groupBy(*keys).agg(estimated_count), keys)


def with_shard(
    rows: DataFrame, keys: Sequence[str], hot: DataFrame, salt_by: Column | str
) -> DataFrame:
    """Add `_shards`, the shard count of each row's key, and `_shard`, the row's shard index."""
    shard = pmod(xxhash64(salt_by), col("_shards"))
    return _with_shard_count(rows, keys, hot).withColumn("_shard", shard)


def _with_shard_count(
    rows: DataFrame, keys: Sequence[str], hot: DataFrame
) -> DataFrame:
    hashed = rows.withColumn("_key_hash", xxhash64(*keys))
    joined = hashed.join(broadcast(hot), "_key_hash", "left").drop("_key_hash")
    return joined.fillna(1, "_shards")


def semi_join(rows: DataFrame, filter_keys: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key is in `filter_keys`, avoiding a shuffle if the key set is small.

    The keys are measured first because Spark only learns their size after shuffling both sides.
    """
    return rows.join(broadcast_if_small(filter_keys.select(key)), key, "left_semi")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it fits in `BROADCAST_BYTES`."""
    measured = measure(rows)
    return (
        broadcast(measured.rows) if measured.bytes <= BROADCAST_BYTES else measured.rows
    )


def prefilter_by_keys(rows: DataFrame, filter_keys: DataFrame, key: str) -> DataFrame:
    """Prefilter `rows` without a shuffle, using a null-safe semi join on `filter_keys`.

    If the keys are too large to broadcast, all rows are returned, so an exact filter must follow.
    """
    measured = measure(filter_keys.select(key))
    if measured.bytes > BROADCAST_BYTES:
        return rows
    return join_null_safe(rows, broadcast(measured.rows), [key], "left_semi")
