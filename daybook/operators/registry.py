"""The registry of loaded files, which makes loads idempotent.

Each file name has one current entry. Superseded entries are retained and marked `replaced`;
without them, two different files with the same name would be reloaded alternately forever.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from daybook.operators.dedup import dedup_by_key
from daybook.schema import LOADED_FILES

FILE_KEY_COLUMNS = ["filename", "file_hash"]


def unregistered_files(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the files whose (name, hash) pair is not in the registry."""
    return files.join(registry.select(*FILE_KEY_COLUMNS), FILE_KEY_COLUMNS, "left_anti")


def deduplicate_files(files: DataFrame, order_by: str = "path") -> DataFrame:
    """Deduplicate files by name and hash, keeping the first according to `order_by`."""
    return dedup_by_key(files, FILE_KEY_COLUMNS, order_by)


def pending_files(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the files a load must process, including known content under a new name."""
    return deduplicate_files(unregistered_files(files, registry))


def pending_files_by_arrival(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the pending files for a load that processes files in arrival order.

    A copy of a registered file at another path is included if it arrived first, because its rows
    may then survive deduplication where the registered copy's did not.
    """
    entries = registry.selectExpr(
        "filename AS _name",
        "file_hash AS _hash",
        "loaded_at AS _since",
        "path AS _path",
    )
    already_loaded = expr("""
        _name = filename AND _hash = file_hash
        AND (_path IS NULL OR _path = path OR (_since, _path) < (arrived_at, path))""")
    return deduplicate_files(
        files.join(entries, already_loaded, "left_anti"), "arrived_at, path"
    )


def classify_pending_files(pending: DataFrame, registry: DataFrame) -> DataFrame:
    """Label each pending file 'changed' if its name is registered, otherwise 'new'."""
    registered_names = current_entries(registry).selectExpr("filename", "true AS known")
    return pending.join(registered_names, "filename", "left").selectExpr(
        "path", *FILE_KEY_COLUMNS, "if(known, 'changed', 'new') AS reason"
    )


def add_arrival_outcomes(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Add each file's outcome on arrival, after a stream has processed all the files.

    `outcome` is 'skipped' for a known name and hash, 'rejected' if the file produced no rows,
    'reloaded' for a known name, and otherwise 'loaded'. `registry_hash` is the name's current hash.
    """
    hash_matches = "entry.file_hash = files.file_hash"
    registered_earlier = "(entry.path IS NULL OR loaded_at < arrived_at)"
    outcome_expr = f"""
        CASE WHEN any({hash_matches} AND {registered_earlier}) THEN 'skipped'
             WHEN any({hash_matches}) IS NOT TRUE THEN 'rejected'
             WHEN any(loaded_at IS NOT NULL AND {registered_earlier}) THEN 'reloaded'
             ELSE 'loaded'
        END AS outcome"""
    current_hash_expr = (
        "max(entry.file_hash) FILTER (WHERE replaced IS NOT TRUE) AS registry_hash"
    )
    return (
        files.alias("files")
        .join(registry.alias("entry"), "filename", "left")
        .groupBy(*[f"files.{name}" for name in files.columns])
        .agg(expr(outcome_expr), expr(current_hash_expr))
    )


def upsert_registry(registry: DataFrame, loaded: DataFrame) -> DataFrame:
    """Upsert loaded files into the registry by name; the latest becomes the current entry.

    Ties within a load go to the highest path. Adopted entries have no path and always rank last.
    """
    columns = [*LOADED_FILES.columns, "path"]
    latest_first = (
        "PARTITION BY filename ORDER BY isnull(path), loaded_at DESC, path DESC"
    )
    return (
        registry.select(*columns)
        .unionByName(loaded.select(*columns))
        .selectExpr(
            "*", f"row_number() OVER ({latest_first}, file_hash) > 1 AS replaced"
        )
    )


def current_entries(registry: DataFrame) -> DataFrame:
    """Return the current entry per file name. Without a `replaced` column, all are current."""
    if "replaced" in registry.columns:
        registry = registry.filter("replaced IS NOT TRUE")
    return registry.select(*LOADED_FILES.columns)
