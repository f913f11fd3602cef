"""Upsert rows by key without rewriting the whole table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract

from daybook.operators.joins import broadcast_if_small, join_null_safe
from daybook.schema import Table
from daybook.sources.warehouse import Transaction


def rewrite_rows_by_key(
    txn: Transaction,
    table: Table,
    keys: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Replace the rows matching `keys` with the output of `transform` and return the new rows.

    Only matching rows are shuffled, and parts with no matches are left untouched. Unmatched rows
    from affected parts are copied to a separate part, so frequently updated keys end up in small
    parts and cold data is not rewritten repeatedly.
    """
    parts = txn.parts_of(table)
    if not parts:
        return txn.append(table, transform(txn.read(table))).rows
    distinct_keys = broadcast_if_small(keys.distinct())

    def filter_by_keys(df: DataFrame, how: str = "left_semi") -> DataFrame:
        return join_null_safe(df, distinct_keys, keys.columns, how)

    part_expr = regexp_extract("_metadata.file_path", rf"{table.name}/part=[^/]+", 0)
    key_locations = txn.read(table).select(*keys.columns, part_expr.alias("part"))
    matched_parts = {
        part
        for (part,) in filter_by_keys(key_locations).select("part").distinct().collect()
    }
    affected_parts = [
        part
        for part in parts
        if part in matched_parts or ":/" in part and matched_parts - set(parts)
    ]

    existing_rows = txn.read_parts(table, affected_parts)
    if affected_parts:
        txn.replace_parts(
            table, affected_parts, filter_by_keys(existing_rows, "left_anti")
        )
    return txn.append(table, transform(filter_by_keys(existing_rows))).rows
