"""Snapshot comparison for keyed tables, used to report the changes made by a merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from daybook.operators.joins import join_null_safe


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str], changed: str = "updated"
) -> DataFrame:
    """Add an `action` column and a `previous` struct of prior values to each row of `after`.

    The action is 'inserted' for a new key, `changed` if any non-key column differs, else 'kept'.
    """
    value_struct = "struct({})".format(
        ", ".join(name for name in after.columns if name not in keys)
    )
    previous = before.selectExpr(*keys, f"{value_struct} AS previous")
    return join_null_safe(after, previous, keys, "left").selectExpr(
        "*",
        f"""CASE WHEN previous IS NULL THEN 'inserted'
                 WHEN previous <=> {value_struct} THEN 'kept'
                 ELSE '{changed}'
            END AS action""",
    )
