"""Filtering on columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import DataFrame


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter like `where`, but compute the columns in the condition only once.

    Predicate pushdown moves a filter below the projection that defines its columns, so Spark
    evaluates them twice. A generator is not pushed down.
    """
    return df.selectExpr("*", f"explode(if({condition}, array(0), NULL)) AS _met").drop(
        "_met"
    )
