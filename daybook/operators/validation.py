"""Validate loaded rows against the data contract and the product catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from daybook.functions.literals import sql_list
from daybook.functions.numbers import finite_or_null
from daybook.functions.times import parse_order_time
from daybook.operators.joins import lookup_join
from daybook.operators.records import cast_numeric_columns
from daybook.rules import CATEGORIES, ID_PATTERNS, REGIONS, VALUE_RANGES
from daybook.schema import SALES_COLUMNS

# Maps each column to its rule name and the SQL predicate that valid values satisfy.
_RULES = {
    **{
        name: ("pattern", rf"{name} RLIKE r'^{regex}\z'")
        for name, regex in ID_PATTERNS.items()
    },
    **{
        name: ("range", f"{name} >= {low}D AND {name} <= {high}D")
        for name, (low, high) in VALUE_RANGES.items()
    },
    "order_timestamp": ("timestamp", "order_time IS NOT NULL"),
    "product_id": ("allowed", "in_catalog IS NOT NULL"),
    "category": ("allowed", f"category IN ({sql_list(CATEGORIES)})"),
    "region": ("allowed", f"region IN ({sql_list(REGIONS)})"),
}


def contract_violations(raw_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per value that violates a rule. Nulls only violate the 'required' rule."""
    product_lookup = catalog.selectExpr("product_id", "true AS in_catalog")
    return (
        lookup_join(raw_df, product_lookup, ["product_id"], "row_id", "left")
        .withColumn("order_time", parse_order_time("order_timestamp"))
        .unpivot(
            ["row_id", col("_source_file").alias("source_file"), "order_id"],
            [_violated_rule(name).alias(name) for name in SALES_COLUMNS],
            "column_name",
            "rule",
        )
        .filter("rule IS NOT NULL")
    )


def _violated_rule(name: str) -> Column:
    cases = f"WHEN {name} IS NULL THEN 'required'"
    if name in _RULES:
        rule, predicate = _RULES[name]
        cases += f" WHEN NOT ({predicate}) THEN '{rule}'"
    return expr(f"CASE {cases} END")


def check_product_reference(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return orders whose product is missing from the catalogue or has a mismatched name."""
    product_lookup = catalog.selectExpr(
        "product_id", "product_name AS catalog_name", "true AS in_catalog"
    )
    reason_expr = """
        CASE WHEN in_catalog IS NULL THEN 'unknown_product'
             WHEN NOT product_name <=> catalog_name THEN 'name_mismatch'
        END AS reason"""
    return (
        lookup_join(orders, product_lookup, ["product_id"], "order_id", "left")
        .selectExpr(
            "order_id", "product_id", "product_name", "catalog_name", reason_expr
        )
        .filter("reason IS NOT NULL")
    )


def check_unreadable_values(records: DataFrame) -> DataFrame:
    """Count unparseable timestamps and numbers per file and column.

    These values are non-null in the source, so the null check misses them, but they exclude the
    order from revenue or drop its discount. The first occurrence is reported as an example.
    """
    typed_columns = ("order_timestamp", *VALUE_RANGES)
    typed_df = cast_numeric_columns(
        records.withColumn("sent", struct(*typed_columns))
    ).withColumn("order_timestamp", parse_order_time("order_timestamp"))
    unparsed_values = [
        expr(f"if({name} IS NULL, sent.{name}, NULL)").alias(name)
        for name in typed_columns
    ]
    return (
        typed_df.unpivot(["path", "record_no"], unparsed_values, "column_name", "text")
        .filter("text IS NOT NULL")
        .groupBy("path", "column_name")
        .agg(
            expr("count(*) AS unreadable_rows"),
            expr("min(record_no) AS first_record_no"),
            expr("min_by(text, record_no) AS example"),
        )
    )


def column_profile(raw_df: DataFrame) -> DataFrame:
    """Compute per-file summary statistics over the finite values of each numeric column."""
    profile_exprs = ", ".join(_column_profile_expr(name) for name in VALUE_RANGES)
    return (
        raw_df.withColumns({name: finite_or_null(name) for name in VALUE_RANGES})
        .groupBy(col("_source_file").alias("source_file"))
        .agg(expr(f"array({profile_exprs}) AS profiles"))
        .selectExpr("source_file", "inline(profiles)")
    )


def _column_profile_expr(name: str) -> str:
    # Merging partial variances adds floating-point error, so detect constant columns explicitly.
    is_constant = f"count({name}) > 1 AND min({name}) = max({name})"
    return f"""struct(
        '{name}' AS column_name,
        count(*) AS row_count,
        count(*) - count({name}) AS missing,
        min({name}) AS min_value,
        max({name}) AS max_value,
        avg({name}) AS mean_value,
        if({is_constant}, 0D, stddev_samp({name})) AS stddev_value)"""
