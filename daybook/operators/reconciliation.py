"""Row and file reconciliation: what is included in revenue, what is excluded, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, struct, when

from daybook.functions.filenames import extract_feed
from daybook.functions.money import round_to_cents
from daybook.operators.dedup import LOAD_ORDER, aggregate_by_order, with_kept_row
from daybook.operators.joins import lookup_join
from daybook.operators.quality_log import findings_per_file
from daybook.operators.records import read_records, cast_numeric_columns
from daybook.operators.staging import (
    IS_VALID,
    cast_sales,
    invalid_reason,
    cast_and_price_sales,
)
from daybook.runtime import materialize_to_parquet
from daybook.schema import SALES_COLUMNS


def excluded_rows(raw: DataFrame) -> DataFrame:
    """Return raw rows excluded from staging, with the reason and, for duplicates, `kept_row_id`."""
    is_duplicate = expr("row_id <> kept_row_id")
    return (
        cast_sales(with_kept_row(raw))
        .select(
            "row_id",
            "order_id",
            col("_source_file").alias("source_file"),
            when(is_duplicate, "duplicate").otherwise(invalid_reason()).alias("reason"),
            when(is_duplicate, col("kept_row_id")).alias("kept_row_id"),
        )
        .filter("reason IS NOT NULL")
    )


def ignored_corrections(raw: DataFrame) -> DataFrame:
    """Return later copies of an order that differ from the kept one, with both net amounts.

    Deduplication always keeps the first copy, so revenue does not reflect these corrections.
    """
    value_columns = [name for name in SALES_COLUMNS if name != "order_id"]
    orders = raw.filter("order_id IS NOT NULL").withColumn(
        "sent", struct(*value_columns)
    )
    diff_exprs = [
        f"if(sent.{name} <=> kept_sent.{name}, NULL, '{name}')"
        for name in value_columns
    ]
    corrections = (
        with_kept_row(orders, "inner", ["sent"])
        .withColumn("changed_columns", concat_ws(",", *map(expr, diff_exprs)))
        .filter("row_id <> kept_row_id AND changed_columns <> ''")
        .drop(*value_columns)
    )
    return _with_net_amount(
        _with_net_amount(corrections, "kept_sent", "kept_net"), "sent", "offered_net"
    ).select(
        "row_id",
        "order_id",
        col("_source_file").alias("source_file"),
        "kept_row_id",
        "changed_columns",
        "kept_net",
        "offered_net",
    )


def _with_net_amount(
    rows: DataFrame, struct_column: str, output_column: str
) -> DataFrame:
    """Add `output_column`, the net amount of the raw sale in `struct_column`; null if invalid."""
    fields = {
        name: col(struct_column)[name]
        for name in rows.schema[struct_column].dataType.names
    }
    priced = cast_and_price_sales(rows.withColumns(fields))
    return priced.select(
        *rows.columns, expr(f"if({IS_VALID}, net, NULL) AS {output_column}")
    )


def feed_scorecard(
    all_copies: DataFrame, first_copies: DataFrame, log: DataFrame
) -> DataFrame:
    """Summarize each source feed by volume, excluded rows, failed files and revenue."""
    source_file = col("_source_file").alias("source_file")
    loaded_counts = all_copies.groupBy(source_file).agg(expr("count(*) AS loaded"))
    deduplicated_totals = (
        cast_and_price_sales(first_copies)
        .selectExpr("_source_file", f"if({IS_VALID}, net, NULL) AS net")
        .groupBy(source_file)
        .agg(
            expr("count(*) AS kept"),
            expr("count(net) AS valid"),
            expr("sum(net) AS net"),
        )
    )
    return (
        loaded_counts.unionByName(deduplicated_totals, allowMissingColumns=True)
        .unionByName(
            findings_per_file(log.filter("file <> ''")), allowMissingColumns=True
        )
        .fillna(0)
        .groupBy(extract_feed("source_file").alias("feed"))
        .agg(
            expr("count_if(loaded > 0) AS files"),
            expr("sum(loaded) AS rows_loaded"),
            expr("sum(loaded - kept) AS duplicate_rows"),
            expr("sum(kept - valid) AS invalid_rows"),
            expr("count_if(failures > 0) AS failed_files"),
            round_to_cents("sum(net)").alias("net_revenue"),
        )
    )


def row_reconciliation(blocks: DataFrame, raw: DataFrame) -> DataFrame:
    """Count each loadable file's records by the outcome they would have if all were loaded now.

    Only orders that are already stored or appear in several files need a lookup, and `lookup_join`
    prevents skew from a placeholder id that appears in every file.
    """
    records = cast_and_price_sales(
        cast_numeric_columns(read_records(blocks, keep_empty=True))
    ).selectExpr("path", "order_id", "record_no", f"if({IS_VALID}, net, NULL) AS net")
    incoming_orders = materialize_to_parquet(
        records.groupBy("order_id", "path").agg(
            expr("count(record_no) AS copies"), expr("min_by(net, record_no) AS net")
        ),
        "offers",
    )
    occurrences = (
        incoming_orders.filter("copies > 0")
        .select("order_id", "path")
        .unionByName(raw.select("order_id"), allowMissingColumns=True)
    )
    duplicate_orders = aggregate_by_order(
        occurrences,
        "bool_or(path IS NULL) AS stored",
        "min(path) AS first_path",
        "count(*) AS seen",
    ).filter("first_path IS NOT NULL AND seen > 1")
    outcome_expr = """
        CASE WHEN copies = 0 THEN NULL
             WHEN stored THEN 'already_stored'
             WHEN path > first_path THEN 'in_other_file'
             WHEN net IS NULL THEN 'invalid'
             ELSE 'counted'
        END AS fate"""
    outcomes = ("already_stored", "in_other_file", "invalid", "counted")
    return (
        lookup_join(incoming_orders, duplicate_orders, ["order_id"], "path", "left")
        .selectExpr("path", "copies", "net", outcome_expr)
        .groupBy("path")
        .agg(
            expr("sum(copies) AS received"),
            expr("sum(copies) - count(fate) AS repeated_in_file"),
            *[
                expr(f"count_if(fate = '{outcome}') AS {outcome}")
                for outcome in outcomes
            ],
            round_to_cents("sum(if(fate = 'counted', net, 0))").alias("net_revenue"),
        )
    )


def registry_reconciliation(
    raw: DataFrame, registry: DataFrame, log: DataFrame
) -> DataFrame:
    """Return one row per file and discrepancy between the raw table, the registry and the log."""
    loads = raw.groupBy("_source_file", "_file_hash", "_loaded_at").agg(
        expr("count(*) AS rows"), expr("max(row_id) AS row_id")
    )
    stored = loads.groupBy(col("_source_file").alias("filename")).agg(
        expr("sum(rows) AS row_count"),
        expr(f"max_by(_file_hash, struct({LOAD_ORDER})) AS raw_hash"),
    )
    registered = registry.selectExpr("filename", "file_hash AS registry_hash")
    checked = log.selectExpr("file AS filename", "true AS checked").distinct()
    problem_expr = """explode(array_compact(array(
        if(registry_hash IS NULL, 'unregistered', NULL),
        if(raw_hash IS NULL, 'no_rows', NULL),
        if(raw_hash <> registry_hash, 'hash_mismatch', NULL),
        if(raw_hash IS NOT NULL AND checked IS NULL, 'unchecked', NULL)))) AS problem"""
    return (
        stored.join(checked, "filename", "left")
        .join(registered, "filename", "full")
        .selectExpr(
            "filename",
            problem_expr,
            "coalesce(row_count, 0) AS row_count",
            "raw_hash",
            "registry_hash",
        )
    )


def with_contributions(
    files: DataFrame, first_copies: DataFrame, **join_keys: str
) -> DataFrame:
    """Add each file's `rows_added` (valid or not) and `net_added`; 0 if none of its rows were kept.

    `join_keys` maps each key column in `files` to the matching column in `first_copies`.
    """
    contributions = (
        cast_and_price_sales(first_copies)
        .groupBy(*[col(column).alias(key) for key, column in join_keys.items()])
        .agg(
            expr("count(*) AS won"), expr(f"sum(net) FILTER (WHERE {IS_VALID}) AS net")
        )
    )
    return files.join(contributions, list(join_keys), "left").select(
        *files.columns,
        expr("coalesce(won, 0) AS rows_added"),
        round_to_cents("coalesce(net, 0)").alias("net_added"),
    )


def file_inventory(
    first_copies: DataFrame, registry: DataFrame, log: DataFrame
) -> DataFrame:
    """List each stored or registered file with its row count, registry entry and finding count."""
    row_counts = first_copies.groupBy(col("_source_file").alias("filename")).count()
    finding_counts = findings_per_file(log).selectExpr(
        "source_file AS filename", "findings"
    )
    return (
        row_counts.join(registry, "filename", "full")
        .join(finding_counts, "filename", "left")
        .selectExpr(
            "filename", "count AS row_count", "file_hash", "loaded_at", "findings"
        )
        .fillna(0)
    )
