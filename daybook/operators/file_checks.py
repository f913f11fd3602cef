"""Data quality checks on the contents of delivered files.

`profile_files` scans every record once and produces one profile row per file. Each check is a
cheap query over these profiles; pin or materialize them before running more than one check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from daybook.functions.csv_text import EXPECTED_HEADER, most_severe_error
from daybook.operators.records import (
    EXPECTED_COLUMN_COUNT,
    read_records_with_diagnostics,
)
from daybook.rules import DEFAULT_THRESHOLDS, QualityThresholds, QuarantinePolicy


def profile_files(
    blocks: DataFrame,
    passthrough_cols: Sequence[str] = (),
    limits: QualityThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Parse file blocks into records and profile them with `profile_deliveries`."""
    return profile_deliveries(
        read_records_with_diagnostics(blocks), passthrough_cols, limits
    )


def profile_deliveries(
    records: DataFrame,
    passthrough_cols: Sequence[str] = (),
    limits: QualityThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return one row per file with its read error (`fault`), schema drift and record counts.

    For a `loadable` file, `order_count` is the number of distinct order ids, counting null as one
    id, and `null_rows` maps each monitored column to its null count. `passthrough_cols` are
    included in the output.
    """
    null_counts = ", ".join(
        f"'{name}', count(record_no) - count({name})" for name in limits.null_shares
    )
    has_null_order_id = "int(count(record_no) > count(order_id))"
    counts = (
        records.groupBy("path", "odd_header", *passthrough_cols)
        .agg(
            most_severe_error("fault_code").alias("fault"),
            expr("every(loadable) AS loadable"),
            expr("count(record_no) + sum(skipped_records) AS row_count"),
            expr(f"count(DISTINCT order_id) + {has_null_order_id} AS order_count"),
            expr(f"map({null_counts}) AS null_rows"),
        )
        .withColumn("header", expr(f"coalesce(odd_header, {EXPECTED_HEADER})"))
    )
    return compare_headers(counts).drop("odd_header", "header")


def compare_headers(headers: DataFrame) -> DataFrame:
    """Compare each `header` with the expected column names, as sets. Unreadable files get nulls."""
    header = "if(fault IS NULL, header, NULL)"
    extra = f"array_except({header}, {EXPECTED_HEADER})"
    missing = f"array_except({EXPECTED_HEADER}, {header})"
    return headers.selectExpr(
        "*",
        f"array_size({header}) AS column_count",
        f"array_join(sort_array({extra}), ',') AS extra_columns",
        f"array_join(sort_array({missing}), ',') AS missing_columns",
        f"array_size({extra}) + array_size({missing}) > 0 AS drifted",
    )


def check_parse(profiles: DataFrame) -> DataFrame:
    """Report unreadable files, which are skipped entirely, with the failure reason."""
    return profiles.filter("fault IS NOT NULL").selectExpr(
        "path", "'FAIL' AS status", "fault AS reason"
    )


def check_schema_drift(profiles: DataFrame) -> DataFrame:
    """Fail each readable file that has extra or missing column names; order does not matter."""
    return profiles.filter("fault IS NULL").selectExpr(
        "path",
        "if(drifted, 'FAIL', 'PASS') AS status",
        "column_count",
        "extra_columns",
        "missing_columns",
    )


def check_null_spike(
    profiles: DataFrame, limits: QualityThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Warn on any null in a monitored column, and fail if its null rate exceeds the threshold."""
    threshold_cases = " ".join(
        f"WHEN '{name}' THEN {share}" for name, share in limits.null_shares.items()
    )
    return (
        profiles.filter("loadable")
        .selectExpr("path", "row_count", "explode(null_rows) AS (column_name, nulls)")
        .filter("nulls > 0")
        .selectExpr(
            "path",
            "column_name",
            f"if(nulls > row_count * CASE column_name {threshold_cases} END, 'FAIL', 'WARN') AS status",
            "row_count",
            "nulls AS null_rows",
            "nulls / row_count AS null_share",
        )
    )


def check_file_duplicates(profiles: DataFrame) -> DataFrame:
    """Count duplicate rows in each file; an order that appears three times counts as two."""
    return profiles.filter("loadable").selectExpr(
        "path",
        "if(row_count > order_count, 'FAIL', 'PASS') AS status",
        "row_count",
        "row_count - order_count AS duplicates",
    )


def check_row_count(
    profiles: DataFrame, limits: QualityThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Warn on files with too few or too many distinct orders."""
    out_of_range = f"order_count < {limits.min_rows} OR order_count > {limits.max_rows}"
    return profiles.filter(f"loadable AND ({out_of_range})").selectExpr(
        "path",
        "'WARN' AS status",
        "order_count AS row_count",
        f"if(order_count < {limits.min_rows}, 'low', 'high') AS direction",
    )


def gate_decisions(
    profiles: DataFrame, limits: QualityThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Evaluate the quality gate for each readable file; any HALT marks the whole run as halted."""
    decisions = profiles.filter("fault IS NULL").selectExpr(
        "path",
        f"{_halt_reason_sql(limits)} AS reason",
        "column_count",
        "if(loadable, (row_count - order_count) / greatest(row_count, 1), NULL) AS duplicate_share",
    )
    return decisions.select(
        "path",
        expr("if(reason IS NULL, 'PASS', 'HALT') AS decision"),
        "reason",
        "column_count",
        "duplicate_share",
        decisions.selectExpr("count(reason) > 0").scalar().alias("run_halted"),
    )


def with_verdicts(
    profiles: DataFrame,
    policy: QuarantinePolicy,
    limits: QualityThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Add a per-file `outcome`: 'accepted', or 'halted' or 'quarantined' with a `reason`.

    A duplicate column name counts as schema drift, even with no missing or extra names.
    """
    halt_reason = _halt_reason_sql(limits) if policy.gate else "string(NULL)"
    quarantine_reason = f"""
        CASE WHEN fault IS NOT NULL THEN 'unreadable'
             WHEN {policy.quarantine} AND (drifted OR column_count <> {EXPECTED_COLUMN_COUNT})
                 THEN 'schema_drift'
        END"""
    outcome = f"nvl2({halt_reason}, 'halted', nvl2({quarantine_reason}, 'quarantined', 'accepted'))"
    reason = f"coalesce({halt_reason}, {quarantine_reason})"
    return profiles.selectExpr("*", f"{outcome} AS outcome", f"{reason} AS reason")


def _halt_reason_sql(limits: QualityThresholds) -> str:
    return f"""
        CASE WHEN fault IS NOT NULL THEN NULL
             WHEN column_count <> {EXPECTED_COLUMN_COUNT} THEN 'column_count'
             WHEN row_count - order_count > {limits.max_duplicate_share} * row_count
                 THEN 'duplicates'
        END"""
