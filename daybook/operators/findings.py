"""Conversion of check results into quality log rows and alerts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from daybook import rules
from daybook.functions.filenames import base_name, is_late
from daybook.functions.literals import sql_list
from daybook.functions.times import DayRange, timestamp_ntz_literal
from daybook.operators import file_checks
from daybook.operators.deliveries import DUE_AT, OVERDUE_AFTER, check_delivery_sla
from daybook.operators.records import EXPECTED_COLUMN_COUNT
from daybook.rules import DEFAULT_THRESHOLDS, QualityThresholds


def file_findings(
    profiles: DataFrame, limits: QualityThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Run all five checks on file profiles and return the findings, without a run timestamp."""
    findings = [
        _as_findings(
            file_checks.check_parse(profiles),
            rules.PARSE,
            "concat('skipped whole: ', reason)",
        ),
        _as_findings(
            file_checks.check_schema_drift(profiles),
            rules.SCHEMA_DRIFT,
            """if(status = 'PASS', 'the column names are the agreed ones', format_string(
                   'not agreed [%s]; not delivered [%s]', extra_columns, missing_columns))""",
        ),
        _as_findings(
            file_checks.check_null_spike(profiles, limits),
            rules.NULL_SPIKE,
            "format_string('%s is empty in %d of %d records', column_name, null_rows, row_count)",
            measure="null_rows",
            column="column_name",
        ),
        _as_findings(
            file_checks.check_file_duplicates(profiles),
            rules.FILE_DUPLICATES,
            "format_string('%d of %d records repeat an order', duplicates, row_count)",
            measure="duplicates",
        ),
        _as_findings(
            file_checks.check_row_count(profiles, limits),
            rules.ROW_COUNT,
            f"format_string('%d orders, not {limits.min_rows} to {limits.max_rows}', row_count)",
            measure="row_count",
        ),
    ]
    return reduce(DataFrame.unionByName, findings).withColumn("file", base_name("path"))


def rejected_file_findings(
    rejected: DataFrame, limits: QualityThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the failed checks for the profiles of rejected files, at least one per path."""
    has_duplicate_cols = f"NOT drifted AND column_count <> {EXPECTED_COLUMN_COUNT}"
    drift_overrides = {
        "extra_columns": expr(
            f"if({has_duplicate_cols}, 'a repeated name', extra_columns)"
        ),
        "drifted": expr(f"drifted OR {has_duplicate_cols}"),
    }
    return file_findings(rejected.withColumns(drift_overrides), limits).filter(
        "status = 'FAIL'"
    )


def run_findings(
    spark: SparkSession, duplicates_removed: int, missing_days: Sequence[str] | None
) -> DataFrame:
    """Build run-level findings with the same schema as `file_findings`.

    `missing_days` is None if the load did not check for missing days.
    """
    duplicates_detail = f"{duplicates_removed} rows lost to an earlier copy"
    findings = [(rules.CROSS_FILE_DUPLICATES, duplicates_detail, duplicates_removed)]
    if missing_days is not None:
        missing_detail = f"days without a file: {', '.join(missing_days) or 'none'}"
        findings.append((rules.MISSING_FILES, missing_detail, len(missing_days)))
    values_sql = ", ".join(
        f"({sql_list([name, detail])}, {count}L)" for name, detail, count in findings
    )
    return spark.sql(f"""
        SELECT *, if(measure > 0, 'FAIL', 'PASS') AS status, '' AS file, '' AS path,
               '' AS column_name
        FROM VALUES {values_sql} AS findings(check_name, detail, measure)""")


def delivery_findings(
    files: DataFrame, expected: DayRange, as_of: datetime
) -> DataFrame:
    """Report delivery issues as of a given time, with the same schema as `file_findings`.

    Covers SLA breaches, misnamed files and files in the late folder. A missing file is reported
    under its expected name once it is overdue.
    """
    arrived = files.filter(col("arrived_at") <= timestamp_ntz_literal(as_of))
    sla_results = check_delivery_sla(arrived, expected)
    breaches = sla_results.filter("status IN ('WARN', 'FAIL')").filter(
        col("path").isNotNull() | (expr(OVERDUE_AFTER) < timestamp_ntz_literal(as_of))
    )
    minutes_late = f"(arrived_at - ({DUE_AT})) DIV INTERVAL 1 MINUTE"
    findings = [
        _as_findings(
            breaches.withColumn(
                "path", expr("nvl(path, concat(feed, '_', file_date, '.csv'))")
            ),
            rules.DELIVERY_DEADLINE,
            f"nvl(concat({minutes_late}, ' minutes after it was due'), 'not delivered')",
        ),
        _as_findings(
            arrived.filter("feed IS NULL").withColumn("status", lit("WARN")),
            rules.FILE_NAME,
            "'the name tells no feed and date'",
        ),
        _as_findings(
            arrived.filter("is_late").withColumn("status", lit("WARN")),
            rules.LATE_ARRIVAL,
            "'delivered to the late folder'",
        ),
    ]
    return reduce(DataFrame.unionByName, findings).withColumn("file", base_name("path"))


def file_alerts(
    profiles: DataFrame, limits: QualityThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one alert per failed check. The profiles must include `arrived_at`."""
    return (
        file_findings(profiles, limits)
        .filter("status = 'FAIL'")
        .join(profiles.select("path", "arrived_at"), "path")
        .select(
            "path",
            "check_name",
            "column_name",
            "arrived_at",
            is_late("path").alias("is_late"),
        )
    )


def _as_findings(
    results: DataFrame,
    check_name: str,
    detail: str,
    measure: str = "NULL",
    column: str = "''",
) -> DataFrame:
    return results.selectExpr(
        f"'{check_name}' AS check_name",
        "status",
        f"{detail} AS detail",
        "path",
        f"{column} AS column_name",
        f"bigint({measure}) AS measure",
    )
