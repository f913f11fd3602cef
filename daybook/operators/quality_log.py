"""Views over the data quality log, which records the findings of every load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from daybook.schema import DQ_LOG, FINDING_COLUMNS

RECENT_HOURS = 48


def panel_entries(log: DataFrame) -> DataFrame:
    """Convert each log row to an entry that `merge_entries` can aggregate."""
    return log.selectExpr(
        *FINDING_COLUMNS,
        "run_ts AS first_run",
        "run_ts AS last_run",
        "1L AS times_logged",
    )


def merge_entries(entries: DataFrame) -> DataFrame:
    """Aggregate to one entry per distinct finding. Results can be merged again in any order."""
    return entries.groupBy(*FINDING_COLUMNS).agg(
        expr("min(first_run) AS first_run"),
        expr("max(last_run) AS last_run"),
        expr("sum(times_logged) AS times_logged"),
    )


def status_panel(log: DataFrame) -> DataFrame:
    """List distinct findings with their last run, failures first. A later PASS clears none."""
    severity = (
        "CASE status WHEN 'FAIL' THEN 0 WHEN 'WARN' THEN 1 ELSE 2 END AS severity"
    )
    return (
        merge_entries(panel_entries(log))
        .selectExpr(*FINDING_COLUMNS, "last_run", severity)
        .orderBy("severity", "check_name", "file", "detail")
    )


def status_counts(log: DataFrame) -> DataFrame:
    """Return one row with the counts of distinct FAIL, WARN and PASS findings."""
    return (
        log.select(*FINDING_COLUMNS)
        .distinct()
        .selectExpr(
            "count_if(status = 'FAIL') AS failures",
            "count_if(status = 'WARN') AS warnings",
            "count_if(status = 'PASS') AS passing",
        )
    )


def recent_findings(log: DataFrame, hours: int = RECENT_HOURS) -> DataFrame:
    """Return failures and warnings logged within `hours` of the latest run, newest first."""
    cutoff = log.selectExpr(f"max(run_ts) - INTERVAL {hours} HOURS").scalar()
    recent = log.filter("status IN ('FAIL', 'WARN')").filter(col("run_ts") >= cutoff)
    return _sort_newest_first(recent.select(*DQ_LOG.columns))


def dedup_findings(log: DataFrame) -> DataFrame:
    """Return the findings that report removed duplicate orders, newest first."""
    duplicate_failures = log.filter("contains(check_name, 'Dup') AND status = 'FAIL'")
    return _sort_newest_first(
        duplicate_failures.select("run_ts", "check_name", "detail", "file")
    )


def findings_per_file(log: DataFrame) -> DataFrame:
    """Count the findings, failures and warnings for each `source_file` in the log."""
    return log.groupBy(col("file").alias("source_file")).agg(
        expr("count(*) AS findings"),
        expr("count_if(status = 'FAIL') AS failures"),
        expr("count_if(status = 'WARN') AS warnings"),
    )


def _sort_newest_first(findings: DataFrame) -> DataFrame:
    # All rows of a run share one timestamp; also sorting by file spreads them across partitions.
    return findings.orderBy(desc("run_ts"), "file", "check_name")
