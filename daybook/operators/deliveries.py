"""Completeness and timeliness checks on file deliveries, using file metadata only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_except, collect_set, explode, expr, when

from daybook.functions.filenames import parse_file_date
from daybook.functions.times import DayRange
from daybook.operators.dedup import dedup_by_key
from daybook.operators.joins import lookup_join
from daybook.rules import DUE_HOUR, OVERDUE_HOUR

DUE_AT = f"cast(file_date + 1 AS timestamp_ntz) + INTERVAL {DUE_HOUR} HOURS"
OVERDUE_AFTER = f"cast(file_date + 1 AS timestamp_ntz) + INTERVAL {OVERDUE_HOUR} HOURS"


def missing_days(expected: DayRange) -> Column:
    """Build an aggregate listing the expected dates found in no filename, as ascending strings."""
    file_date = parse_file_date("filename")
    delivered_dates = collect_set(
        when(file_date.between(expected.first, expected.last), file_date)
    )
    return array_except(expected.days(), delivered_dates).cast("array<string>")


def check_missing_dates(files: DataFrame, expected: DayRange) -> DataFrame:
    """Return one row, failing if an expected date has no file from any feed, readable or not."""
    return files.agg(missing_days(expected).alias("days")).selectExpr(
        "if(size(days) > 0, 'FAIL', 'PASS') AS status",
        f"{len(expected)}L AS expected_days",
        "bigint(size(days)) AS missing_days",
        "array_join(days, ',') AS missing_dates",
    )


def check_delivery_sla(files: DataFrame, expected: DayRange) -> DataFrame:
    """Check each feed's first file for every expected date against the delivery SLA.

    Files whose names cannot be parsed into a feed and date are reported as MISNAMED instead.
    """
    files = files.select("feed", "file_date", "path", "arrived_at", "is_late")
    feed_files = files.filter("feed IS NOT NULL")
    expected_deliveries = (
        feed_files.select("feed")
        .distinct()
        .withColumn("file_date", explode(expected.days()))
    )
    first_arrivals = dedup_by_key(feed_files, ["feed", "file_date"], "arrived_at, path")
    sla_results = expected_deliveries.join(
        first_arrivals, ["feed", "file_date"], "left"
    ).selectExpr(
        "*",
        f"""CASE WHEN arrived_at <= {DUE_AT} THEN 'PASS'
                 WHEN arrived_at <= {OVERDUE_AFTER} THEN 'WARN'
                 ELSE 'FAIL'
            END AS status""",
    )
    return sla_results.unionByName(
        files.filter("feed IS NULL").selectExpr("*", "'MISNAMED' AS status")
    )


def duplicate_content_files(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Find files whose content hash matches a registered or earlier file, regardless of name."""
    delivered = files.select("path", "file_hash", "arrived_at")
    originals = (
        delivered.unionByName(
            registry.select("file_hash", "filename"), allowMissingColumns=True
        )
        .groupBy("file_hash")
        .agg(
            expr("min(filename) AS registered_as"),
            expr("min_by(path, struct(isnull(path), arrived_at, path)) AS first_path"),
            expr("count(*) AS sightings"),
        )
        .filter("first_path IS NOT NULL AND sightings > 1")
    )
    return (
        lookup_join(delivered, originals, ["file_hash"], "path")
        .filter("registered_as IS NOT NULL OR path <> first_path")
        .selectExpr(
            "path",
            "file_hash",
            "if(registered_as IS NULL, 'landing', 'registry') AS seen_in",
            "coalesce(registered_as, first_path) AS duplicate_of",
        )
    )
