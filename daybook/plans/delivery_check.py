"""Daily check of the landing area for late, invalid or missing deliveries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from daybook.functions.times import DayRange, timestamp_ntz_literal
from daybook.operators.findings import delivery_findings
from daybook.runtime import pin
from daybook.schema import DQ_FINDINGS
from daybook.sources.landing import add_file_metadata
from daybook.sources.warehouse import Warehouse


def check_deliveries(
    warehouse: Warehouse,
    file_listing: DataFrame,
    expected_days: DayRange,
    as_of: datetime,
) -> DataFrame:
    """Append the `delivery_findings` at `as_of` to the dashboard's quality log and return them.

    `file_listing` contains the `path` and `arrived_at` of each sales file. This checks each feed
    individually, whereas a load only detects days on which all feeds are missing.
    """
    txn = warehouse.draft()
    findings = delivery_findings(
        pin(add_file_metadata(file_listing)), expected_days, as_of
    )
    write_result = txn.append(
        DQ_FINDINGS, findings.withColumn("run_ts", timestamp_ntz_literal(as_of))
    )
    txn.publish()
    return write_result.rows
