"""Order timestamps, date ranges and reporting periods."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from functools import reduce
from heapq import nlargest
from itertools import batched, chain, pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, trunc

DAY_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
MAX_SCAN_RANGES = 8

# Dates skipped by the Gregorian cutover. Spark rebases them to another date in pushed-down filters.
_GREGORIAN_CUTOVER_DAYS = frozenset(date(1582, 10, day) for day in range(5, 15))

# Spark's cast also accepts a bare year, single-digit fields and time zone names, so validate the
# format first. Nearly all timestamps match the simple pattern, which needs no extraction.
_SIMPLE_TIMESTAMP_PATTERN = rf"^{DAY_PATTERN}[T ]\d\d:\d\d:\d\d\z"
_ISO_TIMESTAMP_PATTERN = rf"^ *({DAY_PATTERN}(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?|(?= *\z)))(?:Z|[+-]\d\d:\d\d)? *\z"


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the range ends on {self.last}, before its start on {self.first}"
            )

    @classmethod
    def month_so_far(cls, as_of: datetime) -> DayRange:
        """Return the month-to-date range ending on the last complete UTC day before `as_of`."""
        last = as_utc(as_of).date() - timedelta(days=1)
        return cls(last.replace(day=1), last)

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def days(self) -> Column:
        """Return an array of all dates in the range, in ascending order."""
        return expr(f"sequence(DATE'{self.first}', DATE'{self.last}')")

    def covers(self, date_col: str) -> Column:
        return expr(
            f"{date_col} >= DATE'{self.first}' AND {date_col} <= DATE'{self.last}'"
        )


def is_in_days(date_col: str, days: Collection[date]) -> Column:
    """Check if `date_col` is in `days`, which must not be empty.

    For a long IN list, Parquet data skipping uses only the min and max, so one outlier order from
    1970 would force a full scan. Adding a few range predicates around the dates prevents that.
    """
    sorted_days = sorted(days)
    if not _GREGORIAN_CUTOVER_DAYS.isdisjoint(sorted_days):
        return col(date_col).cast("string").isin([str(day) for day in sorted_days])
    in_predicate = expr(
        "{} IN ({})".format(date_col, ", ".join(f"DATE'{day}'" for day in sorted_days))
    )
    if len(sorted_days) <= MAX_SCAN_RANGES:
        return in_predicate
    widest_gaps = nlargest(
        MAX_SCAN_RANGES - 1, pairwise(sorted_days), key=lambda gap: gap[1] - gap[0]
    )
    bounds = sorted(
        [sorted_days[0], *chain.from_iterable(widest_gaps), sorted_days[-1]]
    )
    return in_predicate & reduce(
        or_, [DayRange(*endpoints).covers(date_col) for endpoints in batched(bounds, 2)]
    )


def sold_on(days: Collection[date] | DayRange) -> Column:
    """Build a sale date filter for stored orders, using `sale_month` for partition pruning."""
    if isinstance(days, DayRange):
        months = DayRange(days.first.replace(day=1), days.last)
        return months.covers("sale_month") & days.covers("sale_date")
    return is_in_days("sale_month", {day.replace(day=1) for day in days}) & is_in_days(
        "sale_date", days
    )


def sale_month() -> Column:
    return trunc("sale_date", "month")


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC; naive input is assumed to be UTC already."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal, which `lit` cannot create."""
    return expr(f"TIMESTAMP_NTZ'{as_utc(timestamp).isoformat()}'")


def parse_order_time(text: str) -> Column:
    """Parse an ISO 8601 date or timestamp as wall-clock time; return null if invalid.

    A UTC offset is accepted but ignored, because a sale belongs to the seller's local date.
    """
    return expr(f"""
        try_cast(
            CASE WHEN {text} RLIKE r'{_SIMPLE_TIMESTAMP_PATTERN}' THEN {text}
                 WHEN {text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN regexp_extract({text}, r'{_ISO_TIMESTAMP_PATTERN}', 1)
            END AS timestamp_ntz)""")


def calendar_periods(date_col: str) -> Column:
    """Return (grain, period_start) structs for a date's day, week (starting Monday) and month."""
    return expr(f"""
        array(struct('day' AS grain, {date_col} AS period_start),
              struct('week' AS grain, trunc({date_col}, 'week') AS period_start),
              struct('month' AS grain, trunc({date_col}, 'month') AS period_start))""")
