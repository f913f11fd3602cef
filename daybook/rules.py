"""The data contract with the source systems and the thresholds for data quality checks."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from daybook.schema import SALES_COLUMNS

# The allowed values, id patterns and inclusive ranges of the data contract.
CATEGORIES = ("Electronics", "Grocery", "Apparel", "Stationery", "Home")
REGIONS = ("North", "South", "East", "West")
ID_PATTERNS = {"order_id": r"ORD\d{15}", "customer_id": r"C\d{5}"}
VALUE_RANGES = {"qty": (1, 100), "unit_price": (0.01, 10_000), "discount_pct": (0, 1)}

# Strings that are parsed as null in a source file.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

# Columns required for an order to be counted; they are monitored for null spikes.
CRITICAL_COLUMNS = ("order_id", "unit_price", "qty")

# A daily file is due at DUE_HOUR (UTC) on the next day and is overdue after OVERDUE_HOUR.
# Files that missed their run are placed in the late folder.
DUE_HOUR = 2
OVERDUE_HOUR = 4
LATE_FOLDER = "late_arrivals"

# Check names as they appear in the data quality log.
PARSE = "Parse"
SCHEMA_DRIFT = "Schema Drift"
NULL_SPIKE = "Null Spike"
FILE_DUPLICATES = "Duplicates (intra-file)"
ROW_COUNT = "Row Count"
MISSING_FILES = "Freshness/Missing Files"
CROSS_FILE_DUPLICATES = "Duplicates (cross-file)"
DELIVERY_DEADLINE = "Delivery Deadline"
LATE_ARRIVAL = "Late Arrival"
FILE_NAME = "File Name"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the per-file checks. A value equal to a threshold passes.

    `max_null_share` applies to the critical columns. `column_null_shares` overrides it per column
    or adds more columns to monitor.
    """

    max_null_share: float = 0.05
    max_duplicate_share: float = 0.10
    min_rows: int = 100
    max_rows: int = 15_000
    column_null_shares: Mapping[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown_columns := sorted(set(self.column_null_shares) - set(SALES_COLUMNS)):
            raise ValueError(
                f"not columns of a sales file: {', '.join(unknown_columns)}"
            )

    @property
    def null_shares(self) -> dict[str, float]:
        """The maximum allowed null rate for each monitored column."""
        return {
            **dict.fromkeys(CRITICAL_COLUMNS, self.max_null_share),
            **self.column_null_shares,
        }


DEFAULT_THRESHOLDS = QualityThresholds()


@dataclass(frozen=True)
class QuarantinePolicy:
    """Controls which files a guarded load quarantines, in addition to unreadable ones.

    `quarantine` blocks files whose header differs from the contract. `gate` blocks files with an
    unexpected column count or too many duplicates.
    """

    quarantine: bool = False
    gate: bool = False
