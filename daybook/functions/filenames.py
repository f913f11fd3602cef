"""Column expressions for parsing landing paths: `[late_arrivals/]FEED_yyyy-MM-dd.csv`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from daybook.functions.times import DAY_PATTERN
from daybook.rules import LATE_FOLDER


def is_sales_file(path: str) -> Column:
    """Check if a relative path is a non-hidden `.csv` file directly in the main or late folder."""
    return expr(rf"{path} RLIKE r'^({LATE_FOLDER}/)?[^/.][^/]*\.csv\z'")


def is_late(path: str) -> Column:
    return expr(f"startswith({path}, '{LATE_FOLDER}/')")


def base_name(path: str) -> Column:
    return expr(f"substring_index({path}, '/', -1)")


def extract_feed(filename: str) -> Column:
    """Return the text before the first underscore, or the whole filename if there is none."""
    return expr(f"substring_index({filename}, '_', 1)")


def parse_file_date(filename: str) -> Column:
    """Parse the text between the first underscore and `.csv` as a date; return null if invalid."""
    pattern = rf"^[^_]*_({DAY_PATTERN})\.csv\z"
    return expr(f"try_cast(regexp_extract({filename}, r'{pattern}', 1) AS date)")


def parse_feed_and_date(filename: str) -> dict[str, Column]:
    """Return the `feed` and `file_date` columns; both are null if the filename is malformed."""
    feed = extract_feed(filename)
    file_date = parse_file_date(filename)
    is_well_formed = (feed != "") & file_date.isNotNull()
    return {
        "feed": when(is_well_formed, feed),
        "file_date": when(is_well_formed, file_date),
    }


def extract_date_strings(filename: str) -> Column:
    """Extract all distinct yyyy-MM-dd substrings of a filename, including overlapping matches."""
    return expr(
        f"array_distinct(regexp_extract_all({filename}, r'(?=({DAY_PATTERN}))', 1))"
    )
