"""DataFrame and Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from daybook.runtime import materialize_to_parquet

# Words are delimited by ASCII whitespace only.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(column, lit(""))


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    Inside an array lambda, Spark would otherwise re-evaluate it for every element.
    """
    return transform(array(value), body)[0]


def index_range(start: Column | int, end: Column) -> Column:
    """Return the integers in [`start`, `end`), or an empty array if `end <= start`."""
    start = lit(start)
    return when(end > start, sequence(start, end - 1)).otherwise(array())


def replace_ranges(
    strings: Column, starts: Column, ends: Column, replacement: str = ""
) -> Column:
    """Concatenate an array of strings, substituting `replacement` for each half-open index range.

    Overlapping or adjacent ranges are merged. With starts and ends sorted independently, the
    retained segments lie between each end and the next start, which keeps the cost linear.
    """

    def get_retained_segments(inputs: Column) -> Column:
        strings = inputs.units
        gaps = zip_with(
            concat(lit([0]), sort_array(ends)),
            concat(sort_array(inputs.starts), array(size(strings))),
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )
        boundary_positions = (lit(0), size(inputs.starts))
        retained_gaps = F.filter(
            gaps, lambda gap, pos: (gap.end > gap.start) | pos.isin(*boundary_positions)
        )
        return transform(
            retained_gaps,
            lambda gap: array_join(
                transform(
                    index_range(gap.start, gap.end), lambda index: strings[index]
                ),
                "",
            ),
        )

    inputs = struct(strings.alias("units"), starts.alias("starts"))
    return array_join(let(inputs, get_retained_segments), replacement)


def nulls_last_sort_key(key: Column | str, *tie_breakers: Column) -> Column:
    """Return a non-null struct that sorts by its `id` field, with null ids last."""
    key = col(key) if isinstance(key, str) else key
    return struct(key.isNull().alias("unnamed"), key.alias("id"), *tie_breakers)


def row_key(key: Column | str, *content_cols: Column | str) -> Column:
    """Build a non-null composite key from `key` and the hashes of `content_cols`."""
    key = col(key) if isinstance(key, str) else key
    return concat_ws(" ", *map(xxhash64, content_cols), key.cast("string"))


def wrap_in_struct(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with temporary columns."""
    temp_cols = [column.alias(name) for name, column in columns.items()]
    return rows.select(struct("*").alias("row"), *temp_cols)


def release(rows: DataFrame, **outputs: Column) -> DataFrame:
    """Undo `wrap_in_struct`. Each output is appended or replaces the input column of that name."""
    output_cols = {name.lower(): column.alias(name) for name, column in outputs.items()}
    input_names = rows.schema["row"].dataType.names
    columns = [
        output_cols.pop(name.lower(), col("row")[name].alias(name))
        for name in input_names
    ]
    return rows.select(*columns, *output_cols.values())


def stage(rows: DataFrame, name: str) -> DataFrame:
    """Materialize an intermediate DataFrame to shared storage and clean up its shuffle files.

    Spark otherwise retains shuffle files until their plan is garbage collected, so a job with
    several large steps would need disk space for all of them at once.
    """
    conf = rows.sparkSession.conf
    if conf.get(SHUFFLE_CLEANUP_CONF_KEY).lower() == "true":
        return materialize_to_parquet(rows, name)
    conf.set(SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        return materialize_to_parquet(rows, name)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF_KEY, "false")
