"""Parsing of CSV line blocks into records with the ten expected columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from daybook.functions import csv_text
from daybook.functions.filenames import base_name
from daybook.functions.literals import sql_list
from daybook.functions.numbers import finite_or_null
from daybook.operators.filters import filter_without_pushdown
from daybook.schema import LINEAGE_COLUMNS, SALES_COLUMNS
from daybook.sizing import repartition_if_large

EXPECTED_COLUMN_COUNT = len(SALES_COLUMNS)
RECORD_COLUMNS = ("path", "record_no", *SALES_COLUMNS)

_HEADER_NAMES = "array_compact(header)"
_HAS_EXPECTED_COLUMN_COUNT = (
    f"fault_code IS NULL AND size({_HEADER_NAMES}) = {EXPECTED_COLUMN_COUNT}"
)


def rename_columns(blocks: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns in each `header` to accept reviewed schema drift.

    A column renamed to '' is dropped, as if it were not in the source file.
    """
    if not renames:
        return blocks
    old_names = sql_list(renames)
    new_names = sql_list(renames.values())
    renamed = (
        f"nullif(map_from_arrays(array({old_names}), array({new_names}))[name], '')"
    )
    return blocks.withColumn(
        "header",
        expr(f"transform(header, name -> if(name IN ({old_names}), {renamed}, name))"),
    )


def with_column_positions(headers: DataFrame) -> DataFrame:
    """Add `positions`, the position of each expected column in `header`.

    Columns are matched by name first (`named`). The rest take the unmatched positions
    (`unclaimed`) from left to right, so both reordered and renamed columns load.
    """
    return (
        headers.withColumn("named", csv_text.match_positions_by_name("header"))
        .withColumn("unclaimed", csv_text.find_unmatched_positions("header", "named"))
        .withColumn("positions", csv_text.fill_missing_positions("named", "unclaimed"))
    )


def align_columns(headers: DataFrame) -> DataFrame:
    """Map each expected column to its source field, for every readable file with ten columns."""
    return (
        with_column_positions(headers)
        .selectExpr(
            "*",
            f"posexplode(if(fault IS NULL AND size(header) = {EXPECTED_COLUMN_COUNT}, positions, NULL))"
            " AS (index, source_position)",
        )
        .selectExpr(
            "path",
            f"{csv_text.EXPECTED_HEADER}[index] AS column_name",
            "source_position",
            "header[source_position - 1] AS source_name",
            "if(named[index] > 0, 'name', 'position') AS matched_by",
        )
    )


def parse_blocks(blocks: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per line, with `record_no`, the ten string values and the block's columns.

    No validation is applied. With `keep_empty`, a block without lines yields one row of nulls.
    """
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    value_columns = {
        name: expr(f"get(fields, get(positions, {index}) - 1)")
        for index, name in enumerate(SALES_COLUMNS)
    }
    # Exploding the bare column would make Spark infer a filter that splits the text twice.
    return (
        with_column_positions(blocks)
        .selectExpr("*", f"{explode_fn}(coalesce(lines, array())) AS (place, line)")
        .withColumn("fields", csv_text.parse_record("line"))
        .withColumns({"record_no": expr("records_before + place + 1"), **value_columns})
        .drop("named", "unclaimed", "positions", "lines", "place", "line", "fields")
    )


def read_records(blocks: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Parse the records of readable files with ten columns, skipping all other files."""
    return parse_blocks(
        filter_without_pushdown(blocks, _HAS_EXPECTED_COLUMN_COUNT), keep_empty
    )


def read_records_with_diagnostics(blocks: DataFrame) -> DataFrame:
    """Like `read_records`, but return at least one row per file, with diagnostics for the checks.

    A file is `loadable` if it has ten columns and no fault. Rows for unloadable or empty files
    have no `record_no` and only report the count of `skipped_records`.
    `odd_header` is null for the expected header, which would otherwise dominate the row size.
    """
    flagged = blocks.selectExpr(
        "*",
        f"nullif({_HEADER_NAMES}, {csv_text.EXPECTED_HEADER}) AS odd_header",
        f"{_HAS_EXPECTED_COLUMN_COUNT} AS loadable",
    )
    skip_unloadable = {
        "skipped_records": expr("if(loadable, 0, size(lines))"),
        "lines": expr("if(loadable, lines, NULL)"),
    }
    return parse_blocks(flagged.withColumns(skip_unloadable), keep_empty=True)


def cast_numeric_columns(records: DataFrame) -> DataFrame:
    """Cast quantity, price and discount to numbers; malformed or non-finite values become null."""
    double_columns = ("unit_price", "discount_pct")
    parsed = records.withColumns(
        {name: csv_text.parse_number(name) for name in double_columns}
    )
    finite_columns = {name: finite_or_null(name) for name in double_columns}
    return parsed.withColumns({**finite_columns, "qty": csv_text.parse_integer("qty")})


def add_lineage(records: DataFrame, loaded_at: Column) -> DataFrame:
    """Add the source file name, file hash and load timestamp to each record."""
    lineage = (base_name("path"), col("file_hash"), loaded_at)
    return records.withColumns(dict(zip(LINEAGE_COLUMNS, lineage))).select(
        *RECORD_COLUMNS, *LINEAGE_COLUMNS
    )


def clean_rows(records: DataFrame) -> DataFrame:
    """Trim spaces and tabs, then deduplicate identical records within each file."""
    trimmed = [
        rf"nullif(trim(BOTH ' \t' FROM {name}), '') AS {name}" for name in SALES_COLUMNS
    ]
    return (
        repartition_if_large(
            records.selectExpr("path", "record_no", *trimmed), "path", *SALES_COLUMNS
        )
        .groupBy("path", *SALES_COLUMNS)
        .agg(expr("min(record_no) AS record_no"), expr("count(*) AS copies"))
        .select(*RECORD_COLUMNS, "copies")
    )
