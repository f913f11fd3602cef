"""Test landing table and folder reads against a character-by-character reference CSV parser."""

from __future__ import annotations

import random
import re

import pytest

from daybook.operators import records
from daybook.operators.file_checks import profile_files
from daybook.rules import NULL_TOKENS
from daybook.schema import LANDING_FILES, SALES_COLUMNS
from daybook.sources.landing import LandingTable
from tests.awkward import make_edge_case_files
from tests.builders import (
    HEADER,
    make_csv,
    make_df,
    landing,
    make_landing_rows,
    line,
    md5,
)
from tests.compare import assert_results_equal, rows


def parse_line_reference(text: str) -> list[str] | None:
    """Parse a CSV line into fields, or return None if its quoting is malformed."""
    fields, state = [""], "start"
    for char in text:
        if char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "closed" and char != '"':
            return None
        else:
            fields[-1] += char
            state = {"start": "plain", "closed": "quoted"}.get(state, state)
    return None if state == "quoted" else fields


def parse_file_reference(content: str) -> tuple[str | None, list[tuple]]:
    """Return the parse error (if any) and numbered records of a file with the expected header."""
    lines = [
        parse_line_reference(text)
        for text in re.split("[\r\n]", content)
        if text.strip(" ")
    ]
    if None in lines:
        return "bad_quotes", []
    if max(map(len, lines)) > len(SALES_COLUMNS):
        return "too_many_fields", []
    padded = [
        fields + [""] * (len(SALES_COLUMNS) - len(fields)) for fields in lines[1:]
    ]
    return None, [
        (record_no, *[None if field in NULL_TOKENS else field for field in fields])
        for record_no, fields in enumerate(padded, 1)
    ]


def make_fuzzed_files(count: int = 400) -> dict[str, str]:
    """Generate CSV files from random tokens; about half the files have malformed quoting."""
    rng = random.Random(3)
    tokens = [","] * 6 + [
        "a",
        "é",
        " ",
        "NA",
        "\\",
        "\t",
        "\x00",
        "\uffff",
        "\n",
        "\r",
        "\r\n",
    ]
    tokens += [',"a,b",', ',"""",', ',"NA",', ',"",', 'a"', '"']
    return {
        f"f{i}.csv": HEADER + "\n" + "".join(rng.choices(tokens, k=rng.randint(0, 30)))
        for i in range(count)
    }


def read(landing_area):
    return records.read_records(landing_area.blocks()).select(*records.RECORD_COLUMNS)


def test_parser_matches_reference_on_fuzzed_files(spark):
    files = make_fuzzed_files()
    expected = {path: parse_file_reference(content) for path, content in files.items()}
    assert {error for error, _ in expected.values()} == {
        None,
        "bad_quotes",
        "too_many_fields",
    }
    landing_area = landing(spark, files)
    assert dict(rows(landing_area.headers(), "path", "fault")) == {
        path: error for path, (error, _) in expected.items()
    }
    assert set(rows(read(landing_area))) == {
        (path, *record) for path, (_, parsed) in expected.items() for record in parsed
    }


@pytest.fixture(scope="module")
def odd_files() -> dict[str, str]:
    files = {
        path: text
        for path, text in make_edge_case_files().items()
        if not path.startswith("..")
    }
    return files | make_fuzzed_files(60)


def test_small_blocks_preserve_record_numbers(spark, odd_files):
    small_block_landing = landing(spark, odd_files, block_lines=3, block_bytes=0)
    assert_results_equal(read(small_block_landing), read(landing(spark, odd_files)))


def test_table_with_many_partitions_shuffles_only_large_files(spark, odd_files):
    parallelism = spark.sparkContext.defaultParallelism
    files_df = make_df(spark, LANDING_FILES, make_landing_rows(odd_files)).repartition(
        2 * parallelism
    )
    landing_area = LandingTable.of(files_df, block_lines=3, block_bytes=2_000)
    split_paths = {
        path
        for (path,) in rows(landing_area.blocks().filter("records_before > 0"), "path")
    }
    assert split_paths == {
        path for path, text in odd_files.items() if len(text.encode()) > 2_000
    }
    assert_results_equal(read(landing_area), read(landing(spark, odd_files)))


@pytest.mark.parametrize(
    "column, readings",
    [
        (
            "qty",
            {
                "3.0": 3,
                "2.7": None,
                "two": None,
                " +3 ": 3,
                "1e2": 100,
                "2147483648": None,
            },
        ),
        (
            "unit_price",
            {".1": 0.1, "1.5e+01": 15.0, "$4.99": None, "1d": None, "1e400": None},
        ),
    ],
)
def test_casts_numeric_columns(spark, column, readings):
    lines = [line(i, **{column: text}) for i, text in enumerate(readings)]
    typed_df = records.cast_numeric_columns(
        read(landing(spark, {"a.csv": make_csv(*lines)}))
    )
    assert [value for _, value in rows(typed_df, "record_no", column)] == list(
        readings.values()
    )


def test_quantity_integer_check_avoids_floating_point_rounding(spark):
    expected = {
        "3": 3,
        " +3.000 ": 3,
        "30e-1": 3,
        ".3E1": 3,
        "-0.0e-400": 0,
        "-2147483648.0": -(2**31),
        "2147483648": None,
        "1e400": None,
        "1e-400": None,
        "31e-1": None,
        "2.99999999999999999": None,
        "3.00000000000000001": None,
    }
    input_df = spark.createDataFrame(zip(expected), "sent string").selectExpr(
        "sent", "sent AS qty", "sent AS unit_price", "sent AS discount_pct"
    )
    assert dict(rows(records.cast_numeric_columns(input_df), "sent", "qty")) == expected
