"""Helpers for comparing a Spark result row by row with a DuckDB or another Spark result."""

from __future__ import annotations

import importlib
import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

EXPORT_TABLES = (
    "landing_files",
    "raw_sales",
    "loaded_files",
    "dq_log",
    "product_catalog",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in EXPORT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(query: Callable, data_dir: str) -> pa.Table:
    """Run a built-in query's reference SQL, stored under its uppercase name in `<module>_sql`."""
    sql_module = importlib.import_module(f"{query.__module__}_sql")
    return run_sql(getattr(sql_module, query.__name__.upper()), data_dir)


@contextmanager
def computed_ahead(
    request: pytest.FixtureRequest, work: Callable, *parameters: str
) -> Iterator[dict[tuple, Future]]:
    """Submit `work` for the parameters of every selected test that uses the requesting fixture.

    Queries on small inputs mostly use a single core, so several are run concurrently.
    """
    cases = [
        tuple(test.callspec.params[name] for name in parameters)
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(work, *case) for case in dict.fromkeys(cases)}
        pool.shutdown(cancel_futures=True)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain("formatted")`."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_sort_key)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, within a small floating-point tolerance."""
    actual, expected = (
        x if isinstance(x, pa.Table) else x.toArrow() for x in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    columns = [field.name for field in fields_floats_last]
    for actual_row, expected_row in zip(
        rows(actual, *columns), rows(expected, *columns)
    ):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), (columns, actual_row, expected_row)


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (1, 0) if value is None or value != value else (0, value) for value in row
    )


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted
