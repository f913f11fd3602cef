"""Every built-in query with an exact result must match its reference SQL."""

from __future__ import annotations

import re

import pytest

from daybook.queries.catalog import all_queries
from tests.compare import (
    assert_results_equal,
    computed_ahead,
    get_physical_plan,
    run_reference_sql,
)

ESTIMATES_MODULE = "daybook.queries.estimates"
EXACT_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if query.__module__ != ESTIMATES_MODULE
}


@pytest.fixture(scope="module")
def results(spark, request, sample_export, awkward_export, empty_export):
    exports = {
        "sample": sample_export,
        "awkward": awkward_export,
        "empty": empty_export,
    }

    def run_query_and_reference(name: str, export: str) -> tuple:
        result = EXACT_QUERIES[name](spark, exports[export])
        return (
            result.toArrow(),
            run_reference_sql(EXACT_QUERIES[name], exports[export]),
            get_physical_plan(result),
        )

    with computed_ahead(request, run_query_and_reference, "name", "export") as futures:
        yield futures


@pytest.mark.parametrize("export", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(results, name, export):
    actual, expected, _ = results[name, export].result()
    assert_results_equal(actual, expected)


@pytest.mark.parametrize("export", ["sample"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_uses_equi_joins_and_no_python_udfs(results, name, export):
    *_, plan = results[name, export].result()
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan)
