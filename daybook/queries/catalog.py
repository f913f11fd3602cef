"""Built-in query discovery and argument parsing for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.times import DayRange
from daybook.queries import (
    audits,
    estimates,
    files,
    loads,
    products,
    quality,
    revenue,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (
            loads,
            files,
            revenue,
            products,
            quality,
            audits,
            streams,
            estimates,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def parse_query_arguments(
    query: Callable, raw_args: Mapping[str, str]
) -> dict[str, object]:
    """Parse a query's optional arguments from ISO 8601 strings, inferring types from defaults.

    Date range bounds and lists of timestamps are comma-separated.
    """
    _, _, *optional_params = inspect.signature(query).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in optional_params}
    if unknown_args := sorted(set(raw_args) - set(defaults)):
        accepted_args = ", ".join(defaults) or "no arguments"
        raise ValueError(
            f"{query.__name__} takes {accepted_args}, not {', '.join(unknown_args)}"
        )
    return {
        name: _parse_argument(defaults[name], value) for name, value in raw_args.items()
    }


def _parse_argument(default: object, value: str) -> object:
    if isinstance(default, DayRange):
        return DayRange(
            *[_parse_argument(default.first, bound) for bound in value.split(",")]
        )
    if isinstance(default, tuple):
        return tuple(map(datetime.fromisoformat, value.split(",")))
    return type(default).fromisoformat(value)
