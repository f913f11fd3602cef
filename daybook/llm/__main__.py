"""Apply one operator to a corpus folder: `python -m daybook.llm QUERY CORPUS OUTPUT`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from daybook.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "python -m daybook.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.set_defaults(query=query)
            subparser.add_argument("corpus", help="the folder with the Parquet tables")
            subparser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("daybook").config(
        "spark.ui.enabled", "false"
    )
    args.query(builder.getOrCreate(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
