"""The command line: one command for each job that a schedule or an analyst starts."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from daybook import commands
from daybook.commands import Arguments, LoadHalted, Results
from daybook.plans.audits import AUDITS
from daybook.plans.period_reports import REPORTS
from daybook.plans.sql_models import read_sql_models
from daybook.queries.catalog import all_queries
from daybook.rules import DEFAULT_THRESHOLDS

HALTED_EXIT_CODE = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)
    settings = {"spark.ui.enabled": "false", **dict(args.conf)}
    spark = SparkSession.builder.appName("daybook").config(map=settings).getOrCreate()
    try:
        _output_results(args.command(spark, args), args)
    except LoadHalted as halt:
        _output_results({"halting_files": halt.verdicts}, args)
        print(halt, file=sys.stderr)
        return HALTED_EXIT_CODE
    return 0


def _output_results(results: Results, args: Arguments) -> None:
    for name, rows in results.items():
        if args.output:
            rows.write.save(
                f"{args.output}/{name}", args.format, header=True, escape='"'
            )
        else:
            print(name)
            rows.show(args.rows, truncate=60)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "daybook", description="Daily sales files to revenue figures."
    )
    choices = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job: Callable[[SparkSession, Arguments], Results], *folders: str):
        name = job.__name__.replace("_", "-")
        options = choices.add_parser(name, help=job.__doc__, description=job.__doc__)
        options.set_defaults(command=job)
        for folder in folders:
            options.add_argument(folder, help=f"the {folder} folder")
        _add_common_options(options)
        return options

    loading = command(commands.load, "landing", "warehouse")
    refreshing = command(commands.refresh, "landing", "warehouse")
    for options in (
        loading,
        refreshing,
        command(commands.check, "landing", "warehouse"),
    ):
        _add_run_options(options)
    _add_schedule_options(command(commands.deliveries, "landing", "warehouse"))

    watching = command(commands.watch, "landing", "warehouse")
    _add_file_options(watching)
    _add_expected_days_option(watching)
    for options in (loading, refreshing, watching):
        options.add_argument(
            "--policy",
            choices=list(commands.POLICIES),
            default="lenient",
            help="map drifted columns where possible; hold drifted files back; halt on duplicates"
            " or another width; or hold back both kinds of file",
        )
    following = command(commands.follow, "source", "warehouse")
    _add_name_argument(following, sorted(commands.STREAMS))
    for options in (watching, following):
        options.add_argument(
            "--every", help="how often to look for files, such as '5 minutes'"
        )

    options = command(commands.adopt, "warehouse")
    for table in ("raw-sales", "loaded-files", "dq-log"):
        options.add_argument(f"--{table}", metavar="PATH")

    releasing = command(commands.release, "warehouse")
    _add_file_options(releasing)
    withdrawing = command(commands.withdraw, "warehouse")
    _add_key_value_option(
        withdrawing, "--delivery", "a file's name and its MD5, as the registry has them"
    )
    withdrawing.add_argument(
        "--null-spikes",
        action="store_true",
        help="withdraw every delivery with a null spike",
    )
    command(commands.compact, "warehouse").add_argument(
        "--everything",
        action="store_true",
        help="also rewrite what earlier compactions made",
    )

    building = command(commands.build_marts, "warehouse")
    for options in (refreshing, watching, releasing, withdrawing, building):
        options.add_argument(
            "--models",
            type=read_sql_models,
            metavar="FOLDER",
            help="further marts, as .sql files",
        )
    options = command(commands.dashboard, "warehouse")
    _add_date_range_option(
        options,
        "--compare",
        "the days whose periods are compared (default: last 13 weeks)",
    )

    options = command(commands.report, "warehouse")
    _add_name_argument(options, sorted(REPORTS))
    for end in ("first", "last"):
        options.add_argument(
            end, type=date.fromisoformat, help=f"the {end} sale date to cover"
        )

    options = command(commands.investigate, "warehouse")
    options.add_argument(
        "day", type=date.fromisoformat, help="the sale date in question"
    )
    options.add_argument(
        "before", type=datetime.fromisoformat, help="when it was first looked at"
    )
    options.add_argument(
        "after", type=datetime.fromisoformat, help="when it had changed"
    )

    options = command(commands.audit, "warehouse")
    _add_name_argument(options, sorted(AUDITS))
    options.add_argument(
        "--catalog", metavar="PATH", help="the product catalogue, as Parquet"
    )

    options = command(commands.sql, "warehouse")
    options.add_argument("statement")
    options.add_argument(
        "--version", type=int, help="read this earlier state of the warehouse"
    )

    options = command(commands.query, "export")
    _add_name_argument(options, sorted(all_queries()))
    _add_key_value_option(
        options, "--set", "an argument of the query, such as day=2025-03-17"
    )
    return parser


def _add_name_argument(options: argparse.ArgumentParser, names: Sequence[str]) -> None:
    options.add_argument(
        "name", choices=names, metavar="name", help=f"one of {', '.join(names)}"
    )


def _add_key_value_option(
    options: argparse.ArgumentParser, flag: str, meaning: str
) -> None:
    options.add_argument(
        flag,
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=meaning,
    )


def _add_common_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--output", metavar="FOLDER", help="write results here, not to the screen"
    )
    options.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    options.add_argument(
        "--rows", type=int, default=50, help="rows to show of each result"
    )
    _add_key_value_option(options, "--conf", "a Spark setting")


def _add_schedule_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="identifies the run, so give a retry the same one (default: now; UTC unless stated)",
    )
    _add_expected_days_option(options)


def _add_expected_days_option(options: argparse.ArgumentParser) -> None:
    usual = "the month up to the day before the run"
    _add_date_range_option(
        options, "--expect", f"the days that should have a file (default: {usual})"
    )


def _add_date_range_option(
    options: argparse.ArgumentParser, flag: str, meaning: str
) -> None:
    options.add_argument(
        flag, nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST"), help=meaning
    )


def _add_run_options(options: argparse.ArgumentParser) -> None:
    _add_schedule_options(options)
    options.add_argument(
        "--trust-file-times",
        action="store_true",
        help="do not fingerprint a file again while its size and modification time stay the same",
    )
    _add_file_options(options)


def _add_file_options(options: argparse.ArgumentParser) -> None:
    for name in commands.SCALAR_LIMITS:
        flag = f"--{name.replace('_', '-')}"
        usual = getattr(DEFAULT_THRESHOLDS, name)
        options.add_argument(
            flag, type=type(usual), default=usual, help=f"default: {usual}"
        )
    _add_key_value_option(
        options, "--null-share", "the limit for one column, such as region=0.2"
    )
    _add_key_value_option(
        options, "--rename", "a reviewed header name: units=qty, or channel= to drop it"
    )
