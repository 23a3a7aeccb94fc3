"""Command-line interface: generate reports from input files, run a job by name, or list the available jobs."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from lanescope import presets
from lanescope.catalog import get_all_jobs
from lanescope.plans.guards import EmptyStageError
from lanescope.plans.publishing import publish_from_paths
from lanescope.plans.reports import LEGACY_OPTIONS
from lanescope.session import build_session
from lanescope.sources.csv_reports import format_report_columns

_REQUIRED_INPUTS = ("trade_flows", "countries", "risk_list", "good_codes")
_OPTIONAL_INPUTS = ("alias_overrides", "bloc_members")
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested subcommand and return its exit code."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    arguments = _build_parser().parse_args(argv)
    try:
        return arguments.command(arguments)
    except EmptyStageError as error:
        print(f"Stopped at stage {error.stage}: {error}", file=sys.stderr)
    except (AnalysisException, FileExistsError) as error:
        print(error, file=sys.stderr)
    return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lanescope", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    report_parser = subparsers.add_parser("report", help="write the nine CSV reports")
    report_parser.set_defaults(command=_report_command)
    for name in _REQUIRED_INPUTS:
        report_parser.add_argument(
            f"--{name.replace('_', '-')}",
            required=True,
            help="CSV, or a path ending in .parquet",
        )
    for name in _OPTIONAL_INPUTS:
        report_parser.add_argument(
            f"--{name.replace('_', '-')}", help="replaces the built-in table"
        )
    report_parser.add_argument(
        "--output", required=True, help="folder that gets one subfolder per report"
    )
    report_parser.add_argument("--year", type=int, default=presets.REPORT_YEAR)
    report_parser.add_argument(
        "--top",
        type=int,
        default=presets.TOP_GOODS,
        help="goods in each bloc's ranking",
    )
    report_parser.add_argument(
        "--flags",
        nargs="+",
        default=presets.FORCED_LABOR_FLAGS,
        help="flag columns that count",
    )
    report_parser.add_argument(
        "--validate",
        action="store_true",
        help="check CSV inputs line by line and skip broken lines",
    )
    report_parser.add_argument(
        "--multi-line",
        action="store_true",
        help="allow line breaks in quoted fields of the flows",
    )
    report_parser.add_argument(
        "--expand-ranges",
        action="store_true",
        help="read 50-63 in the mapping as a range of codes",
    )
    report_parser.add_argument(
        "--legacy",
        action="store_true",
        help="drop leading zeros and count EFTA importers as EU",
    )

    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of Parquet tables"
    )
    run_parser.set_defaults(command=_run_command)
    run_parser.add_argument(
        "job", choices=get_all_jobs(), metavar="job", help="see the list command"
    )
    run_parser.add_argument("data_dir")
    run_parser.add_argument("--year", type=int)
    run_parser.add_argument(
        "--output",
        help="folder for the tables or reports that the job keeps; reuse it to resume",
    )
    run_parser.add_argument(
        "--buckets",
        type=int,
        help="exporter buckets per year, for a job that creates a flow store",
    )
    run_parser.add_argument(
        "--save",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )

    subparsers.add_parser("list", help="list the jobs").set_defaults(
        command=_list_command
    )
    return parser


def _report_command(arguments: argparse.Namespace) -> int:
    arg_values = vars(arguments)
    reports = publish_from_paths(
        build_session(),
        {
            name: arg_values[name]
            for name in _REQUIRED_INPUTS + _OPTIONAL_INPUTS
            if arg_values[name]
        },
        arguments.output,
        year=arguments.year,
        top=arguments.top,
        validate=arguments.validate,
        multi_line=arguments.multi_line,
        flags=arguments.flags,
        expand_ranges=arguments.expand_ranges,
        **(LEGACY_OPTIONS if arguments.legacy else {}),
    )
    for name, report in reports.items():
        print(f"Wrote {arguments.output}/{name}")
        if name.endswith("summary"):
            format_report_columns(report.rows.orderBy(*report.order)).show(
                _MAX_DISPLAY_ROWS, truncate=False
            )
    return 0


def _run_command(arguments: argparse.Namespace) -> int:
    job_func = get_all_jobs()[arguments.job]
    arg_values = vars(arguments)
    options = {
        name: arg_values[name]
        for name in ("year", "output", "buckets")
        if arg_values[name] is not None
    }
    if unsupported_options := sorted(
        options.keys() - inspect.signature(job_func).parameters.keys()
    ):
        print(f"{arguments.job} takes no --{unsupported_options[0]}", file=sys.stderr)
        return 2
    result = job_func(build_session(), arguments.data_dir, **options)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _list_command(_: argparse.Namespace) -> int:
    for name, job_func in get_all_jobs().items():
        print(f"{name:30}{inspect.getdoc(job_func).splitlines()[0]}")
    return 0
