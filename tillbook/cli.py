"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from typing import get_args

from pyspark.sql import DataFrame

from tillbook.catalog import Job, discover_all_jobs
from tillbook.errors import TillbookError
from tillbook.plans.views import query_outputs
from tillbook.session import build_session
from tillbook.sources.csv_files import write_csv

_EXPORT_WRITERS = {
    "parquet": lambda df, path: df.write.parquet(path),
    "json": lambda df, path: df.write.json(path),
    "csv": write_csv,
}


def main(argv: Sequence[str] | None = None) -> int:
    jobs = {**discover_all_jobs(), "sql": query_outputs}
    args = _build_parser(jobs).parse_args(argv)
    job = jobs[args.job]
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    try:
        _export_or_show(job(build_session(args.master), **job_kwargs), args)
    except TillbookError as error:
        print(f"{args.job}: {error}", file=sys.stderr)
        return 1
    return 0


def _export_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.sort:
        df = df.sort(*args.sort, ascending=not args.descending)
    if args.export:
        _EXPORT_WRITERS[args.format](df, args.export)
    else:
        df.show(args.show, truncate=False)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parent_parser = argparse.ArgumentParser(add_help=False)
    group = parent_parser.add_argument_group("session and result")
    group.add_argument("--master", help="Spark master; by default that of spark-submit")
    group.add_argument("--sort", nargs="+", metavar="COLUMN", help="order the result")
    group.add_argument("--descending", action="store_true", help="reverse that order")
    group.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    group.add_argument(
        "--export", metavar="FOLDER", help="write the whole result to a new folder"
    )
    group.add_argument(
        "--format", choices=_EXPORT_WRITERS, default="parquet", help="of that export"
    )

    parser = argparse.ArgumentParser(
        prog="tillbook", description="Run a retail analytics job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[parent_parser],
            help=docstring.splitlines()[0],
            description=docstring,
        )
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if arg_type is bool
        else {"type": arg_type}
    )
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(flag, default=parameter.default, **kwargs)
