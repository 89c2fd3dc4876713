"""Run any job from the command line: `python -m orderflow <job> <source> [options]`."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from orderflow.jobs import JOBS
from orderflow.session import build_session
from orderflow.sources.scratch import scratch_scope
from orderflow.sources.shop import open_shop, register_views

# Maps a job parameter's type to its argparse converter and metavar.
ARGUMENT_PARSERS = {
    str: (str, "PATH"),
    int: (int, "N"),
    float: (float, "X"),
    date: (date.fromisoformat, "DATE"),
    datetime: (datetime.fromisoformat, "TIME"),
    timedelta: (lambda text: timedelta(seconds=float(text)), "SECONDS"),
}


def sql(spark: SparkSession, source: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the source tables."""
    register_views(open_shop(spark, source))
    return spark.sql(statement)


Jobs = Mapping[str, Callable[..., DataFrame]]

COMMANDS = {**JOBS, "sql": sql}


def build_parser(jobs: Jobs = COMMANDS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its arguments from the job's signature."""
    parser = argparse.ArgumentParser(prog="orderflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="<job>")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "source", help="folder with the shop's tables or pool files"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--output",
            metavar="PATH",
            help="write the whole result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="otherwise, rows to print (default: 20)",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = COMMANDS) -> None:
    """Run a command, write or print its result, and clean up its intermediate tables."""
    args = vars(build_parser(jobs).parse_args(argv))
    job_name, source, output, rows_to_show = (
        args.pop(key) for key in ("job", "source", "output", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("orderflow").setLevel(logging.INFO)

    spark = build_session()
    with scratch_scope(spark):
        result = jobs[job_name](spark, source, **args)
        if output:
            result.write.parquet(output)
        else:
            result.show(rows_to_show, truncate=40)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    elif param_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        convert, metavar = ARGUMENT_PARSERS[param_type]
        parser.add_argument(
            flag,
            type=convert,
            metavar=metavar,
            default=parameter.default,
            help="default: %(default)s",
        )
