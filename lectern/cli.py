"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lectern import jobs
from lectern.session import LOCAL_SETTINGS, STREAMING_SETTINGS, build_session
from lectern.sources.inputs import InputError
from lectern.streaming.runner import StreamOptions

CATALOGUE_JOBS = tuple(getattr(jobs, name) for name in jobs.__all__)


def build_parser(
    offered: Sequence[Callable] = CATALOGUE_JOBS,
) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job in ``offered``."""
    parser = argparse.ArgumentParser(
        prog="lectern", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for job in offered:
        name = job.__name__
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--local", action="store_true", help="run on this machine"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        subparser.add_argument(
            "--save-to", help="a new folder for the whole result, as Parquet"
        )
        subparser.set_defaults(function=job)
        _add_options(subparser, job)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job selected by the parsed arguments and return its result."""
    job = args.function
    result = job(spark, args.data_dir, **_get_option_values(args, job))
    if args.save_to:
        result.write.parquet(args.save_to)
        return spark.read.parquet(args.save_to)
    return result


def main(
    argv: Sequence[str] | None = None, offered: Sequence[Callable] = CATALOGUE_JOBS
) -> None:
    """Start a Spark session, run one job and print the first rows of its result."""
    parser = build_parser(offered)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lectern").setLevel(logging.INFO)
    master, settings = ("local[*]", LOCAL_SETTINGS) if args.local else (None, {})
    with build_session(master, settings | STREAMING_SETTINGS) as spark:
        try:
            run(spark, args).show(args.show, truncate=40)
        except InputError as error:
            parser.exit(1, f"lectern: {error}\n")


def _get_optional_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in _get_optional_parameters(function):
        flag = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if isinstance(default, StreamOptions):
            _add_options(parser, StreamOptions)
        elif isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        elif default is None:
            parser.add_argument(flag)
        else:
            parser.add_argument(
                flag, type=type(default), default=default, help="(%(default)s)"
            )


def _get_option_values(
    args: argparse.Namespace, function: Callable
) -> dict[str, object]:
    def get_value(parameter: inspect.Parameter) -> object:
        if isinstance(parameter.default, StreamOptions):
            return StreamOptions(**_get_option_values(args, StreamOptions))
        return getattr(args, parameter.name)

    return {
        parameter.name: get_value(parameter)
        for parameter in _get_optional_parameters(function)
    }
