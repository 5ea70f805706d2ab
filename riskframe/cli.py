"""CLI: ``python -m riskframe JOB DATA_DIR [options]``. Options are generated from each job's keyword arguments."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from riskframe import streaming
from riskframe.errors import DataError
from riskframe.plans import (
    alerts,
    features,
    ingest,
    models,
    network,
    quality,
    reports,
    spam,
)
from riskframe.session import build_session
from riskframe.streaming.runtime import Pace

JOB_PACKAGES = (
    ingest,
    quality,
    reports,
    features,
    alerts,
    network,
    models,
    spam,
    streaming,
)

Jobs = Mapping[str, Callable[..., DataFrame]]


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: getattr(package, name)
        for package in JOB_PACKAGES
        for name in package.__all__
    }


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskframe", description="Run a job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit supplies it"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            metavar="N",
            type=int,
            default=20,
            help="rows to print when not saving",
        )
        _add_options(subparser, list(inspect.signature(job).parameters.values())[2:])
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the selected job from ``jobs``, which defaults to the payment and message jobs."""
    jobs = jobs or get_all_jobs()
    parser = build_parser(jobs)
    options = vars(parser.parse_args(argv))
    name, master, output_path, num_rows = (
        options.pop(key) for key in ("job", "master", "save", "show")
    )
    trigger_options = {
        key: options.pop(key)
        for key in inspect.signature(Pace).parameters
        if key in options
    }
    if trigger_options:
        options["pace"] = Pace(**trigger_options)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    try:
        result_df = jobs[name](build_session(f"riskframe {name}", master), **options)
    except DataError as error:
        parser.exit(1, f"riskframe {name}: {error}\n")
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=False)


def _add_options(
    parser: argparse.ArgumentParser, parameters: Sequence[inspect.Parameter]
) -> None:
    for parameter in parameters:
        # For an optional type such as ``str | None``, use the first member of the union.
        arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
        flag = "--" + parameter.name.replace("_", "-")
        if arg_type is Pace:
            _add_options(parser, list(inspect.signature(Pace).parameters.values()))
        elif arg_type is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        elif typing.get_origin(parameter.annotation) is Sequence:
            parser.add_argument(
                flag,
                type=arg_type,
                nargs="*",
                default=parameter.default,
                help="default: %(default)s",
            )
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=arg_type, required=True)
        else:
            converter = date.fromisoformat if arg_type is date else arg_type
            parser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )
