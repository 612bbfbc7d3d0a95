"""Command-line interface with one subcommand per job and options derived from its parameters."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import shlex
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType, NoneType, UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tallyard import plans, streaming
from tallyard.plans.delivery.network import Place
from tallyard.session import build_session
from tallyard.sources.feeds import Feed
from tallyard.sources.scratch import short_lived_scratch

Job = Callable[..., DataFrame]

_PARSERS = {date: date.fromisoformat, Place: lambda text: Place(*text.rsplit(",", 1))}
# Prefixes of helper functions that take a SparkSession but are not standalone jobs.
_HELPER_PREFIXES = ("_", "read_", "replay")


def find_jobs(modules: Sequence[ModuleType] = ()) -> dict[str, Job]:
    """Find public functions that take ``spark`` first, searching the job packages by default."""
    modules = modules or [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith(_HELPER_PREFIXES)
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def build_parser(modules: Sequence[ModuleType] = ()) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyard", description="Run an analytics job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--save-format", default="parquet", help="parquet, orc, json or csv"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --save"
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, then either save the result or print its first rows."""
    arg_values = vars(args)
    if "landing" in arg_values:
        arg_values["feed"] = Feed(args.landing, args.every, args.batch_bytes)
    result_df = args.job(
        spark, **{p.name: arg_values[p.name] for p in _get_job_parameters(args.job)}
    )
    if args.save:
        result_df.write.format(args.save_format).option("header", True).save(args.save)
    elif args.show:
        result_df.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyard").setLevel(logging.INFO)
    with build_session(f"tallyard {args.job.__name__}") as spark, short_lived_scratch():
        run(spark, args)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if param_type is Feed:
        parser.add_argument(
            "--landing", required=True, help="the folder in which files arrive"
        )
        parser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
        parser.add_argument(
            "--batch-bytes", type=int, help="the most input to take at once"
        )
        return
    if get_origin(param_type) is UnionType:
        (param_type,) = set(get_args(param_type)) - {NoneType}

    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        help_text = (
            None
            if parameter.default is None
            else f"default: {_as_typed(parameter.default)}"
        )
        kwargs = {"default": parameter.default, "help": help_text}
    if get_origin(param_type) is Sequence:
        kwargs["nargs"], (param_type,) = "+", get_args(param_type)
    if get_origin(param_type) is Literal:
        kwargs["choices"] = get_args(param_type)
    elif param_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    else:
        kwargs["type"] = _PARSERS.get(param_type, param_type)
    parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)


def _as_typed(value: object) -> str:
    if isinstance(value, Place):
        return shlex.quote(",".join(value))
    return " ".join(map(_as_typed, value)) if isinstance(value, tuple) else str(value)
