"""CLI that exposes each job in :mod:`pressmark.plans` as a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from pressmark import plans
from pressmark.errors import PressmarkError
from pressmark.session import session_builder
from pressmark.sources.versions import Versions

Job = Callable[..., DataFrame]

# Option converters by type annotation. All other types, such as lists and mappings, are parsed as JSON.
PRIMITIVE_TYPES = {"str": str, "int": int, "float": float}


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_all_jobs() -> dict[str, Job]:
    """Return the jobs from every ``jobs`` module under :mod:`pressmark.plans`."""
    packages = (
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.ispkg
    )
    return discover_jobs(
        *(import_module(f"{plans.__name__}.{package}.jobs") for package in packages)
    )


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    _, source_param, *params = inspect.signature(job).parameters.values()
    parser.add_argument("source", metavar=source_param.name)
    for param in params:
        if param.kind is param.KEYWORD_ONLY:
            continue
        is_required = param.default is param.empty
        converter = PRIMITIVE_TYPES.get(
            param.annotation.removesuffix(" | None"), json.loads
        )
        help_text = (
            None
            if is_required
            else f"default: {json.dumps(param.default, ensure_ascii=False)}"
        )
        parser.add_argument(
            "--" + param.name.replace("_", "-"),
            type=converter,
            required=is_required,
            default=argparse.SUPPRESS,
            metavar="JSON" if converter is json.loads else None,
            help=help_text and help_text.replace("%", "%%"),
        )
    if source_param.name == "folder":
        parser.add_argument(
            "--latest",
            action="store_true",
            help="use the newest complete version under the folder",
        )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result as Parquet to a path that is new",
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows to print (default: 20)",
    )


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pressmark", description="Analytics for an editorial database."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run the selected job and return the exit code. ``jobs`` defaults to :func:`discover_all_jobs`."""
    options = vars(_build_parser(jobs or discover_all_jobs()).parse_args(argv))
    job, source, output_path, num_rows = (
        options.pop(name) for name in ("job", "source", "save", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = session_builder(f"pressmark {job.__name__}").getOrCreate()
    try:
        if options.pop("latest", False):
            source = Versions(spark, source).latest().folder
        result = job(spark, source, **options)
    except (PressmarkError, AnalysisException, ValueError) as error:
        print(f"pressmark: {error}", file=sys.stderr)
        return 1
    if output_path:
        result.write.parquet(output_path)
        result = spark.read.parquet(output_path)
    if num_rows:
        result.show(num_rows, truncate=60)
    return 0
