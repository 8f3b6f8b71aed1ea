"""Run a job from the command line: ``python -m forgelens run <job> <source>``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Iterator, Sequence
from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules, resolve_name
from types import ModuleType

from pyspark.sql import DataFrame

from forgelens.dashboards import databases
from forgelens.session import build_session
from forgelens.sinks.store import save_table
from forgelens.sinks.versions import VersionedFolder

JOB_PACKAGES = ("jobs", "dashboards", "quality", "analytics", "models")
DASHBOARD_JOBS = {
    "build": databases.build_from_databases,
    "deliver": databases.deliver_from_databases,
    "sync": databases.sync_from_databases,
}
PREVIEW_ROWS = 20


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions whose first parameters are ``spark`` and ``source``."""
    return {
        name: function
        for module in _iter_job_modules()
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    jobs = find_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("forgelens").setLevel(logging.INFO)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "unused":
        for folder in VersionedFolder(build_session(), args.output).unused_folders():
            print(folder)
    elif args.command == "dashboards":
        spark = build_session(args.master)
        dashboards = databases.parse_database_configs(
            spark, json.loads(args.settings.read_text())
        )
        job = DASHBOARD_JOBS[args.action]
        job(spark, dashboards, args.output, **_collect_job_options(args)).show(
            PREVIEW_ROWS
        )
    else:
        _run(jobs[args.job], args, parser).show(PREVIEW_ROWS)


def _run(
    job: Callable[..., DataFrame],
    args: argparse.Namespace,
    parser: argparse.ArgumentParser,
) -> DataFrame:
    options = _collect_job_options(args)
    signature = inspect.signature(job)
    job_writes_output = "output" in signature.parameters
    if job_writes_output:
        options["output"] = args.output
    try:
        signature.bind(None, args.source, **options)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    result = job(build_session(args.master), args.source, **options)
    if args.output and not job_writes_output:
        return save_table(result, args.output, args.job)
    return result


def _collect_job_options(args: argparse.Namespace) -> dict:
    options = dict(args.set)
    if args.delivery:
        options["delivery"] = resolve_name(args.delivery)
    return options


def _iter_job_modules() -> Iterator[ModuleType]:
    for package in (import_module(f"forgelens.{name}") for name in JOB_PACKAGES):
        for module_info in iter_modules(package.__path__):
            if not module_info.name.startswith("_"):
                yield import_module(f"{package.__name__}.{module_info.name}")


def _build_parser(jobs: dict) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forgelens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show all jobs")
    unused_parser = subparsers.add_parser(
        "unused", help="show the folders that an output no longer needs"
    )
    unused_parser.add_argument("output")
    run_parser = subparsers.add_parser(
        "run", help="run one job and show the start of its result"
    )
    run_parser.add_argument("job", choices=jobs, metavar="job")
    run_parser.add_argument("source", help="folder with the input tables as Parquet")
    dashboards_parser = subparsers.add_parser(
        "dashboards", help="run dashboards that have their own databases"
    )
    dashboards_parser.add_argument("action", choices=DASHBOARD_JOBS)
    dashboards_parser.add_argument(
        "settings", type=Path, help="JSON file that lists each one's databases"
    )
    for subparser in (run_parser, dashboards_parser):
        subparser.add_argument(
            "--output",
            required=subparser is dashboards_parser,
            help="folder for the results",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        subparser.add_argument(
            "--delivery",
            metavar="MODULE:NAME",
            help="your Delivery, for a job that feeds an index",
        )
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            type=_option,
            metavar="NAME=VALUE",
            help="an option of the job, such as since=2015-10-01 or all_branches=false",
        )
    return parser


def _option(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to the raw string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
