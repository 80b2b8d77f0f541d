"""CLI entry point: ``python -m tabloom JOB INPUT_DIR [--output DIR] [--full] [--set NAME=VALUE ...]``."""

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from tabloom import plans, streaming
from tabloom.session import build_session
from tabloom.sources.saved import save_table

JOB_PACKAGES = (plans, streaming)


def find_jobs(
    packages: Sequence[ModuleType] = JOB_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``packages`` whose first parameters are ``(spark, input_dir)``, keyed by name."""
    modules = (
        importlib.import_module(module.name)
        for package in packages
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


def _setting(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabloom", description="Run a job on the tables in a folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job)
        settings = (
            ", ".join(map(str, list(inspect.signature(job).parameters.values())[2:]))
            or "none"
        )
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0].replace("%", "%%"),
            description=doc,
            epilog=f"Settings: {settings}",
        )
        subparser.add_argument(
            "input_dir",
            help="the folder of input tables, or the folder that a feed delivers to",
        )
        subparser.add_argument(
            "--output",
            help="where the job's files go; its result is saved there as 'result'",
        )
        subparser.add_argument(
            "--full",
            action="store_true",
            help="train with the full budget, not the quick one",
        )
        subparser.add_argument(
            "--set",
            type=_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a setting, as JSON or text",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = JOB_PACKAGES
) -> None:
    """Run a job, then save its result or show the first rows. Streaming results are already saved as tables."""
    jobs = find_jobs(packages)
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    settings = (getattr(job, "full_run", {}) if args.full else {}) | dict(args.set)
    if args.output and "output_dir" in inspect.signature(job).parameters:
        settings["output_dir"] = args.output
    try:
        inspect.signature(job).bind(None, args.input_dir, **settings)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    spark = build_session(settings=dict(text.partition("=")[::2] for text in args.conf))
    result_df = job(spark, args.input_dir, **settings)
    if args.output and not job.__module__.startswith(streaming.__name__):
        save_table(result_df, f"{args.output}/result")
    else:
        result_df.show()


if __name__ == "__main__":
    main()
