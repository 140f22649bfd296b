"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType, UnionType
from typing import get_origin

from pyspark.sql import DataFrame

from breachlake.analytics import jobs as analytics
from breachlake.errors import LoadRefused
from breachlake.loading import jobs as loading
from breachlake.loading.workflow import (
    analyze_model,
    load_and_report,
    load_folder,
    reload_folder,
)
from breachlake.plans import jobs as plans
from breachlake.plans.compaction import compact_store
from breachlake.quality import jobs as quality
from breachlake.reports import jobs as reports
from breachlake.session import build_session
from breachlake.streaming import jobs as streaming
from breachlake.streaming.ingest import watch_folder

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions of ``modules``; each takes a session and a data directory."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(loading, quality, reports, analytics, plans, streaming)

_LOADS = (load_folder, reload_folder, watch_folder, load_and_report)
STORE_COMMANDS = {job.__name__: job for job in (*_LOADS, analyze_model, compact_store)}

_OPTION_TYPES = {str: str, int: int, float: float, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show or save its result, and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    job, master, save_path, num_rows = (
        options.pop(name) for name in ("job", "master", "save", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("breachlake").setLevel(logging.INFO)
    try:
        result = job(build_session(master), **options)
    except LoadRefused as error:
        print(f"load refused: {error}", file=sys.stderr)
        return 1
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="breachlake", description="Breach exposure analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (STORE_COMMANDS | JOBS).items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result as Parquet"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter as a CLI argument.

    Required directories are positional. Other parameters are options, required if they have no
    default.
    """
    is_required = parameter.default is parameter.empty
    if is_required and parameter.name.endswith(("_dir", "_folder")):
        parser.add_argument(parameter.name)
        return
    annotation = parameter.annotation
    param_type = (
        annotation.__args__[0] if isinstance(annotation, UnionType) else annotation
    )
    flag = f"--{parameter.name.replace('_', '-')}"
    option_kwargs = (
        {"required": True} if is_required else {"default": parameter.default}
    )
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif param_type in _OPTION_TYPES:
        parser.add_argument(flag, type=_OPTION_TYPES[param_type], **option_kwargs)
    elif get_origin(param_type) is Sequence:
        parser.add_argument(flag, nargs="+", **option_kwargs)
