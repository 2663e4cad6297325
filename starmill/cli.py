"""Command-line interface: one subcommand per job, with job parameters exposed as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import ModuleType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from starmill.jobs import (
    audits,
    conversions,
    daily_orders,
    files,
    findings,
    learning,
    marts,
    metrics,
    quality,
    reports,
    staging,
    streams,
    warehouse,
    web_orders,
)
from starmill.plans.catalog import Models
from starmill.plans.quality import GateClosed
from starmill.session import create_session

log = logging.getLogger(__name__)

JOB_MODULES = (
    warehouse,
    staging,
    marts,
    reports,
    metrics,
    quality,
    findings,
    audits,
    web_orders,
    daily_orders,
    files,
    streams,
    learning,
    conversions,
)

# Jobs that run data quality checks. An 'error' in their `status` column fails the command.
DATA_QUALITY_JOBS = (
    warehouse.project_build_gated,
    warehouse.try_changed_models,
    quality.source_tests,
    quality.frozen_orders_tests,
    quality.staging_tests,
    quality.mart_tests,
    quality.singular_tests,
)


def find_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _get_option_parser(type_hint: Any) -> Callable[[str], Any]:
    """Return a callable that parses an option string into the annotated type."""
    if type_hint in (date, datetime):
        return type_hint.fromisoformat
    if type_hint == Models:
        return pkgutil.resolve_name
    if get_origin(type_hint) is Mapping:
        parse_key = _get_option_parser(get_args(type_hint)[0])
        return lambda text: {
            parse_key(key): value for key, value in json.loads(text).items()
        }
    if get_origin(type_hint) in (Sequence, UnionType):
        return _get_option_parser(get_args(type_hint)[0])
    return type_hint


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    type_hint = parameter.annotation
    required = parameter.default is parameter.empty
    kwargs: dict[str, Any] = {"required": required, "default": argparse.SUPPRESS}
    if type_hint is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    else:
        kwargs.update(
            type=_get_option_parser(type_hint),
            nargs="*" if get_origin(type_hint) is Sequence else None,
        )
    if not required and parameter.default is not None:
        values = (
            parameter.default
            if isinstance(parameter.default, tuple)
            else [parameter.default]
        )
        kwargs["help"] = f"default: {', '.join(map(str, values))}"
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser that returns the selected `job` and any job options that were set."""
    parser = argparse.ArgumentParser(prog="starmill", description="Run one job.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in find_jobs(modules).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        _session, *parameters = inspect.signature(
            job, eval_str=True
        ).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="else print this many rows"
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: list[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    """Run a job. Return exit code 1 if a quality gate fails or a check reports an error."""
    options = vars(build_parser(modules).parse_args(argv))
    job, output_dir, num_rows = (
        options.pop(name) for name in ("job", "output", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmill").setLevel(logging.INFO)
    try:
        result_df = job(create_session(), **options)
    except GateClosed as exc:
        log.error("%s", exc)
        return 1
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(num_rows, truncate=False)
    return int(
        job in DATA_QUALITY_JOBS and not result_df.where("status = 'error'").isEmpty()
    )
