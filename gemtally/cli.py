"""Run any job from the command line. CLI options are generated from the job function's parameters."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame

from gemtally.analytics import jobs as analytics
from gemtally.audits import jobs as audits
from gemtally.learning import jobs as learning
from gemtally.plans import jobs as plans
from gemtally.reports import jobs as reports
from gemtally.session import build_session
from gemtally.streaming import jobs as streaming
from gemtally.streaming.schedule import Schedule

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (plans, streaming, reports, audits, analytics, learning)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

# Keyword arguments for ``add_argument``, keyed by the parameter's type annotation.
_ARGPARSE_KWARGS_BY_TYPE: dict[str, dict[str, Any]] = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "datetime": {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    "Sequence[str]": {"nargs": "*"},
    "Sequence[date]": {
        "nargs": "+",
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
    },
    "Mapping[str, Any]": {"type": json.loads, "metavar": "JSON"},
}


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return the job's parameters after ``spark`` and ``data_dir``."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: str, default: Any
) -> None:
    kwargs = _ARGPARSE_KWARGS_BY_TYPE[annotation.removesuffix(" | None")]
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="gemtally", description="Game-economy analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir",
            help="the folder of the input tables; read-only jobs also take a warehouse",
        )
        for parameter in _get_job_parameters(job):
            if isinstance(parameter.default, Schedule):
                for field in fields(Schedule):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        subparser.add_argument(
            "--save-to",
            metavar="FOLDER",
            help="write the result to a new Parquet folder instead",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print or save its result."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gemtally").setLevel(logging.INFO)
    job = JOBS[options["job"]]
    if "interval_seconds" in options:
        options["schedule"] = Schedule(
            **{field.name: options[field.name] for field in fields(Schedule)}
        )
    job_kwargs = {
        parameter.name: options[parameter.name]
        for parameter in _get_job_parameters(job)
    }
    result = job(build_session(), options["data_dir"], **job_kwargs)
    if options["save_to"]:
        result.write.parquet(options["save_to"])
    else:
        result.show(options["show"], truncate=False)
