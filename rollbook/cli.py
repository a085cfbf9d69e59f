"""Command-line interface: `python -m rollbook JOB SOURCE [options]`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook import (
    analytics,
    identity,
    jobs,
    models,
    plans,
    privacy,
    quality,
    streaming,
    trace,
)
from rollbook.plans.requests import Request
from rollbook.policy import Policy
from rollbook.session import build_session
from rollbook.sources.records import Records
from rollbook.sources.versions import publish_table
from rollbook.streaming.intake import Intake

PACKAGES = (
    plans,
    jobs,
    streaming,
    quality,
    privacy,
    analytics,
    identity,
    models,
    trace,
)

Job = Callable[..., DataFrame]


def _add_time_option(parser: argparse.ArgumentParser, flag: str) -> None:
    help_text = "the time for ages and open periods (default: now)"
    parser.add_argument(flag, type=datetime.fromisoformat, help=help_text)


def _add_policy_options(
    parser: argparse.ArgumentParser, prefix: str, policy: Policy
) -> None:
    for name, value in asdict(policy).items():
        type_kwargs = (
            {"type": int}
            if isinstance(value, int)
            else {"nargs": "*", "metavar": "CODE"}
        )
        flag = prefix + name.replace("_", "-")
        parser.add_argument(
            flag, default=value, help="default: %(default)s", **type_kwargs
        )


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add command-line options derived from the job's signature."""
    parameters = inspect.signature(job).parameters
    parser.add_argument("source", help="the folder with the source tables")
    if "out_dir" in parameters:
        parser.add_argument(
            "--out-dir", required=True, help="the folder that the job keeps"
        )
    else:
        parser.add_argument(
            "--out-dir", help="store the result here instead of showing it"
        )
    for name, parameter in parameters.items():
        flag = "--" + name.replace("_", "-")
        if isinstance(parameter.default, Request):
            prefix = flag.removesuffix("request")
            parser.add_argument(
                f"{prefix}term", required=True, help="the main term's code"
            )
            parser.add_argument(
                f"{prefix}nc-term", help="the non-credit term's code, if any"
            )
            _add_time_option(parser, f"{prefix}as-of")
        elif isinstance(parameter.default, Intake):
            parser.add_argument(
                "--poll-interval", help="keep running, such as every '1 minute'"
            )
        elif isinstance(parameter.default, Policy):
            _add_policy_options(parser, flag.removesuffix("policy"), parameter.default)
        elif name == "as_of":
            _add_time_option(parser, flag)
        elif isinstance(parameter.default, int):
            parser.add_argument(flag, type=int, default=parameter.default)
        elif isinstance(parameter.default, str):
            parser.add_argument(flag, required=True)
        elif isinstance(parameter.default, tuple):
            parser.add_argument(flag, nargs="+", default=())


def _build_job_kwargs(job: Job, options: dict) -> dict:
    kwargs = {}
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if isinstance(parameter.default, Request | Policy):
            param_type = type(parameter.default)
            prefix = name.removesuffix(param_type.__name__.lower())
            kwargs[name] = param_type(
                *(options[prefix + field.name] for field in fields(param_type))
            )
        elif isinstance(parameter.default, Intake):
            kwargs[name] = Intake(poll_interval=options["poll_interval"])
        elif name in options:
            kwargs[name] = options[name]
    return kwargs


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollbook", description="Run one job on student records."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for package in PACKAGES:
        for name in package.__all__:
            job = getattr(package, name)
            doc = inspect.getdoc(job)
            subparser = subparsers.add_parser(
                name, help=doc.splitlines()[0], description=doc
            )
            subparser.set_defaults(job=job)
            _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = build_parser().parse_args(argv)
    spark = spark or build_session()
    job, source = options.job, options.source
    parameters = inspect.signature(job).parameters
    if "source" in parameters:
        source = Records.from_folder(spark, source, check_all=True)
    result = job(spark, source, **_build_job_kwargs(job, vars(options)))
    if options.out_dir is None:
        result.show(truncate=40)
    elif "out_dir" not in parameters:
        publish_table(result, options.out_dir)
