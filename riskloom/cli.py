"""Command-line interface: ``python -m riskloom JOB --input FOLDER [--output FOLDER] [job options]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import asdict, is_dataclass, replace
from datetime import datetime
from typing import Any

from riskloom.jobs import Job, find_jobs
from riskloom.session import session_builder
from riskloom.sources.outputs import Outputs

_PREVIEW_ROWS = 20


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's keyword-only arguments as options."""
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Run one of the library's Spark jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input", required=True, help="the folder of source tables"
        )
        subparser.add_argument(
            "--output",
            help="the folder for the job's tables and its result; else show a preview",
        )
        for option, default in _get_job_options(job).items():
            for field, value in (
                asdict(default).items()
                if is_dataclass(default)
                else [(option, default)]
            ):
                subparser.add_argument(
                    f"--{field.replace('_', '-')}",
                    **_build_argument_kwargs(field, value),
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line, then write its result as ``<job>_result`` or show a preview."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)

    job, values = args.job, vars(args)
    options = {
        name: (
            replace(default, **{k: values[k] for k in asdict(default)})
            if is_dataclass(default)
            else values[name]
        )
        for name, default in _get_job_options(job).items()
    }
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = args.output

    spark = session_builder().getOrCreate()
    result = job(spark, args.input, **options)
    if args.output and not options.get("debug"):
        Outputs(spark, args.output).deliver(f"{job.__name__}_result", result)
    else:
        result.show(_PREVIEW_ROWS)


def _get_job_options(job: Job) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def _build_argument_kwargs(name: str, default: Any) -> dict[str, Any]:
    """Infer an option's ``add_argument`` keyword arguments from its default value."""
    if default is inspect.Parameter.empty:
        return {"required": True}
    if default is None:
        return {"type": datetime.fromisoformat if name.endswith("_time") else str}
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction, "default": default}
    if isinstance(default, tuple):
        element_type = type(default[0]) if default else str
        return {
            "type": element_type,
            "nargs": "*",
            "default": default,
            "help": "default: %(default)s",
        }
    return {"type": type(default), "default": default, "help": "default: %(default)s"}
