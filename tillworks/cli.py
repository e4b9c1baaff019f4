"""Command-line interface with one subcommand per job and the job's parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from tillworks.jobs import Job, all_jobs
from tillworks.runtime.session import build_session
from tillworks.sources.formats import FILE_FORMATS, write_files


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job, then save its result or show the first rows."""
    options = vars(_build_parser(jobs or all_jobs()).parse_args(argv))
    job = options.pop("job")
    data = options.pop("data")
    master = options.pop("master")
    output_path = options.pop("save_to")
    output_format = options.pop("save_as")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)

    result_df = job(build_session(master), data, **options)
    if output_path:
        write_files(result_df, output_path, output_format)
    else:
        result_df.show(num_rows, truncate=60)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillworks", description="Run one Spark job on a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=inspect.getdoc(job)),
            job,
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument(
        "data", help="a folder of <table>.parquet extracts, or one that a job published"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--save-to", metavar="FOLDER", help="write the result to this new folder"
    )
    parser.add_argument(
        "--save-as", choices=FILE_FORMATS, default="parquet", help="its file format"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print if not saving",
    )
    job_arg_group = parser.add_argument_group("arguments of this job")
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.default is not parameter.empty:
            flag = "--" + name.replace("_", "-")
            type_options = _argparse_options(parameter.annotation)
            job_arg_group.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **type_options
            )


def _argparse_options(annotation: Any) -> dict[str, Any]:
    """Return the `add_argument` keyword arguments for parsing the annotated type."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _argparse_options(
            next(type_arg for type_arg in type_args if type_arg is not NoneType)
        )
    if origin is Sequence:
        return {"nargs": "*", **_argparse_options(type_args[0])}
    if origin is Mapping:
        return {"type": json.loads}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {
        "type": (
            annotation.fromisoformat if annotation in (date, datetime) else annotation
        )
    }
