"""Command-line interface: ``python -m loadcast JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from loadcast import catalog
from loadcast.errors import LoadcastError
from loadcast.session import build_session

log = logging.getLogger(__name__)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, catalog.Job] | None = None
) -> int:
    """Run the job named in ``argv`` and return the exit code. ``jobs`` defaults to the catalog."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **options)
    except LoadcastError as error:
        log.error("%s", error)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()
    return 0


def build_parser(
    jobs: Mapping[str, catalog.Job] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(prog="loadcast", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or catalog.discover_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder of the input tables")
        command.add_argument(
            "--output", help="a new folder for the result; without it, a preview"
        )
        hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(command, parameter, hints[parameter.name])
    return parser


def _add_option(
    command: argparse.ArgumentParser, parameter: inspect.Parameter, hint: type
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type, *_ = typing.get_args(hint) or (hint,)
    if typing.get_origin(hint) is tuple:
        command.add_argument(flag, type=arg_type, nargs="+", default=parameter.default)
    elif arg_type is bool:
        command.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif parameter.default is parameter.empty:
        command.add_argument(
            flag, type=_get_argument_converter(arg_type), required=True
        )
    else:
        command.add_argument(
            flag,
            type=_get_argument_converter(arg_type),
            default=parameter.default,
            help="default: %(default)s",
        )


def _get_argument_converter(arg_type: type) -> Callable[[str], object]:
    """Return an argparse converter. Dates and datetimes use ISO 8601; dataclasses use JSON."""
    if dataclasses.is_dataclass(arg_type):
        return lambda text: arg_type(**json.loads(text))
    return arg_type.fromisoformat if arg_type in (date, datetime) else arg_type
