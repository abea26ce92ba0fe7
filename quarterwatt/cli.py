"""Command-line interface: `quarterwatt JOB DATA_DIR [options]`. Options map to the job's keyword arguments.

Model settings are overridden with a JSON object, such as `--settings '{"max_depth": 10}'`.
"""

import argparse
import dataclasses
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from quarterwatt import jobs
from quarterwatt.session import build_session

_OPTION_TYPES = {str: str, int: int, datetime: datetime.fromisoformat, dict: json.loads}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and either write its result as Parquet or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quarterwatt").setLevel(logging.INFO)
    job = getattr(jobs, options.pop("job"))
    output_path = options.pop("save_to")
    result_df = job(build_session(options.pop("local_cores")), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="quarterwatt", description="Electricity price forecasting on Spark"
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name in jobs.__all__:
        job = getattr(jobs, name)
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder of input tables")
        subparser.add_argument(
            "--save-to", help="new folder to write the returned rows to"
        )
        subparser.add_argument(
            "--local-cores", type=int, help="run on this machine instead of a cluster"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    _spark, _data_dir, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        if param_type is bool:
            subparser.add_argument(flag, action="store_true")
        elif param_type in _OPTION_TYPES:
            subparser.add_argument(
                flag, type=_OPTION_TYPES[param_type], default=parameter.default
            )
        elif dataclasses.is_dataclass(param_type):
            parse_settings = partial(_override_settings, parameter.default)
            subparser.add_argument(
                flag,
                type=parse_settings,
                default=parameter.default,
                metavar="JSON",
                help="%(default)s",
            )


def _override_settings(defaults: object, changes: str) -> object:
    return dataclasses.replace(defaults, **json.loads(changes))
