"""Command-line interface with one subcommand per job and one option per job parameter."""

import inspect
import json
import logging
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence
from datetime import date
from pathlib import Path
from typing import get_args

from tillgate.catalog import discover_jobs
from tillgate.session import build_session
from tillgate.sources.club_api import ClubApi
from tillgate.sources.csv_files import write_csv
from tillgate.sources.database import Database
from tillgate.streaming.runner import TriggerConfig


def _read_json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


# argparse settings that cannot be inferred from a parameter's type annotation.
_OPTIONS = {
    "store_dir": {
        "metavar": "DIR",
        "help": "where to write; without it the run is a rehearsal",
    },
    "club": {"help": "the id or name of the only club to work on"},
    "api": {"type": ClubApi.from_file, "metavar": "JSON_FILE"},
    "database": {"type": Database.from_file, "metavar": "JSON_FILE"},
    "labels": {"type": _read_json_file, "metavar": "JSON_FILE"},
    "categories": {"type": _read_json_file, "metavar": "JSON_FILE"},
    "pace": {
        "type": lambda text: TriggerConfig(**json.loads(text)),
        "metavar": "JSON",
        "help": 'such as {"interval": "1 minute"}',
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    logging.basicConfig(level=logging.WARNING)
    logging.getLogger("tillgate").setLevel(logging.INFO)

    result = job(build_session(), **options)
    if output_path is None:
        result.show(truncate=40)
    elif output_path.endswith(".csv"):
        write_csv(result, output_path)
    else:
        result.write.parquet(output_path)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillgate", description="Run a job on the clubs' tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir",
            nargs="+",
            help="folders of tables; the first that has one supplies it",
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the result: CSV if it ends in .csv, else Parquet",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_build_option_kwargs(parameter),
                )
    return parser


def _build_option_kwargs(parameter: inspect.Parameter) -> dict:
    default = date.today() if parameter.name == "run_date" else parameter.default
    if parameter.name in _OPTIONS:
        return {
            "default": default,
            "required": default is parameter.empty,
            **_OPTIONS[parameter.name],
        }
    option_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    if option_type is bool:
        return {"action": "store_true"}
    return {
        "type": date.fromisoformat if option_type is date else option_type,
        "default": default,
        "help": "default: %(default)s",
    }
