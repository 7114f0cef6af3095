"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import sys
import typing
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from erstwhile.errors import ErstwhileError
from erstwhile.functions.time import to_utc, utc_now
from erstwhile.jobs.common import WRITE_TIME
from erstwhile.jobs.registry import Job, get_all_commands
from erstwhile.session import build_session
from erstwhile.sources.workspace import materialize

_ARG_CONVERTERS = {datetime: to_utc, date: date.fromisoformat}
_OPTION_HELP = {
    "output_dir": "default: a new folder under spark.checkpoint.dir",
    "inbox": "a folder in which Parquet files arrive; default: catch up on the stored table",
    "history_dir": "default: inside the output folder",
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run the job named in ``argv``, show the first result rows and return an exit code."""
    options = vars(_build_parser(jobs or get_all_commands()).parse_args(argv))
    job, master, result_dir, num_rows = (
        options.pop(n) for n in ("run", "master", "result", "show")
    )
    try:
        result = job(build_session(master), **options)
    except ErstwhileError as exc:
        print(f"erstwhile: {exc}", file=sys.stderr)
        return 1
    if result_dir:
        result = materialize(result, result_dir)
    if num_rows:
        result.show(num_rows)
    return 0


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="erstwhile", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        _add_options(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(run=job)
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    type_hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        flag = f"--{name.replace('_', '-')}"
        arg_type = next(iter(typing.get_args(type_hints[name])), type_hints[name])
        if arg_type is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is WRITE_TIME:
            parser.add_argument(
                flag, type=to_utc, default=utc_now(), help="default: the present"
            )
        else:
            default = parameter.default
            help_text = (
                _OPTION_HELP.get(name) if default is None else f"default: {default}"
            )
            parser.add_argument(
                flag,
                type=_ARG_CONVERTERS.get(arg_type, arg_type),
                default=default,
                help=help_text,
            )
    common = parser.add_argument_group("options of every job")
    common.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    common.add_argument(
        "--result", metavar="DIR", help="write the result to this new folder"
    )
    common.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="default: 20"
    )
