"""Job registration and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame

from erstwhile import jobs

Job = Callable[..., DataFrame]
AnyJob = TypeVar("AnyJob", bound=Job)

_JOBS: dict[str, Job] = {}
_COMMANDS: dict[str, Job] = {}


def job(function: AnyJob) -> AnyJob:
    """Register a function as a job: a ``command`` that runs on the declared input tables."""
    _JOBS[function.__name__] = function
    return command(function)


def command(function: AnyJob) -> AnyJob:
    """Register a function as a CLI command under its own name."""
    _COMMANDS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    for module in pkgutil.walk_packages(jobs.__path__, f"{jobs.__name__}."):
        importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


def get_all_commands() -> dict[str, Job]:
    return dict(sorted((get_all_jobs() | _COMMANDS).items()))


def get_equivalent_sql(function: Job) -> str | None:
    """Return the DuckDB query equivalent to a job run with default parameters, if there is one."""
    sql_path = Path(inspect.getfile(function)).with_name(f"{function.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
