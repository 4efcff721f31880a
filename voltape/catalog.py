"""Registry of named jobs and the reference SQL that defines their results."""

import importlib
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_PACKAGE_FOLDER = Path(__file__).parent
_JOB_PACKAGES = ("learning", "plans", "streaming")
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")
_job_registry: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function taking (session, data directory) as a CLI job under its own name."""
    _job_registry[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import the job modules and return all registered jobs, keyed by name."""
    for package in _JOB_PACKAGES:
        package_dir = str(_PACKAGE_FOLDER / package)
        for module in pkgutil.walk_packages([package_dir], f"{__package__}.{package}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of the package's SQL files, keyed by query name."""
    return {path.stem: path for path in _PACKAGE_FOLDER.rglob("*.sql")}


def sql_definition(name: str) -> str:
    """Return a job's reference DuckDB SQL, which reads views named after the input tables.

    Jobs never run this SQL; tests use it to validate their output. Each ``${other}`` placeholder
    expands to the query in ``other.sql``.
    """
    template = sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{sql_definition(match[1])})", template
    )
