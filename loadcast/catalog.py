"""Job discovery and the reference SQL queries that define expected job output."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

JOB_PACKAGES = ("loadcast.plans", "loadcast.streaming")

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the jobs from every module in ``JOB_PACKAGES``, sorted by name."""
    jobs = {}
    for package in map(importlib.import_module, JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's public functions whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and not name.startswith("_")
    }


def load_reference_queries() -> dict[str, str]:
    """Load the DuckDB queries that compute expected job output from the inputs without Spark.

    Queries are stored in each job package's ``sql/`` directory. ``$name`` expands to
    ``sql/shared/name.sql``, and ``$name(column)`` also substitutes the column for ``@input``.
    """
    sql_dirs = (resources.files(package) / "sql" for package in JOB_PACKAGES)
    return {
        file.name.removesuffix(".sql"): _expand_sql_fragments(
            file.read_text(encoding="utf-8")
        )
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
        if file.name.endswith(".sql")
    }


def _expand_sql_fragments(sql: str) -> str:
    shared_dir = resources.files(JOB_PACKAGES[0]) / "sql" / "shared"

    def render_fragment(match: re.Match) -> str:
        name, column = match.groups("")
        text = (
            (shared_dir / f"{name}.sql")
            .read_text(encoding="utf-8")
            .replace("@input", column)
        )
        return f"({_expand_sql_fragments(text)})"

    return re.sub(r"\$([a-z_]+)(?:\((\w+)\))?", render_fragment, sql)
