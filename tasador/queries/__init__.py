"""Predefined queries: functions that take a SparkSession and a data folder and return a DataFrame.

Queries that write reports, tables or models put them in a scratch folder under ``spark.checkpoint.dir``. To keep
that output, run the underlying job from ``tasador.plans`` or the command line.

Queries whose results can be specified exactly have an equivalent DuckDB SQL statement in ``sql/<name>.sql``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tasador.queries import evaluating, loading, preparing, profiling, training

_SQL_DIR = files(__name__) / "sql"


def discover_queries(
    *modules: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if getattr(query, "__module__", None) == module.__name__
        and not name.startswith("_")
    }


def list_sql_names() -> list[str]:
    """Return the sorted names of the queries that have an SQL equivalent."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.is_file()
    )


def load_sql(name: str) -> str:
    """Load a query's SQL, expanding each ``${part}`` placeholder with the matching CTEs from ``sql/shared``."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$\{(\w+)\}", lambda match: load_sql(f"shared/{match[1]}"), template
    )
