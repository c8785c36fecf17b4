"""Catalog of named queries and their reference SQL."""

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

_PACKAGES = (
    "plans.timetable",
    "streaming",
    "plans.store",
    "plans.reports",
    "plans.feed",
    "plans.operations",
    "plans.network",
    "plans.models",
)


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries of all ``queries`` modules. Each takes a session and a data directory."""
    modules = (
        importlib.import_module(f"timepoint.{package}.queries") for package in _PACKAGES
    )
    return {
        name: query
        for module in modules
        for name, query in get_public_functions(module).items()
    }


def load_reference_sql(name: str) -> str | None:
    """Return a query's reference DuckDB SQL over the input tables, or None if it has none.

    The SQL is read from ``sql/<name>.sql`` next to the query module. A ``-- uses: a, b`` line
    declares dependencies on other SQL files, which are prepended as common table expressions.
    """
    sql_paths = {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}
    if name not in sql_paths:
        return None
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_paths[cte_name].read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
