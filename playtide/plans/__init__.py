"""Preconfigured entry points that run each job on a directory of exported tables.

A plan is a function that takes a SparkSession and that directory and returns a DataFrame. Any output
is written to a new directory under `spark.checkpoint.dir`. If the result can be expressed in SQL, `sql/`
contains a DuckDB query with the plan's name, which the tests use as an independent reference.
"""

import inspect
from collections.abc import Callable
from datetime import UTC, datetime
from importlib import import_module
from importlib.resources import files
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

# When the tables were exported. Plans use it where a live job would use the current time.
EXPORTED_AT = datetime(2026, 1, 9, 9, 30, 20, tzinfo=UTC)


def all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module.name}") for module in iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_reference_sql(plan_name: str) -> str:
    """Load a plan's reference query, which reads views named after the exported tables."""
    sql_dir = files(__name__) / "sql"
    definitions, query = (
        (sql_dir / f"{stem}.sql").read_text(encoding="utf-8")
        for stem in ("_definitions", plan_name)
    )
    return f"{definitions}SELECT * FROM (\n{query})"
