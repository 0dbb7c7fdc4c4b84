"""Named queries that run each job and report against a directory of stored tables.

A query takes `(spark, data_dir)` and returns a DataFrame. Queries that run a job write to scratch
directories and return the job's output. Each query module has a `<module>_sql` counterpart with
equivalent DuckDB SQL, where the result can be expressed in SQL, and the tests compare the two.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

MODULES = (
    "steps",
    "gating",
    "publishing",
    "landing",
    "governing",
    "streams",
    "quality",
    "topic",
    "ledger",
    "learning",
)


def catalog() -> dict[str, Callable]:
    """Return all queries, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in MODULES]
    return {
        name: query
        for module in modules
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
