"""Predefined queries that run each job or report on a directory of tables in a single call.

Each takes a session and ``tables``, a warehouse root or a directory of ``<name>.parquet``, and
returns a DataFrame. The directory is never modified. Queries that run a job write to a scratch
warehouse that exists for the application's lifetime; to persist the tables, call the job directly.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "deliveries",
    "marts",
    "reports",
    "ledger",
    "clients",
    "loans",
    "continuity",
    "streams",
    "insights",
)


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions keyed by name, in ``AREAS`` order."""
    modules = [import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
