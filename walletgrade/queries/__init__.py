"""Ready-made queries, each a function of a session and a data folder.

The folder holds the Parquet tables named in ``sources.feeds.SCHEMAS``. A query runs an operator
or a whole job with the standard settings and returns its result. Jobs publish into a new scratch
folder that lasts as long as the process; call them from ``plans`` to choose the folder.

Beside each module, a ``*_sql`` module states the same results in plain DuckDB SQL. The tests
compare the two.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """All ready-made queries."""
    modules = (
        importlib.import_module(f"{__name__}.{found.name}")
        for found in pkgutil.iter_modules(__path__)
        if found.name != "common" and not found.name.endswith("_sql")
    )
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
