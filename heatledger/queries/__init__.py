"""Predefined queries: each takes a Spark session and a directory of input tables and returns a DataFrame.

Queries that write data use a new store in the session's shared directory and return rows read back from
it. The input directory is never modified. Most queries have a companion ``.sql`` file with an independent
reference implementation in DuckDB SQL; the tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all query subpackages, keyed by name."""
    packages = (
        module.name
        for module in pkgutil.iter_modules(__path__, f"{__name__}.")
        if module.ispkg
    )
    return {
        name: function
        for package in packages
        for name, function in inspect.getmembers(
            importlib.import_module(package), inspect.isfunction
        )
        if function.__module__ == package and not name.startswith("_")
    }
