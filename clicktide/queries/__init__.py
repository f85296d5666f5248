"""Predefined queries over a site's dataset, each a function ``(spark, data_dir) -> DataFrame``.

Queries bind the generic jobs and operators to the dataset's tables and the shop's reporting
dates. Those that write output use a new work folder on shared storage. A ``.sql`` file next to a
query is its reference implementation in DuckDB SQL, and the tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil

from clicktide.queries import shared


def all_queries() -> dict[str, shared.Query]:
    """Return the public functions of the query subpackages, keyed by name."""
    module_names = [
        module.name for module in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    modules = [
        importlib.import_module(name)
        for name in module_names
        if name != shared.__name__
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
