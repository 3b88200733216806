"""Predefined queries: functions that take a session and a data directory and return a DataFrame.

Queries only read the input tables and call the library; they contain no business logic. A query
that persists output writes to `output_dir`, or by default to a new directory under
`spark.checkpoint.dir`, and returns the data read back from there.

Most queries have a `.sql` file of the same name alongside them, which holds an independent
reference implementation in DuckDB SQL. See `tieout.queries.statements`.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    package_names = [
        module_info.name
        for module_info in pkgutil.iter_modules(__path__)
        if module_info.ispkg
    ]
    modules = [
        import_module(f"{__name__}.{package_name}") for package_name in package_names
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
