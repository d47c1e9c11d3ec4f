"""Named queries over a data directory. Each takes a SparkSession and the directory, and returns a DataFrame.

Queries that write tables use a scratch lake, so the data directory is never modified. Where a query can be expressed
in DuckDB, a ``.sql`` file of the same name holds the equivalent SQL, and the tests compare the two results.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def queries_in(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def named_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    return queries_in(
        *(
            import_module(f"{__name__}.{module.name}")
            for module in pkgutil.iter_modules(__path__)
        )
    )


def equivalent_sql(query_name: str) -> str:
    """Return the equivalent DuckDB SQL for a query. The SQL expects views named after the datasets."""
    return (
        resources.files(__name__)
        .joinpath(f"{query_name}.sql")
        .read_text(encoding="utf-8")
    )
