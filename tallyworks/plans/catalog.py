"""Look up named queries, run them and store their results."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans import (
    capitals,
    climate,
    ratings,
    readings,
    recommender,
    records,
    text,
)
from tallyworks.storage.table import StoredTable


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    return {
        name: function
        for module in (text, records, readings, climate, capitals, ratings, recommender)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def describe_queries() -> str:
    """Return one line per query with its name and docstring."""
    return "\n".join(
        f"  {name:32}{query.__doc__}" for name, query in get_query_registry().items()
    )


def run_query(
    spark: SparkSession, name: str, data_dir: str, table_path: str
) -> DataFrame:
    """Run a named query on the standard tables in ``data_dir`` and store its result as a table."""
    queries = get_query_registry()
    if name not in queries:
        raise ValueError(f"there is no query {name}; there are\n{describe_queries()}")
    return StoredTable(spark, table_path).replace(queries[name](spark, data_dir))
