"""Look up and run queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from groundstop.errors import InvalidSetting
from groundstop.queries import (
    archives,
    destinations,
    examples,
    matches,
    quality,
    reports,
    scoring,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    archives,
    quality,
    matches,
    reports,
    examples,
    training,
    scoring,
    destinations,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of all query modules, keyed by name, in definition order."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def run_query(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Run the query called ``name`` on the Parquet tables in ``folder``."""
    queries = all_queries()
    if name not in queries:
        raise InvalidSetting(
            f"There is no query called {name}; the command 'queries' lists them"
        )
    return queries[name](spark, folder)
