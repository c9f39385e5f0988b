"""Ready-made queries, each a function of a session and a `Dataset` folder.

Where plain SQL can state a query's result, that statement stands beside it, in DuckDB's dialect. It spells
out the definition with no regard for cost, and the tests hold the query to it.
"""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from tasteloom.queries import (
    audits,
    evaluation,
    features,
    predictions,
    ratings,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Every query by its name."""
    return {
        name: query
        for module in (ratings, features, predictions, evaluation, audits, updates)
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
