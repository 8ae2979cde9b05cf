"""Registry of built-in queries by name. Each takes a SparkSession and a directory of named Parquet tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bylines.graph import queries as graph
from bylines.learning import queries as learning
from bylines.operators import queries as operators
from bylines.plans import queries as plans
from bylines.reports import queries as reports
from bylines.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (operators, plans, streaming, reports, graph, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
