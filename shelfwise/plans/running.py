"""Helpers to discover a module's queries and write a query's result to a directory."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from shelfwise.storage.outputs import OutputFolder

Query = Callable[..., DataFrame]


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``module`` that take a ``data_dir``, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def write_result(
    spark: SparkSession, query: Query, data_dir: str, output_dir: str
) -> None:
    """Run a query and write its ``result`` table alongside any tables and models it saves."""
    output = OutputFolder(spark, output_dir)
    if output.has("result"):
        raise FileExistsError(
            f"{output_dir} holds a result and will not be overwritten"
        )
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    output.write(
        "result",
        (
            query(spark, data_dir, output_dir)
            if accepts_output_dir
            else query(spark, data_dir)
        ),
    )
