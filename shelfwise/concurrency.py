"""Submit independent chains of Spark jobs concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, *steps: Callable, at_once: int | None = None
) -> list:
    """Run the steps in a thread pool and return their results in submission order.

    Model training is a chain of short stages that leaves executors idle between them; running
    several chains concurrently improves utilization. The threads inherit the caller's job group.
    ``at_once`` caps the number of concurrent steps, which also limits concurrent shuffles.
    """
    with_thread_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(at_once or len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, with_thread_properties(step))
            for step in steps
        ]
        return [future.result() for future in futures]
