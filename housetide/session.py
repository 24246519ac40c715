"""Spark session setup and execution helpers."""

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")
Function = TypeVar("Function", bound=Callable)


def start_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session for the CLI; the master and resources come from spark-submit."""
    defaults = {
        "spark.app.name": "housetide",
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Whole-stage codegen for 40-column rows emits methods that are JIT-compiled late or never.
        # With this limit Spark splits such stages into small methods, which run 2-4x faster.
        "spark.sql.codegen.hugeMethodLimit": "3000",
        # The rows compress well but are expensive to process, so parallelise small shuffles too.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    }
    return SparkSession.builder.config(
        map=defaults | dict(overrides or {})
    ).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Waits for all actions to finish and raises the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


def runs_in_tasks(function: Function) -> Function:
    """Register the function's module for pickling by value, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
