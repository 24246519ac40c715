"""The named queries: functions of a session and a folder of input tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "jobs.queries",
    "plans.queries",
    "dashboard.queries",
    "history.queries",
    "quality.queries",
    "markets.queries",
    "series.queries",
    "learning.queries",
    "streaming.queries",
    "jobs.steps",
    "plans.steps",
)


def get_named_queries() -> dict[str, Query]:
    """Every public function of the query modules, under its own name."""
    modules = [import_module(f"housetide.{name}") for name in _MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
