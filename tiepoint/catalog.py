"""Registry of built-in queries. Each takes a SparkSession and a directory of source tables."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("ledger", "controls", "audit", "analysis", "learning", "plans", "streaming")


def all_queries() -> dict[str, Query]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    modules = (import_module(f"tiepoint.{package}.queries") for package in PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``module``, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
