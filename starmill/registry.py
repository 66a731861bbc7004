"""Registry of built-in queries, used by the CLI and the tests."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame

PACKAGES = (
    "warehouse",
    "plans",
    "quality",
    "analytics",
    "incremental",
    "streaming",
    "learning",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Collect the public DataFrame-returning functions of each ``queries`` module by name.

    Each query takes a SparkSession and the path to a folder of extracts.
    """
    modules = [import_module(f"starmill.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and member.__annotations__["return"] == "DataFrame"
        and not name.startswith("_")
    }
