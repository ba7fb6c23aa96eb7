"""Discovery of built-in queries: the public functions in each package's ``queries`` module."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "model",
    "reports",
    "quality",
    "analytics",
    "streaming",
    "identity",
    "estimates",
    "learning",
)


def get_package_queries(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return a package's queries by name. Each takes a SparkSession and a source directory."""
    module = importlib.import_module(f"claimhouse.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries from all packages by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
