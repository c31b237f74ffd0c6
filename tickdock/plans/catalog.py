"""Discover built-in jobs: the functions under ``plans`` that take ``(spark, data_dir)``."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tickdock import plans

Job = Callable[[SparkSession, str], DataFrame]


def get_builtin_jobs() -> dict[str, Job]:
    """Return all jobs that run on the datasets in a data directory, keyed by name."""
    modules = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_description(job: Callable) -> str:
    """Return the first line of a job's or listener's docstring."""
    return inspect.getdoc(job).splitlines()[0]
