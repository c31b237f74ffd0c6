"""Serialization support for helpers that run in Spark's Python workers."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with each task, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
