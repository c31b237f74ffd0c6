"""Let-binding for reusing an expensive subexpression within a Column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, get, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it.

    Spark codegen does not support the result, so limit it to branches that few rows reach.
    """
    return get(transform(array(value), func), 0)
