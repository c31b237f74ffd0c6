"""Inspect the physical plan of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame


def explain_string(df: DataFrame, mode: str = "simple") -> str:
    """Return the ``explain`` output without redirecting stdout, which would affect other threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final adaptive query execution (AQE) plan."""
    df.collect()
    return explain_string(df).partition("== Initial Plan ==")[0]
