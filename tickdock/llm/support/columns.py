"""Column helpers for adding operator results to DataFrames with arbitrary schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    when,
    xxhash64,
)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of a struct as columns, replacing existing columns with the same names.

    The struct passes through ``explode``, so it is evaluated once per row regardless of how many
    downstream filters and projections use its fields.
    """
    temp_col = unique_column_name(df, "_findings")
    exploded_df = df.withColumn(temp_col, explode(array(struct_col)))
    field_names = exploded_df.schema[temp_col].dataType.fieldNames()
    return exploded_df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def with_row_hash(df: DataFrame) -> DataFrame:
    """Add a ``mark`` column with a hash of the ``row`` struct. Supports all field types."""
    return df.withColumn("mark", xxhash64(col("row").cast("string")))


def make_struct(**fields: Column) -> Column:
    """Return a struct with the given fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Sanitize text for Python: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def index_range(count: Column) -> Column:
    """Return the indices 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def total(numbers: Column) -> Column:
    """Return the sum of an array of integers."""
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)
