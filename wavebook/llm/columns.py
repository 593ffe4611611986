"""Helpers for adding columns to a DataFrame without column name collisions."""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    temp_col = unique_column_name(df, "_fields")
    with_struct = df.withColumn(temp_col, struct)
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def join_lookup_table(
    df: DataFrame, lookup: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Left join ``lookup`` on ``keys`` and add its non-key columns, which are null if unmatched.

    The join is null-safe and respects join hints on ``lookup``. Without a broadcast, both sides
    are reshuffled, which lets adaptive query execution (AQE) split skewed keys.
    """
    temp_col = unique_column_name(df, "_found")
    lookup_row = F.col(temp_col)
    join_conditions = [
        value.eqNullSafe(lookup_row[name]) for name, value in keys.items()
    ]
    joined = df.join(
        lookup.select(F.struct("*").alias(temp_col)), join_conditions, "left"
    )
    new_columns = {
        name: lookup_row[name] for name in lookup.columns if name not in keys
    }
    return joined.withColumns(new_columns).drop(temp_col)
