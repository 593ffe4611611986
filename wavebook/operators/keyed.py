"""Deduplicate and upsert rows by key.

These operators use aggregates instead of ranking windows: partial aggregation reduces each task's
rows to one per key before the shuffle, so skewed keys add no cost.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavebook.functions.text import quote_name

OrderColumns = Sequence[Column | str]


def _one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: OrderColumns, agg_func: Callable
) -> DataFrame:
    value_cols_sql = ", ".join(
        quote_name(name) for name in df.columns if name not in keys
    )
    selected_row = agg_func(F.expr(f"struct({value_cols_sql})"), F.struct(*order_by))
    deduplicated = df.groupBy(*keys).agg(selected_row.alias("won"))
    return deduplicated.selectExpr(
        *(
            quote_name(name) if name in keys else f"won.{quote_name(name)}"
            for name in df.columns
        )
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: OrderColumns
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``."""
    return _one_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: OrderColumns
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order_by``, including its null values."""
    return _one_per_key(df, keys, order_by, F.max_by)


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``updates`` into ``target``, replacing rows that match on key and inserting the rest."""
    existing, incoming = (
        df.withColumn("_is_new", F.lit(df is updates)) for df in (target, updates)
    )
    return last_per_key(existing.unionByName(incoming), keys, ["_is_new"]).drop(
        "_is_new"
    )
