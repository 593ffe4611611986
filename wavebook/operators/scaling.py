"""Partitioning and join helpers that balance work for small, large or skewed inputs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from wavebook.functions.text import quote_name
from wavebook.workspace import checkpoint

MAX_BROADCAST_BYTES = 64 << 20

_ROW_OVERHEAD_BYTES = 32


def repartition_across_cores(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Deal rows out to ``spark.default.parallelism`` tasks; for small rows that mean much work."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def estimate_partition_count(
    df: DataFrame, max_per_task: int, load: Column | None = None
) -> int:
    """Return a multiple of the core count that limits average rows or ``load`` to ``max_per_task``.

    Triggers an action on ``df``. Use it when tasks have high row fan-out, which Spark cannot predict.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    total = df.count() if load is None else df.agg(F.sum(load)).first()[0] or 0
    return cores * max(-(-total // (cores * max_per_task)), 1)


def null_safe_join(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join on ``keys``, treating nulls as equal, as ``groupBy`` does."""
    renamed = groups.withColumnsRenamed({key: f"_group_{key}" for key in keys})
    join_condition = " AND ".join(f"{key} <=> _group_{key}" for key in keys)
    return rows.join(renamed, F.expr(join_condition)).drop(
        *(f"_group_{key}" for key in keys)
    )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, in which adaptive query execution can split skewed partitions.

    Spark estimates the size of the file contents from their paths and would otherwise broadcast them.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Checkpoint a join input and add a broadcast hint only if its size is within the limit.

    Spark cannot predict the size of an aggregate and would shuffle the large side before it is known.
    """

    def field_size_sql(field: StructField) -> str:
        quoted_name = quote_name(field.name)
        if isinstance(field.dataType, ArrayType | MapType | StructType):
            return f"8 + nvl(octet_length(to_json({quoted_name})), 0)"
        if isinstance(field.dataType, StringType | BinaryType):
            return f"8 + nvl(octet_length({quoted_name}), 0)"
        return "8"

    materialized = checkpoint(df)
    row_size_sql = " + ".join(
        [f"{_ROW_OVERHEAD_BYTES}L", *map(field_size_sql, df.schema)]
    )
    total_bytes = materialized.selectExpr(f"sum({row_size_sql})").first()[0] or 0
    can_broadcast = total_bytes <= (
        MAX_BROADCAST_BYTES if max_bytes is None else max_bytes
    )
    return (
        F.broadcast(materialized) if can_broadcast else hint_shuffle_join(materialized)
    )


def select_within_broadcast_limit(sizes: Iterable[tuple[int, int]]) -> list[int]:
    """Return the IDs of the leading ``(id, bytes)`` pairs that together fit the broadcast limit."""
    remaining = MAX_BROADCAST_BYTES
    return [
        item_id for item_id, n_bytes in sizes if (remaining := remaining - n_bytes) >= 0
    ]


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each amount, grouped by ``group_cols``.

    A plain window would sort each group in one task. Instead, rows are range-partitioned, each
    partition is summed independently, and only the partition subtotals are accumulated per group.
    """
    running = {name: f"running_{name}" for name in amounts}
    totals = {name: f"total_{name}" for name in amounts}
    ranged = df.repartitionByRange(*group_cols, *order).withColumns(
        {
            "_range": F.spark_partition_id(),
            **{running[name]: amounts[name] for name in amounts},
        }
    )
    ranged = checkpoint(ranged)

    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = ranged.groupBy(*group_cols, "_range").agg(
        *(
            F.sum(F.sum(running[name])).over(group_window).alias(totals[name])
            for name in amounts
        ),
        *(
            F.sum(F.sum(column)).over(preceding_window).alias(column)
            for column in running.values()
        ),
    )

    # Prepend an offset row to each range, holding the sum of all preceding ranges.
    rows = ranged.withColumn("_is_row", F.lit(True)).unionByName(
        offsets, allowMissingColumns=True
    )
    running_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(F.asc_nulls_first("_is_row"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    result_cols = {
        column: F.sum(column).over(running_window) for column in running.values()
    }
    result_cols |= {
        column: F.first(column).over(running_window) for column in totals.values()
    }
    return rows.withColumns(result_cols).filter("_is_row").drop("_range", "_is_row")
