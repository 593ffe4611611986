"""Test helpers for reading tables without Spark and comparing results."""

import math
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wavebook.queries.sql import expand_subqueries
from wavebook.session import local_frame
from wavebook.sources.tables import SCHEMAS


@cache
def table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@cache
def _get_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in SCHEMAS:
        connection.from_arrow(pq.read_table(f"{data_dir}/{table_name}.parquet")).create(
            table_name
        )
    return connection


def run_sql(data_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    return _get_duckdb_connection(data_dir).sql(expand_subqueries(query))


def sql_to_pandas(data_dir: str, query: str) -> pd.DataFrame:
    return run_sql(data_dir, query).df()


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the input table's schema, filling omitted columns with null."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return local_frame(
        spark, [tuple(map(row.get, schema.names)) for row in rows], schema
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total shuffle records written when ``df`` was collected."""
    return count_shuffled_rows_in_plan(df._jdf.queryExecution().executedPlan())


def count_shuffled_rows_in_plan(plan) -> int:
    return sum_plan_metric(plan, "Exchange", "shuffleRecordsWritten")


def sum_plan_metric(node, node_name: str, metric: str) -> int:
    """Sum a metric over all nodes named ``node_name`` in an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return sum_plan_metric(node.executedPlan(), node_name, metric)
    if node.nodeName().endswith("QueryStage"):
        return sum_plan_metric(node.plan(), node_name, metric)
    node_value = (
        node.metrics().apply(metric).value() if node.nodeName() == node_name else 0
    )
    children = (node.children().apply(n) for n in range(node.children().size()))
    return node_value + sum(
        sum_plan_metric(child, node_name, metric) for child in children
    )


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def _sort_key(row: tuple) -> list:
    def round_if_float(value):
        return float(f"{value:.11g}") if isinstance(value, float) else value

    return [(value is None, round_if_float(value)) for value in row]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert ``df`` has exactly the expected rows in any order, comparing floats to nine digits."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert df.columns == expected.columns
    assert_rows(df, expected.fetchall())
