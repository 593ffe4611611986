"""Test the distributed processing helpers, scratch folders and checkpointing."""

import time
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows, get_physical_plan, collect_rows
from wavebook import storage, workspace
from wavebook.operators import lineage, scaling
from wavebook.session import run_concurrently


def test_running_totals_match_window_aggregation(spark):
    df = spark.range(5000).selectExpr(
        "nullif(id div 4000 + id div 4990, 0) AS g", "-id AS x"
    )
    window = Window.partitionBy("g")
    expected_df = df.select(
        "*", F.sum("x").over(window.orderBy("x")), F.sum("x").over(window)
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        actual_df = scaling.running_totals(df, ["g"], ["x"], amount=F.col("x"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_rows(
        actual_df.select("g", "x", "running_amount", "total_amount"),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize(
    "n_rows, payload, is_broadcast",
    [
        (10, "'x'", True),
        (100, "'x'", False),
        (1, "repeat('x', 999)", False),
        (1, "sequence(1, 999)", False),
    ],
)
def test_broadcast_depends_on_measured_size(spark, n_rows, payload, is_broadcast):
    lookup_df = spark.range(n_rows).selectExpr("id", f"{payload} AS payload")
    joined_df = spark.range(100).join(
        scaling.broadcast_if_small(lookup_df, max_bytes=1000), "id"
    )
    assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast


def test_connected_components_converges_in_few_iterations_on_long_chain(
    spark, monkeypatch
):
    checkpoint_spy = Mock(wraps=workspace.checkpoint)
    monkeypatch.setattr(lineage, "checkpoint", checkpoint_spy)
    edges_df = (
        spark.range(1, 2000)
        .selectExpr("id AS node", "id - 1 AS root")
        .filter("node != 1500")
    )
    components_df = lineage.connected_components(edges_df)
    assert_rows(components_df.groupBy("root").count(), [(0, 1499), (1500, 499)])
    assert checkpoint_spy.call_count <= 14
    assert (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 2**63
    )


def test_run_concurrently_preserves_order_and_fails_fast(spark):
    count_jobs = (spark.range(size).count for size in range(20))
    assert run_concurrently(spark, count_jobs) == list(range(20))
    slow_job = Mock(side_effect=lambda: time.sleep(1))
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: slow_job(), lambda: 1 / 0] + [lambda: slow_job()] * 200
        )
    assert slow_job.call_count < 100


def test_scratch_folder_is_under_shared_folder_and_removed_on_error(spark):
    with pytest.raises(ZeroDivisionError), workspace.scratch_folder(
        spark, "test"
    ) as folder:
        spark.range(1).write.parquet(f"{folder}/rows")
        assert folder.startswith(workspace.shared_folder(spark))
        raise ZeroDivisionError
    assert storage.list_names(folder) == []


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_checkpoint_preserves_partitioning(spark):
    partitioned_df = spark.range(100).selectExpr("id % 7 AS key").repartition(8, "key")
    assert "Exchange" not in get_physical_plan(
        workspace.checkpoint_with_partitioning(partitioned_df).distinct()
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
