"""Test stored row positions, which preserve mixture order through tokenization."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_prose,
    add_extra_columns,
)
from tests.support import assert_rows
from wavebook.llm.mixing import schedule_mixture
from wavebook.llm.tables import with_stored_position
from wavebook.session import default_settings, local_frame


def test_positions_follow_write_order_across_files_and_splits(spark, tmp_path):
    df = spark.range(0, 3000, 1, 5).withColumn(
        "text", F.expr("repeat(md5(string(id)), id % 9)")
    )
    writer = add_extra_columns(df, "position", "_metadata", "file", "index").write
    writer.options(maxRecordsPerFile=400, **{"parquet.block.size": 1024}).parquet(
        f"{tmp_path}/t"
    )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "12k"}):
        result_df = with_stored_position(spark.read.parquet(f"{tmp_path}/t"))
        assert_rows(result_df.select("id", "position"), [(n, n) for n in range(3000)])
        assert_extra_columns_preserved(result_df, "_metadata", "file", "index")


def test_position_is_null_for_in_memory_rows(spark):
    result_df = with_stored_position(
        create_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    )
    assert_rows(result_df, [(*row, None) for row in enumerate(EDGE_CASE_TEXTS)])


def test_encoding_preserves_mixture_order(spark, tmp_path):
    rows = [
        (n, generate_prose(n, 10 * (n % 7)), "hot" if n % 5 else None)
        for n in range(200)
    ]
    docs_df = local_frame(spark, rows, "doc_id long, text string, source string")
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        corpus_pipeline.mix(spark, docs_df, str(tmp_path)).write.parquet(
            f"{tmp_path}/mixed"
        )
    mixed_df = spark.read.parquet(f"{tmp_path}/mixed")
    assert len(mixed_df.inputFiles()) > 1

    encoded_df = corpus_pipeline.encode(spark, mixed_df, str(tmp_path))
    expected_df = schedule_mixture(docs_df).filter("kept").select("doc_id", "position")
    assert_rows(encoded_df.select("doc_id", "position"), expected_df.collect())
