"""Tests for assigning documents to contiguous shards balanced by byte size."""

import math
import random
import zlib
from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from tests.llm.support import (
    assert_extra_columns_preserved,
    create_documents_df,
    add_extra_columns,
)
from tests.support import assert_rows, table_rows
from wavebook.llm import queries
from wavebook.llm.sharding import assign_shards, write_shards
from wavebook.session import default_settings, local_frame


def test_edge_case_rows_are_assigned_by_midpoint_offset(spark):
    rows = [
        (None, "é"),
        (1, None),
        (2, ""),
        (3, "abc"),
        (3, "abc"),
        (3, "a"),
        (4, "x" * 9),
    ]
    docs = add_extra_columns(
        create_documents_df(spark, rows),
        "size",
        "shard",
        "running_rows",
        "_place",
        "_range",
    )
    result = assign_shards(docs, 3)
    assert_rows(
        result.select("doc_id", "size", "shard", "slot"),
        [(None, 3, 0, 0), (1, 1, 0, 1), (2, 1, 0, 2), (3, 2, 0, 3)]
        + [(3, 4, 1, 0), (3, 4, 1, 1), (4, 10, 2, 0)],
    )
    assert_extra_columns_preserved(result, "running_rows", "_place", "_range")


def test_shards_match_reference_with_skewed_ids(spark):
    rng = random.Random(2)
    rows = [(rng.choice([7, n, -n]), int(rng.paretovariate(1.2))) for n in range(6000)]
    total = sum(size for _, size in rows)
    offset = 0
    row_counts = Counter()
    expected = []
    for doc_id, size in sorted(rows):
        shard = math.floor((offset + Fraction(size, 2)) / Fraction(total, 23))
        expected.append((doc_id, size, shard, row_counts[shard]))
        offset, row_counts[shard] = offset + size, row_counts[shard] + 1
    docs = local_frame(spark, rows, "doc_id long, size long")
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows(assign_shards(docs, 23, F.col("size")), expected)


def test_oversized_document_leaves_empty_shards(spark):
    result = assign_shards(
        create_documents_df(spark, enumerate(["a", "b" * 3_000_000, "c"])), 5
    )
    assert_rows(
        result.select("doc_id", "shard", "slot"), [(0, 0, 0), (1, 2, 0), (2, 4, 0)]
    )


def test_sample_shards_are_balanced_and_include_checksums(spark, sample):
    rows = queries.balanced_shards(spark, sample).toPandas().sort_values("doc_id")
    texts = {
        row["doc_id"]: row["text"] or "" for row in table_rows(sample, "documents")
    }
    assert list(rows.text_crc32) == [
        zlib.crc32(texts[n].encode()) for n in sorted(texts)
    ]
    shard_sizes = rows.groupby("shard")["size"].sum()
    assert rows.shard.is_monotonic_increasing and len(shard_sizes) == 16
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= rows["size"].max()


def test_written_shards_contain_all_rows(spark, tmp_path):
    rows = [(n, f"text {n:02}") for n in range(40)]
    write_shards(create_documents_df(spark, rows), f"{tmp_path}/shards", 4)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/shards"), [(*row, row[0] // 10) for row in rows]
    )
