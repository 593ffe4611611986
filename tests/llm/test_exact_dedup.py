"""Tests for exact deduplication and the Bloom filter that lets unique rows skip the shuffle."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_prose,
    add_extra_columns,
)
from tests.support import assert_rows, sum_plan_metric, get_physical_plan
from wavebook.llm.counting_bloom import MAX_FILTER_WORDS, split_duplicate_candidates
from wavebook.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

LONG_TEXT = generate_prose(1, 300_000)
TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    *[LONG_TEXT, LONG_TEXT, LONG_TEXT + ".", "one ", "One"],
    *(f"text {n % 150}" for n in range(200)),
    *["hot"] * 100,
]
ROWS = [*enumerate(TEXTS, -5), (None, "hot"), *[(None, "no id"), (2**63 - 1, "x")] * 3]


def reference_duplicate_groups(rows, keep):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    for text, ids in groups.items():
        keep_id = {"first": min, "last": max}[keep](set(ids) - {None}, default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        for index, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), index == ids.index(keep_id), digest


@pytest.mark.parametrize(("keep", "words"), [("first", MAX_FILTER_WORDS), ("last", 1)])
def test_groups_match_reference_regardless_of_filter_size(spark, keep, words):
    conflicting_columns = ["digest", "content", "kept", "_hash", "_twice", "word"]
    docs = add_extra_columns(create_documents_df(spark, ROWS), *conflicting_columns)
    expected = [*reference_duplicate_groups(ROWS, keep)]
    groups = find_exact_duplicates(docs, keep, max_filter_words=words)
    assert_rows(groups, expected)

    deduplicated = drop_exact_duplicates(docs, keep, max_filter_words=words)
    assert deduplicated.columns == docs.columns
    assert_rows(deduplicated.select("doc_id"), [row[:1] for row in expected if row[3]])
    assert_extra_columns_preserved(deduplicated, *conflicting_columns)
    plans = get_physical_plan(groups) + get_physical_plan(deduplicated)
    assert "Python" not in plans and "Arrow" not in plans


def test_deduplicates_on_custom_content_expression(spark):
    docs = create_documents_df(spark, [(1, "One"), (2, "one"), (3, "two")])
    assert_rows(
        drop_exact_duplicates(docs, content=F.lower("text")), [(1, "One"), (3, "two")]
    )


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    # Value n occurs n times, to exercise the counters up to and beyond their maximum value.
    duplicates = spark.range(2, 300).selectExpr(
        "explode(array_repeat(id, int(id))) AS id"
    )
    unique, candidates = split_duplicate_candidates(
        duplicates.union(spark.range(300, 50_300)), F.col("id")
    )
    assert unique.filter("id < 300").isEmpty() and unique.count() > 0.95 * 50_000
    assert unique.count() + candidates.count() == sum(range(2, 300)) + 50_000


def test_unique_rows_skip_shuffle(spark):
    df = spark.range(0, 1000, 1, 4).withColumn("origin", F.expr("int(id DIV 250)"))
    unique, _ = split_duplicate_candidates(df, F.col("id") % 990)
    assert (
        unique.count() > 900
        and unique.filter("origin != spark_partition_id()").isEmpty()
    )


def test_broadcast_size_is_bounded_per_duplicated_value(spark):
    n_duplicated = 2_000_000
    _, candidates = split_duplicate_candidates(
        spark.range(2 * n_duplicated), F.col("id") % n_duplicated
    )
    count_df = candidates.groupBy().count()
    assert count_df.collect() == [(2 * n_duplicated,)]
    plan = count_df._jdf.queryExecution().executedPlan()
    assert 0 < sum_plan_metric(plan, "BroadcastExchange", "dataSize") < 5 * n_duplicated
