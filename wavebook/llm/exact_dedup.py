"""Exact document deduplication. Only candidate rows flagged by a Bloom filter are shuffled.

Candidates are verified by SHA-256 digest, so the filter size never affects the result.
Everything runs in the JVM.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavebook.llm.counting_bloom import MAX_FILTER_WORDS, split_duplicate_candidates
from wavebook.operators.scaling import hint_shuffle_join
from wavebook.workspace import checkpoint

KeepStrategy = Literal["first", "last"]

# Maximum number of salt buckets per duplicate group. Rows are salted by input partition.
_MAX_PARTS = 4096
# monotonically_increasing_id() stores the partition id above this many low bits.
_ROW_BITS = 33


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "first",
    content: Column | None = None,
    max_filter_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Rows are duplicates if their ``content`` (by default, the unmodified ``text``) is identical. In
    each group, the row with the smallest (``keep="first"``) or largest id is kept, and ``keep_id``
    is its id. Texts are read once, and only digests are stored or shuffled.

    Null text is treated as empty. Repeated rows are counted individually, and exactly one row per
    group is kept even if several share its id. A row with a null id is kept only if every id in
    its group is null.
    """
    digest = F.unhex(F.sha2(_content_or_empty(content), 256)).alias("digest")
    row_id = F.monotonically_increasing_id().alias("row")
    priority = F.struct(_keep_priority(keep), "row", "doc_id")
    digests = checkpoint(docs.select("doc_id", digest, row_id))
    unique_rows, candidates = split_duplicate_candidates(
        digests, F.col("digest"), max_filter_words
    )

    # Salt the aggregation and join so that no single task processes every row of a skewed group.
    salted = candidates.withColumn("part", F.shiftright("row", _ROW_BITS) % _MAX_PARTS)
    digest_window = Window.partitionBy("digest")
    group_stats = salted.groupBy("digest", "part").agg(
        F.max(F.max(priority)).over(digest_window).alias("keeper"),
        F.sum(F.count("*")).over(digest_window).alias("group_size"),
    )
    verified = salted.join(
        hint_shuffle_join(group_stats), ["digest", "part"]
    ).selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "row = keeper.row AS kept",
        "digest",
    )
    results = verified.union(
        unique_rows.selectExpr("doc_id", "doc_id", "1L", "true", "digest")
    )
    return results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "first",
    content: Column | None = None,
    max_filter_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with their original columns.

    Each task shuffles at most one row per group, regardless of group size. Ties between duplicates
    that share the kept id are broken by a hash of their other columns. ``docs`` is scanned more
    than once, so it should be a materialized table.
    """
    content = _content_or_empty(content).alias("content")
    packed = docs.select(content, _keep_priority(keep), F.struct("*").alias("row"))
    unique_rows, candidates = split_duplicate_candidates(
        packed, F.col("content"), max_filter_words
    )
    priority = F.struct("seniority", F.xxhash64(F.to_json("row")))
    deduplicated = candidates.groupBy(F.sha2("content", 256)).agg(
        F.max_by("row", priority).alias("row")
    )
    return unique_rows.select("row.*").union(deduplicated.select("row.*"))


def _content_or_empty(content: Column | None) -> Column:
    return F.coalesce(F.col("text") if content is None else content, F.lit(""))


def _keep_priority(keep: KeepStrategy) -> Column:
    """Return a priority that is highest for the id to keep, and null (lowest) for a null id."""
    if keep not in ("first", "last"):
        raise ValueError("Expected to keep the first or the last of a group")
    return (F.col("doc_id") if keep == "last" else F.bitwise_not("doc_id")).alias(
        "seniority"
    )
