"""Queries that run each corpus operator on a full table, given a Spark session and a data folder.

Results contain counts and digests instead of text, so that runs can be compared cheaply.
"""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavebook.llm import bpe
from wavebook.llm.columns import join_lookup_table, sanitized_text
from wavebook.llm.embedding_dedup import find_embedding_duplicates
from wavebook.llm.exact_dedup import find_exact_duplicates
from wavebook.llm.line_dedup import drop_repeated_lines
from wavebook.llm.mixing import schedule_mixture
from wavebook.llm.quality_rules import apply_quality_rules, train_quality_model
from wavebook.llm.secret_scan import STRONG_KINDS, find_secrets, aggregate_spans
from wavebook.llm.sharding import assign_shards, text_size
from wavebook.llm.simhash import simhash_components
from wavebook.llm.tables import read_corpus_table
from wavebook.llm.url_filters import ALLOW, BLOCK, UrlRule, classify_urls
from wavebook.llm.weak_labels import classify_quality, train_weak_classifier

N_SHARDS = 16
VOCABULARY_FILE = "byte_bpe_50k.json"
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

# DuckDB reference query for balanced_shards.
BALANCED_SHARDS_SQL = """
WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents),
placed AS (
    SELECT *, (2 * sum(size) OVER (ORDER BY doc_id) - size) * 16 // (2 * sum(size) OVER ()) AS shard
    FROM sized
)
SELECT doc_id, size, shard::INT AS shard,
    row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot
FROM placed
"""

# DuckDB reference query for deduplicated_lines.
DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
),
shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
),
judged AS (
    SELECT *, coalesce(doc_id != keeper, false) AS dropped FROM keyed LEFT JOIN shared USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""

# DuckDB reference query for exact_copies.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Train the quality model on the labels and return each document's metrics and filter result."""
    docs = _read_texts(spark, folder)
    model = train_quality_model(docs, read_corpus_table(spark, folder, "labels"))
    return apply_quality_rules(docs, model).drop("text")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return simhash_components(_read_texts(spark, folder)).withColumn(
        "fingerprint", hex_fingerprint
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in each as kept."""
    return find_exact_duplicates(_read_texts(spark, folder), keep="last")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size and add a checksum of each text.

    Adding a shard moves every byte-based boundary, so ``grown_shard`` is always null.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    doc_sizes = _read_texts(spark, folder).select(
        "doc_id", text_size().alias("size"), checksum
    )
    sharded = assign_shards(
        doc_sizes.withColumn("law", F.lit("bytes")), N_SHARDS, F.col("size")
    )
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to its host's trust and distrust scores."""
    return classify_urls(read_corpus_table(spark, folder, "pages"), URL_RULES).drop(
        "url", "html"
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links (cosine similarity >= 0.9), group and representative flag."""
    return find_embedding_duplicates(read_corpus_table(spark, folder, "embeddings"))


def weakly_supervised_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score and classify each document with a model trained on heuristics instead of labels."""
    docs = _read_texts(spark, folder)
    return classify_quality(docs, train_weak_classifier(docs)).drop("text")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's strong findings, plus all its spans."""
    docs = _read_texts(spark, folder)
    counts = {f"n_{kind}": F.count_if(F.col("kind") == kind) for kind in STRONG_KINDS}
    aggregations = counts | {
        "strong": aggregate_spans(F.col("strong")),
        "spans": aggregate_spans(F.lit(True)),
    }
    findings_by_doc = find_secrets(docs).groupBy("doc_id")
    summary = findings_by_doc.agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return join_lookup_table(
        docs.select("doc_id"), summary, {"doc_id": F.col("doc_id")}
    ).select(
        "doc_id",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in counts),
        F.sha2(F.coalesce("strong", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines across documents and return line counts and a digest of the remaining text.

    A shared line is kept only in the last document that contains it.
    """
    deduplicated = drop_repeated_lines(_read_texts(spark, folder), keep="last")
    digest = F.sha2(sanitized_text(), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def mixture_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's mixture position, weighting sources by the square root of their size."""
    return schedule_mixture(read_corpus_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize_documents(_read_texts(spark, folder)).drop("packed_ids")


def tokenize_documents(
    docs: DataFrame, tokenizer_folder: str | None = None, carried: Sequence[str] = ()
) -> DataFrame:
    """Tokenize documents, returning the ``token_digests`` columns and the packed token ids.

    Columns listed in ``carried`` are passed through. ``tokenizer_folder`` defaults to the
    ``TOKENIZER_DIR`` environment variable.
    """
    path = f"{tokenizer_folder or os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}"
    texts = docs.select("doc_id", "text", *carried)
    return bpe.encode_and_decode(texts, bpe.load_tokenizer(path)).select(
        "doc_id",
        F.expr("octet_length(packed_ids) DIV 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
        "packed_ids",
        *carried,
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select("doc_id", "text")
