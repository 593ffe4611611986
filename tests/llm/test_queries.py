"""Tests for the full-table queries and the corpus pipeline."""

import hashlib
import os

import duckdb
import numpy as np
import pytest
import tokenizers

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    generate_corrupted_text,
    generate_prose,
    add_extra_columns,
)
from tests.support import assert_rows, table_rows
from wavebook.llm import queries
from wavebook.llm.tables import SCHEMAS
from wavebook.llm.text_batches import LONG_TEXT_SETTINGS
from wavebook.session import empty_frame, local_frame
from wavebook.workspace import checkpoint

TOKEN_SCHEMA = (
    "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
)
EXPECTED_SCHEMAS = {
    queries.quality_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
    "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean, "
    "quality_probability double",
    queries.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
    queries.exact_copies: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, "
    "text_sha256 string",
    queries.balanced_shards: "doc_id bigint, size bigint, text_crc32 bigint, law string, "
    "shard int, slot bigint, grown_shard int",
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string, "
    "trust double, distrust double",
    queries.embedding_groups: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    queries.weakly_supervised_quality: "doc_id bigint, quality_score double, kept boolean, "
    "posterior double, flagged_by array<string>",
    queries.deduplicated_lines: "doc_id bigint, n_lines bigint, n_dropped bigint, "
    "kept_sha256 string",
    queries.secret_spans: "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, "
    "base_sha256 string, spans string",
    queries.mixture_schedule: "doc_id bigint, source string, target_weight double, block bigint, "
    "release bigint, deadline bigint, slot bigint, position bigint, kept boolean",
    queries.token_digests: TOKEN_SCHEMA,
    corpus_pipeline.run: f"{TOKEN_SCHEMA}, packed_ids binary, position bigint",
}


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, schema in SCHEMAS.items():
        empty_frame(spark, schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(spark, empty, query):
    result = query(spark, empty)
    assert ", ".join(map(" ".join, result.dtypes)) == EXPECTED_SCHEMAS[query]
    assert result.collect() == []


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.balanced_shards, queries.BALANCED_SHARDS_SQL),
        (queries.deduplicated_lines, queries.DEDUPLICATED_LINES_SQL),
        (queries.exact_copies, queries.EXACT_COPIES_SQL),
    ],
    ids=["shards", "lines", "copies"],
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
    expected = connection.sql(statement)
    assert_rows(query(spark, sample).select(expected.columns), expected.fetchall())


def test_token_digests_match_tokenizers_library(spark, sample):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    tokenizer = tokenizers.Tokenizer.from_file(path)
    expected = []
    for row in table_rows(sample, "documents"):
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        expected.append(
            (row["doc_id"], len(ids), sha256(np.array(ids, "<u4")), sha256(decoded))
        )
    assert_rows(queries.token_digests(spark, sample), expected)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    footer = "\nSubscribe to our weekly newsletter"
    texts = [
        (
            generate_corrupted_text(n)
            if n % 5 == 0
            else generate_prose(n) + footer * (n < 20)
        )
        for n in range(200)
    ]
    texts += [
        generate_prose(21).replace(" ", "  "),
        generate_prose(201, 50_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (n, text, None, "hot" if n % 4 else None, None) for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 5 > 0), None) for n in range(150)]
    local_frame(spark, labels, SCHEMAS["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    conflicting_columns = ["kept", "n_lines", "component_id", "position"]
    docs = add_extra_columns(
        local_frame(spark, [*rows, rows[4]], SCHEMAS["documents"]), *conflicting_columns
    )

    stage_outputs, columns = [], docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        assert_extra_columns_preserved(docs, *conflicting_columns)
        docs = checkpoint(stage(spark, docs, str(tmp_path)))
        stage_outputs.append({row.doc_id: row for row in docs.collect()})
    filtered, line_deduplicated, deduplicated, mixed, encoded = stage_outputs

    assert set(filtered) == {n for n in range(200) if n % 5} | {200, 201}
    assert [n for n, row in line_deduplicated.items() if footer in row.text] == [19]
    assert all(row.n_chars == len(row.text) for row in line_deduplicated.values())
    assert set(deduplicated) == set(filtered) - {200}
    sources = [row.source for row in mixed.values()]
    assert (
        sources.count(None) == 40 and abs(sources.count("hot") - (40 * 121) ** 0.5) < 2
    )
    assert {n: row.decoded_sha256 for n, row in encoded.items()} == {
        n: sha256(row.text.encode()) for n, row in mixed.items()
    }


def test_pipeline_tokenizes_one_intact_document_per_duplicate_group(spark, tmp_path):
    long_lines = "\n".join(f"{generate_prose(n, 30)}\nSee {n}." for n in range(4))
    mostly_short_lines = "\n".join(
        [generate_prose(9, 20), *(f"item {n} of {n * n}" for n in range(40))]
    )
    near_duplicates = [
        f"{generate_prose(10, 400)}\n{generate_prose(n, 30)}" for n in (11, 12, 13)
    ]
    with_footer = [
        f"{generate_prose(n)}\nSubscribe to our weekly newsletter" for n in (20, 21, 22)
    ]
    duplicates = [long_lines] * 5 + [mostly_short_lines] * 5 + [generate_prose(30)] * 3
    texts = duplicates + near_duplicates + with_footer
    rows = [(n, text, "en", "web", len(text)) for n, text in enumerate(texts)]
    for name, records in {"documents": rows, "labels": []}.items():
        local_frame(spark, records, SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    session = spark.newSession()
    encoded = corpus_pipeline.run(session, str(tmp_path)).select(
        "doc_id", "decoded_sha256"
    )
    expected = {n: texts[n] for n in (4, 9, 12, 15, 18)} | {
        16: generate_prose(20),
        17: generate_prose(21),
    }
    assert_rows(encoded, [(n, sha256(text.encode())) for n, text in expected.items()])
    assert all(session.conf.get(name, None) is None for name in LONG_TEXT_SETTINGS)
