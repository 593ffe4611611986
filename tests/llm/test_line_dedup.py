"""Tests for cross-document line deduplication and its Bloom filters."""

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_prose,
    add_extra_columns,
)
from tests.support import assert_rows
from wavebook.llm import bloom
from wavebook.llm.line_dedup import drop_repeated_lines

FOOTER = "All rights reserved by the author"
LINE_IN_TWO_DOCS = "this line is in only two documents"
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *(
        (n, f"{generate_prose(n)}\n {FOOTER.upper()}\r\n\n{'é' * 19}\n{'é' * 20}")
        for n in range(10, 90)
    ),
    (90, f"{FOOTER}\n{FOOTER}"),
    (
        91,
        f"{LINE_IN_TWO_DOCS}\n{LINE_IN_TWO_DOCS}\n{LINE_IN_TWO_DOCS}\n{'É' * 20}\n {FOOTER}",
    ),
    (92, f"{LINE_IN_TWO_DOCS}\n{FOOTER}"),
    (92, f"{LINE_IN_TWO_DOCS}\n{FOOTER}"),
    (92, f"{FOOTER}\nanother text with the same id"),
    (93, "\n".join(f"{FOOTER}\nline number {n} of a long text" for n in range(30_000))),
    (94, f"{FOOTER}\n{FOOTER}\n"),
    (None, f"{FOOTER}\n{LINE_IN_TWO_DOCS}"),
]


def reference_line_dedup(rows, choose):
    def normalize_line(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r")
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)] |= {doc_id} - {None}
    keep_ids = {
        key: choose(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            x
            for x in lines
            if doc_id is None or keep_ids.get(normalize_line(x), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


@pytest.mark.parametrize(
    ("keep", "choose", "max_filter_bytes"), [("last", max, 1 << 20), ("first", min, 0)]
)
def test_matches_reference_regardless_of_filter_size(
    spark, tiny_batches, either_join, keep, choose, max_filter_bytes
):
    docs = add_extra_columns(
        create_documents_df(spark, ROWS), "n_lines", "version", "key", "_dropped"
    )
    result = drop_repeated_lines(docs, keep=keep, max_filter_bytes=max_filter_bytes)
    assert_rows(
        result.select("doc_id", "text", "n_lines", "n_dropped"),
        reference_line_dedup(ROWS, choose),
    )
    assert_extra_columns_preserved(result, "version", "key", "_dropped")


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.default_rng(6).integers(0, 2**64, 200_000, np.uint64)
    input_hashes = np.concatenate([hashes, hashes[:20_000]]).view(np.int64)
    df = spark.createDataFrame(pa.table({"hash": input_hashes}))
    default_filter = bloom.build_duplicate_filter(df)
    small_filter = bloom.build_duplicate_filter(df, max_bytes=4096)
    assert bloom.might_contain(default_filter, hashes[:20_000]).all()
    assert bloom.might_contain(default_filter, hashes[20_000:]).mean() < 0.02
    assert bloom.might_contain(small_filter, hashes[:20_000]).all()
    assert (
        small_filter.value[0].nbytes <= 4096
        and default_filter.value[0].nbytes <= 4 * 20_000
    )
