"""BPE encoding and decoding, compared with the tokenizers library."""

import os

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_prose,
    add_extra_columns,
)
from tests.support import assert_rows
from wavebook.llm import bpe
from wavebook.llm.queries import VOCABULARY_FILE
from wavebook.session import local_frame

TEXT_FRAGMENTS = [
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "aaa",
    " the",
    "12",
    "<|endoftext|>",
    "<|",
    "=" * 33,
    "࢏",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@pytest.fixture(scope="module")
def tokenizer(path):
    return bpe.load_tokenizer(path)


@pytest.fixture(scope="module")
def library(path):
    return tokenizers.Tokenizer.from_file(path)


def reference_token_ids(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
def test_encoding_matches_reference_and_round_trips(tokenizer, library, texts):
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == [reference_token_ids(library, text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == texts


def test_character_classes_match_reference_in_first_two_unicode_planes(
    tokenizer, library
):
    text = "".join(
        f"{chr(codepoint)}'s"
        for codepoint in range(0x20000)
        if not 0xD800 <= codepoint < 0xE000
    )
    assert tokenizer.encode(pa.array([text]))[0].as_py() == reference_token_ids(
        library, text
    )


def test_edge_case_and_long_texts_round_trip(spark, tokenizer, library):
    long_texts = [
        generate_prose(1, 400_000),
        "a" * 20_001,
        " " * 5000 + "x",
        generate_prose(2, 3000).replace(" ", ""),
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS + long_texts), (None, "no id"), (3, "one")]
    docs = add_extra_columns(
        create_documents_df(spark, rows), "token_ids", "decoded_text"
    )
    result = bpe.decode_documents(bpe.encode_documents(docs, tokenizer), tokenizer)
    expected = [
        (doc_id, reference_token_ids(library, text), text or "")
        for doc_id, text in rows
    ]
    assert_rows(result.select("doc_id", "token_ids", "decoded_text"), expected)
    assert_extra_columns_preserved(
        bpe.encode_and_decode(docs.filter("doc_id < 5"), tokenizer), "token_ids"
    )


def test_decoding_malformed_and_unknown_ids_matches_reference(
    spark, tokenizer, library
):
    id_sequences = [[], [127], [64, 158, 222, 64], [50256, 64], [64, 99_999, 65]]
    expected = [
        (library.decode(ids, skip_special_tokens=False),) for ids in id_sequences
    ]
    rows = [(ids,) for ids in [*id_sequences, None, [None, -1, 64]]]
    decoded_df = bpe.decode_documents(
        local_frame(spark, rows, "token_ids array<int>"), tokenizer
    )
    assert_rows(decoded_df.select("decoded_text"), [*expected, ("",), ("a",)])


def test_rejects_unsupported_vocabulary_type(tmp_path):
    (tmp_path / "other.json").write_text('{"model": {"type": "WordPiece"}}')
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(f"{tmp_path}/other.json")
