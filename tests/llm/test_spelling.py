"""Test spelling variant grouping against a brute-force reference, using synthetic misspellings."""

import random
import re
import string
from collections import Counter
from itertools import product

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, add_extra_columns
from tests.support import assert_rows
from wavebook.llm import spelling
from wavebook.llm.spelling import (
    group_variants,
    find_one_edit_pairs,
    extract_word_occurrences,
)
from wavebook.session import local_frame
from wavebook.workspace import checkpoint

ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_words(text):
    return re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(ASCII_LOWER_TABLE))


def generate_edits(word, alphabet):
    for position in range(len(word) + 1):
        prefix, suffix = word[:position], word[position:]
        yield prefix + suffix[1:]
        for letter in alphabet:
            yield from (prefix + letter + suffix, prefix + letter + suffix[1:])


def reference_variants(occurrences, min_length=5, min_count=3):
    all_counts = Counter(occurrences).items()
    counts = {
        word: n for word, n in all_counts if len(word) >= min_length and n >= min_count
    }
    alphabet = set("".join(counts))
    neighbors = {}
    forms = {}
    for word in counts:
        neighbors[word] = {
            edit for edit in generate_edits(word, alphabet) if edit in counts
        } - {word}
        best = min(
            neighbors[word], key=lambda other: (-counts[other], other), default=word
        )
        if counts[best] >= 2 * counts[word]:
            forms[word] = best
    for word, n in counts.items():
        root, form = word, forms.get(word)
        while root in forms:
            root = forms[root]
        yield word, form, root, n, len(neighbors[word]), counts.get(form)


def create_occurrences_df(spark, words):
    return local_frame(spark, [(word,) for word in words], "word string").repartition(3)


@pytest.mark.parametrize("max_bucket_rows", [3, 10_000])
def test_dense_vocabulary_matches_brute_force(spark, max_bucket_rows):
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(900)]
    words = [word for word in vocabulary for _ in range(2 ** rng.randint(0, 4))]
    result_df = group_variants(
        create_occurrences_df(spark, [*words, None]), 1, 2, 2, max_bucket_rows
    )
    assert_rows(result_df, reference_variants(words, 1, 2))


def test_group_variants_handles_chains_ties_and_thresholds(spark):
    chain_counts = {"b" * n + "a" * (9 - n): 3 * 2**n for n in range(8)}
    edge_case_counts = {
        "stone": 3,
        "stoné": 6,
        "stony": 6,
        "light": 3,
        "might": 5,
        "sight": 2,
        "ligh": 50,
    }
    words = [*Counter(chain_counts | edge_case_counts).elements()]
    result_df = group_variants(create_occurrences_df(spark, words))
    assert_rows(result_df, reference_variants(words))
    rows_by_word = {row.word: row[1:] for row in result_df.collect()}
    assert rows_by_word["aaaaaaaaa"] == ("baaaaaaaa", "bbbbbbbaa", 3, 1, 6)
    assert rows_by_word["stone"] == ("stony", "stony", 3, 2, 6)
    assert rows_by_word["light"] == (None, "light", 3, 1, None)


def test_handles_edge_case_and_very_long_texts(spark):
    long_word = "ab" * 5000
    texts = [
        *EDGE_CASE_TEXTS,
        "École ÉCOLE école, écoles×2 " * 9000,
        f"{long_word} {long_word}c {long_word}c",
    ] * 3
    docs_df = add_extra_columns(
        create_documents_df(spark, [(None, "Words"), *enumerate(texts)]),
        "word",
        "piece",
        "n",
    )
    words = [word for text in ["Words", *texts] for word in reference_words(text)]
    assert_rows(
        group_variants(extract_word_occurrences(docs_df)), reference_variants(words)
    )
    assert (
        group_variants(
            extract_word_occurrences(create_documents_df(spark, []))
        ).collect()
        == []
    )


def test_bucket_size_is_bounded_for_words_with_shared_prefix(spark, monkeypatch):
    checkpoints = []

    def checkpoint_spy(df):
        checkpoints.append(checkpoint(df))
        return checkpoints[-1]

    monkeypatch.setattr(spelling, "checkpoint", checkpoint_spy)
    words = [("inter" + "".join(suffix), 1) for suffix in product("abcde", repeat=5)]
    pairs_df = find_one_edit_pairs(
        local_frame(spark, words, "word string, n long"), max_bucket_rows=64
    )
    assert pairs_df.count() == len(words) * 5 * 4 // 2
    for signatures_df in checkpoints:
        bucket_sizes_df = (
            signatures_df.filter("NOT is_crowded").groupBy("bucket").count()
        )
        assert bucket_sizes_df.filter("count > 64").isEmpty()


def test_long_words_match_brute_force_at_any_edit_position(spark):
    rng, vocabulary = random.Random(11), set()
    for length in (63, 64, 65, 127, 128, 129):
        word = "".join(rng.choices("abé", k=length))
        variants = sorted(set(generate_edits(word, "abé")))
        vocabulary |= {word, word[1:], word[:-1], f"{word}é", *rng.sample(variants, 25)}
    words = [
        word for word in sorted(vocabulary) for _ in range(3 * 2 ** rng.randint(0, 2))
    ]
    assert_rows(
        group_variants(create_occurrences_df(spark, words)), reference_variants(words)
    )


def test_handles_500k_character_words(spark):
    word = "".join(random.Random(5).choices("acgt", k=500_000))
    one_edit = word[:123_456] + word[123_457:]
    two_edits = f"xx{word[2:]}"
    docs_df = create_documents_df(
        spark, [*enumerate([word] * 6 + [one_edit] * 3 + [two_edits] * 3)]
    )
    result_df = group_variants(extract_word_occurrences(docs_df))
    expected = [(500_000, None, 6, 1), (499_999, 500_000, 3, 1), (500_000, None, 3, 0)]
    assert_rows(
        result_df.selectExpr("length(word)", "length(form)", "n", "n_near"), expected
    )
