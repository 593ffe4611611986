"""Tests for the quality rules and the weakly supervised quality classifier."""

import math
import re
import string
import tracemalloc
import unicodedata
from collections import Counter
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_corrupted_text,
    generate_prose,
    add_extra_columns,
)
from tests.support import assert_rows, get_physical_plan, table_rows
from wavebook.llm import queries, text_batches, text_measures
from wavebook.llm.ngram_model import (
    fit,
    extract_ngram_features,
    fit_platt_scaling,
    sigmoid,
)
from wavebook.llm.quality_rules import (
    apply_quality_rules,
    drop_low_quality,
    train_quality_model,
)
from wavebook.llm.tables import read_corpus_table
from wavebook.llm.text_batches import TextBatch
from wavebook.llm.text_measures import TextMetrics, measure
from wavebook.llm.weak_labels import (
    ABSTAIN,
    BAD,
    GOOD,
    LABELLING_FUNCTIONS,
    classify_quality,
    fit_label_model,
    train_weak_classifier,
)
from wavebook.session import local_frame

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
TRAINING_ROWS = [
    (n, generate_corrupted_text(n) if n % 5 == 0 else generate_prose(n))
    for n in range(300)
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 500),
    (None, generate_prose(1)),
    *TRAINING_ROWS[:3],
]
HOLDOUT_ROWS = [
    (n, generate_corrupted_text(n) if n % 5 == 0 else generate_prose(n))
    for n in range(1000, 1060)
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(["a ", "a ", "é# ", "\n", "\x0b", "😀", "a " * 7])).map(
        "".join
    ),
    min_size=1,
)


def reference_counts(text):
    def split_words(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    text = text or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def reference_features(text):
    """Return the feature value for each hash bucket, hashing one n-gram at a time."""

    def hash_ngrams(tokens, orders):
        for order in orders:
            for start in range(len(tokens) - order + 1):
                state = 0
                for token in tokens[start : start + order]:
                    state = ((state ^ state >> 15) + token) * 0x9E3779B9 % 2**32
                yield state >> 15

    word_hashes = [xxhash.xxh32_intdigest(word) for word in text.encode().split()]
    repeat_buckets = [
        0 for word_hash, next_hash in pairwise(word_hashes) if word_hash == next_hash
    ]
    feature_groups = [*hash_ngrams(word_hashes, (1, 2)), *repeat_buckets], [
        *hash_ngrams([*map(ord, text)], (2, 3, 4))
    ]
    return {
        group_index << 17 | bucket: math.sqrt(count / len(buckets) / 2)
        for group_index, buckets in enumerate(feature_groups)
        for bucket, count in Counter(buckets).items()
    }


def reference_score(model, text):
    features = reference_features(text or "").items()
    return 1 / (
        1 + math.exp(-model.intercept - sum(model.weights[n] * x for n, x in features))
    )


def reference_votes(text):
    """Yield each labelling function's vote, using text metrics computed in pure Python."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    categories = [
        unicodedata.category(c) if c < "\U00010000" else "So" for c in "".join(words)
    ]
    counts = (
        *reference_counts(text),
        sum(bool(line.strip(string.whitespace)) for line in text.split("\n")),
        len(set(words)),
        sum(word == next_word for word, next_word in pairwise(words)),
        sum(category[0] in "LM" for category in categories),
        categories.count("Lu"),
        sum(map(text.count, text_measures.SENTENCE_ENDS)),
        text.count("!"),
        sum(category[0] not in "LMN" for category in categories),
    )
    for labeller in LABELLING_FUNCTIONS:
        signals = [
            (check.signal(TextMetrics(*counts)), check) for check in labeller.checks
        ]
        is_good = all(value < check.good_below for value, check in signals)
        is_bad = any(value > check.bad_above for value, check in signals)
        yield BAD if is_bad else GOOD if is_good else ABSTAIN


def reference_posteriors(rows):
    """Compute label posteriors with expectation-maximisation, one document at a time."""
    posteriors = [0.5 ** votes.count(BAD) for votes in rows]
    for _ in range(500):
        joint = []
        for responsibilities in (
            posteriors,
            [1 - posterior for posterior in posteriors],
        ):
            vote_counts, total = Counter(), sum(responsibilities)
            for votes, responsibility in zip(rows, responsibilities):
                vote_counts.update(dict.fromkeys(enumerate(votes), responsibility))
            likelihoods = {
                vote: (count + 1) / (total + 3) for vote, count in vote_counts.items()
            }
            joint.append(
                [
                    (total + 1) * math.prod(map(likelihoods.get, enumerate(v)))
                    for v in rows
                ]
            )
        posteriors = [good / (good + bad) for good, bad in zip(*joint)]
    return posteriors


def labels_of(spark, rows):
    return local_frame(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 1), (1, None), (2, 1), (3, 7), (9999, 0)]
    labels = labels_of(
        spark, [(n, int(n % 5 > 0)) for n, _ in TRAINING_ROWS] + edge_case_labels
    )
    return train_quality_model(
        create_documents_df(spark, [*TRAINING_ROWS, *TRAINING_ROWS[:3], (None, None)]),
        labels,
    )


@pytest.fixture(scope="module")
def classifier(spark):
    return train_weak_classifier(
        create_documents_df(spark, TRAINING_ROWS + EDGE_CASE_ROWS),
        max_training_rows=250,
    )


@given(TEXTS_STRATEGY)
def test_counts_do_not_leak_between_texts_in_batch(texts):
    metrics = measure(TextBatch(pa.array(["skipped", *texts])[1:]))
    assert list(zip(*metrics[:5])) == [reference_counts(text) for text in texts]


@given(TEXTS_STRATEGY)
def test_features_are_independent_of_batching(texts):
    batched = extract_ngram_features(TextBatch(pa.array(texts)))
    single = extract_ngram_features(TextBatch(pa.array(texts[-1:])))
    is_last_text = batched.rows == len(texts) - 1
    assert np.array_equal(batched.columns[is_last_text], single.columns)
    assert np.allclose(batched.values[is_last_text], single.values)


@given(
    TEXTS_STRATEGY,
    st.integers(1, 40),
    st.sampled_from([text_measures._MULTIPLIER, np.uint64(1)]),
)
@settings(deadline=None)
def test_section_size_and_hash_collisions_do_not_affect_counts_or_features(
    texts, section_size, multiplier
):
    with patch.object(text_batches, "SECTION_SIZE", section_size):
        with patch.object(text_measures, "_MULTIPLIER", multiplier):
            metrics = measure(TextBatch(pa.array(texts)))
        rows, columns, values = extract_ngram_features(TextBatch(pa.array(texts)))
    assert list(zip(*metrics[:5])) == [reference_counts(text) for text in texts]
    for n, text in enumerate(texts):
        actual = dict(zip(columns[rows == n], values[rows == n]))
        assert actual == pytest.approx(reference_features(text))


def test_peak_memory_is_bounded_for_very_long_text():
    texts = pa.array([generate_prose(1, 100_000) * 25])
    tracemalloc.start()
    try:
        batch = TextBatch(texts)
        assert measure(batch).n_repeat_words[0] > 2_000_000 and len(
            extract_ngram_features(batch).rows
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 4 * texts.nbytes


def test_scores_match_reference(spark, model):
    rows = [*HOLDOUT_ROWS, *enumerate(EDGE_CASE_TEXTS)]
    scored = apply_quality_rules(create_documents_df(spark, rows), model)
    expected = [(doc_id, reference_score(model, text)) for doc_id, text in rows]
    assert model.is_calibrated
    assert_rows(scored.select("doc_id", "quality_probability"), expected)


def test_fit_is_independent_of_partitioning_and_respects_training_limit(spark):
    examples = create_documents_df(spark, TRAINING_ROWS).withColumn(
        "target", F.expr("double(doc_id % 5 > 0)")
    )
    weights = [
        fit(examples.repartition(n_partitions)).weights for n_partitions in (1, 7)
    ]
    assert np.array_equal(*weights)
    assert (
        0
        < np.count_nonzero(fit(examples, 2000).weights)
        < np.count_nonzero(weights[0]) / 4
    )


def test_counts_and_base_rules_on_edge_case_and_long_texts(spark, model):
    def build_text_with_repeat(n_other_words):
        return "a b c d e f g h i " * 2 + " ".join(
            f"w{n}" for n in range(n_other_words)
        )

    boundary_texts = [" ".join(map(str, range(n))) for n in (19, 20)] + [
        build_text_with_repeat(41),
        build_text_with_repeat(42),
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *boundary_texts, generate_prose(1, 100_000) * 2]),
        (None, "no id"),
        (3, "one"),
    ]
    expected = []
    for doc_id, text in rows:
        counts = reference_counts(text)
        expected.append(
            (doc_id, *counts, counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        )
    assert [row[-1] for row in expected[len(EDGE_CASE_TEXTS) :][:4]] == [
        True,
        False,
        True,
        False,
    ]
    result = apply_quality_rules(create_documents_df(spark, rows), model)
    assert_rows(result.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected)
    assert result.where("base_failed AND kept").isEmpty()


def test_rules_drop_unseen_low_quality_docs_and_preserve_columns(spark, model):
    docs = add_extra_columns(
        create_documents_df(spark, HOLDOUT_ROWS), "kept", "n_words"
    )
    filtered = drop_low_quality(docs, model)
    assert get_physical_plan(filtered).count("ArrowEvalPython") == 1
    assert filtered.columns == docs.columns
    assert_rows(filtered.select("doc_id"), [(n,) for n, _ in HOLDOUT_ROWS if n % 5])
    assert_extra_columns_preserved(filtered, "kept", "n_words")
    assert_extra_columns_preserved(apply_quality_rules(docs, model))


def test_only_base_rules_apply_without_labels(spark, caplog):
    docs = create_documents_df(
        spark, [(1, generate_corrupted_text(0)), (2, "too short")]
    )
    untrained_model = train_quality_model(docs, labels_of(spark, []))
    assert not untrained_model.is_calibrated and "Cannot calibrate" in caplog.text
    result = apply_quality_rules(docs, untrained_model).select(
        "doc_id", "kept", "quality_probability"
    )
    assert_rows(result, [(1, True, 0.5), (2, False, 0.5)])


def test_rules_are_accurate_and_calibrated_on_held_out_labels(spark, sample):
    docs, labels = (
        read_corpus_table(spark, sample, name) for name in ("documents", "labels")
    )
    trained_model = train_quality_model(docs, labels.where("doc_id % 3 > 0"))
    scored = apply_quality_rules(docs, trained_model).join(
        labels.where("doc_id % 3 = 0"), "doc_id"
    )
    rows = scored.where("NOT base_failed").toPandas()
    assert (rows.kept == rows.quality).mean() > 0.97
    assert ((rows.quality_probability - rows.quality) ** 2).mean() < 0.02


def test_platt_scaling_recovers_known_parameters():
    rng = np.random.default_rng(1)
    margins = rng.normal(0, 3, 50_000)
    is_good = rng.random(len(margins)) < sigmoid(0.5 * margins - 1)
    assert fit_platt_scaling(margins, is_good) == pytest.approx((0.5, -1), abs=0.03)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(2)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    is_good = rng.random((40_000, 1)) < 0.7
    votes = np.where((rng.random((len(is_good), 5)) < accuracies) == is_good, GOOD, BAD)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)
    assert label_model.accuracies() == pytest.approx(accuracies, abs=0.02)


def test_weak_classifier_on_unseen_and_edge_case_rows(spark, classifier):
    edge_cases = [
        (1, None, False),
        (2, "", False),
        (3, generate_prose(3, 100_000), True),
        (None, generate_prose(4), True),
    ]
    rows = [
        (n, text, n % 5 > 0) for n, text in HOLDOUT_ROWS + HOLDOUT_ROWS[:2]
    ] + edge_cases
    docs = add_extra_columns(
        create_documents_df(spark, [row[:2] for row in rows]),
        "kept",
        "pattern",
        "target",
    )
    result = classify_quality(docs, classifier)
    assert_rows(result.select("doc_id", "kept"), [(n, kept) for n, _, kept in rows])
    assert_extra_columns_preserved(result, "pattern", "target")
    assert "spam" in result.where("doc_id = 1005").first().flagged_by


def test_weak_classifier_matches_reference(spark, classifier):
    rows = TRAINING_ROWS + EDGE_CASE_ROWS
    votes = [[*reference_votes(text or "")] for _, text in rows]
    result = classify_quality(
        create_documents_df(spark, enumerate(text for _, text in rows)), classifier
    )
    for row, row_votes, posterior in zip(
        sorted(result.collect()), votes, reference_posteriors(votes)
    ):
        assert row.flagged_by == [
            name
            for (name, _), vote in zip(LABELLING_FUNCTIONS, row_votes)
            if vote == BAD
        ]
        assert row.posterior == pytest.approx(posterior, abs=1e-6)
        assert row.quality_score == pytest.approx(
            reference_score(classifier.scorer, row.text)
        )


def test_weak_classifier_agrees_with_ground_truth_labels(spark, sample):
    predictions = dict(
        queries.weakly_supervised_quality(spark, sample)
        .select("doc_id", "kept")
        .collect()
    )
    labels = table_rows(sample, "labels")
    for quality in (0, 1):
        matches = [
            predictions[row["doc_id"]] == quality
            for row in labels
            if row["quality"] == quality
        ]
        assert np.mean(matches) > 0.95
