"""A weakly supervised quality classifier, trained from noisy heuristics instead of labelled data.

Overlapping labelling functions vote on every document. Expectation-maximisation (Dawid and Skene,
1979) estimates their reliability from their agreement, and the resulting posterior labels train a
hashed linear scorer, which also detects low-quality text on which the labelling functions abstain.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavebook.llm import ngram_model
from wavebook.llm.columns import expand_struct
from wavebook.llm.ngram_model import LinearModel, sigmoid
from wavebook.llm.text_batches import TextBatch, apply_text_udf, to_struct_array
from wavebook.llm.text_measures import TextMetrics, measure
from wavebook.session import local_frame
from wavebook.workspace import checkpoint

BAD, ABSTAIN, GOOD = VOTES = (0, 1, 2)
MIN_QUALITY_SCORE = 0.5
MAX_TRAINING_ROWS = 6000
MAX_LABELLING_FUNCTIONS = 12

_MAX_ITERATIONS = 500
_POSTERIOR_DIGITS = 2


class QualityCheck(NamedTuple):
    """A signal of low quality, with thresholds for clearly good and clearly bad text."""

    signal: Callable[[TextMetrics], np.ndarray]
    good_below: float
    bad_above: float


class LabellingFunction(NamedTuple):
    """Votes bad if any check is clearly bad, good if all are clearly good, and otherwise abstains."""

    name: str
    checks: Sequence[QualityCheck]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning NaN (no vote) where the denominator is not positive."""
    return numerator / np.where(denominator > 0, denominator, np.nan)


_SHORT_TEXT_CHECK = QualityCheck(lambda m: 1 / (m.n_words + 1), 1 / 50, 1 / 10)
_SYMBOL_CHECK = QualityCheck(lambda m: _safe_ratio(m.n_symbols, m.n_words), 0.02, 0.1)
_PUNCTUATION_CHECK = QualityCheck(
    lambda m: _safe_ratio(m.n_punctuation, m.n_words), 0.3, 0.45
)
_NON_LETTER_CHECK = QualityCheck(
    lambda m: 1 - _safe_ratio(m.n_letters, m.word_chars), 0.08, 0.12
)
_UPPERCASE_CHECK = QualityCheck(
    lambda m: _safe_ratio(m.n_capitals, m.n_letters), 0.15, 0.4
)
_EXCLAMATION_CHECK = QualityCheck(
    lambda m: _safe_ratio(m.n_exclamations, m.n_words), 0.02, 0.2
)
_SENTENCE_LENGTH_CHECK = QualityCheck(
    lambda m: _safe_ratio(m.n_words, m.n_sentence_ends + 1), 40, 100
)
_REPEATED_LINE_CHECK = QualityCheck(
    lambda m: _safe_ratio(m.n_dup_lines, m.n_lines), 0.1, 0.3
)
_REPEATED_PHRASE_CHECK = QualityCheck(
    lambda m: _safe_ratio(m.n_repeat_words, m.n_words), 0.1, 0.5
)
_REPEATED_WORD_CHECK = QualityCheck(
    lambda m: _safe_ratio(m.n_stutters, m.n_words), 0.05, 0.2
)
# The vocabulary of prose grows at least as the square root of its length.
_LEXICAL_DIVERSITY_CHECK = QualityCheck(
    lambda m: _safe_ratio(np.sqrt(m.n_words), m.n_distinct_words), 0.25, 0.5
)

# Labelling functions should detect the same defects through different signals. If each covered only
# one, their votes would look like disagreement, and all but the most common would pass as good.
LABELLING_FUNCTIONS = (
    LabellingFunction("spam", [_SYMBOL_CHECK, _UPPERCASE_CHECK, _REPEATED_WORD_CHECK]),
    LabellingFunction("noise", [_PUNCTUATION_CHECK, _REPEATED_PHRASE_CHECK]),
    LabellingFunction("content", [_NON_LETTER_CHECK, _LEXICAL_DIVERSITY_CHECK]),
    LabellingFunction(
        "sentences", [_EXCLAMATION_CHECK, _SENTENCE_LENGTH_CHECK, _REPEATED_LINE_CHECK]
    ),
    LabellingFunction("length", [_SHORT_TEXT_CHECK]),
)


class LabelModel(NamedTuple):
    """The prior for the good class and each labeller's class-conditional vote probabilities."""

    good_share: float
    votes_if_good: np.ndarray
    votes_if_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        log_ratios = np.log(self.votes_if_good / self.votes_if_bad)
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds + log_ratios[np.arange(len(log_ratios)), votes].sum(axis=1)
        )

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        good = self.good_share * self.votes_if_good
        bad = (1 - self.good_share) * self.votes_if_bad
        correct = good[:, GOOD] + bad[:, BAD]
        incorrect = good[:, BAD] + bad[:, GOOD]
        return correct / (correct + incorrect)


class WeakClassifier(NamedTuple):
    """The labelling functions, their fitted label model, and the scorer trained on its labels."""

    labellers: Sequence[LabellingFunction]
    label_model: LabelModel
    scorer: LinearModel


def apply_labelling_functions(
    batch: TextBatch, labellers: Sequence[LabellingFunction]
) -> np.ndarray:
    """Return a vote matrix with one row per text and one column per labelling function."""
    metrics = measure(batch)
    votes = np.full((len(batch), len(labellers)), ABSTAIN, np.int8)
    for column, labeller in enumerate(labellers):
        signals, good_below, bad_above = zip(*labeller.checks)
        values = np.column_stack([signal(metrics) for signal in signals])
        votes[(values < good_below).all(axis=1), column] = GOOD
        votes[(values > bad_above).any(axis=1), column] = BAD
    return votes


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit a label model by expectation-maximisation over distinct vote patterns and their counts.

    The initial posterior halves with every bad vote, which also determines which class is the good
    one. Add-one smoothing keeps any single vote from being conclusive.
    """
    one_hot_votes = votes[:, :, None] == np.array(VOTES)

    def estimate_vote_probs(class_counts: np.ndarray) -> np.ndarray:
        vote_counts = np.einsum("r,rlv->lv", class_counts, one_hot_votes) + 1
        return vote_counts / vote_counts.sum(axis=1, keepdims=True)

    posterior = 0.5 ** (votes == BAD).sum(axis=1)
    for _ in range(_MAX_ITERATIONS):
        good_counts = counts * posterior
        good_share = (good_counts.sum() + 1) / (counts.sum() + 2)
        model = LabelModel(
            good_share,
            estimate_vote_probs(good_counts),
            estimate_vote_probs(counts - good_counts),
        )
        posterior, previous_posterior = model.posterior(votes), posterior
        if np.allclose(posterior, previous_posterior, rtol=0, atol=1e-9):
            break
    return model


def train_weak_classifier(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_bytes: int = ngram_model.MAX_TRAINING_BYTES,
) -> WeakClassifier:
    """Fit the label model on all documents and the scorer on at most ``max_training_rows``.

    Only one count per vote pattern is collected to the driver, at most ``3 ** len(labellers)`` rows.
    Duplicate rows each count; rows without an id contribute votes but are not sampled.
    ``max_training_bytes`` limits the size of the sampled text.
    """
    if not 0 < len(labellers) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"Expected 1 to {MAX_LABELLING_FUNCTIONS} labellers")
    shape = (len(VOTES),) * len(labellers)

    def encode_votes(batch: TextBatch) -> pa.Array:
        return pa.array(
            np.ravel_multi_index(apply_labelling_functions(batch, labellers).T, shape)
        )

    doc_patterns = checkpoint(
        docs.select("doc_id", apply_text_udf(encode_votes, "long").alias("pattern"))
    )
    pattern_counts = doc_patterns.groupBy("pattern").count()
    patterns, counts = (
        np.array(sorted(pattern_counts.collect()), np.int64).reshape(-1, 2).T
    )
    votes = np.column_stack(np.unravel_index(patterns, shape))
    label_model = fit_label_model(votes, counts)

    posteriors = zip(patterns, label_model.posterior(votes).round(_POSTERIOR_DIGITS))
    pattern_targets = local_frame(
        docs.sparkSession, [*posteriors], "pattern long, target double"
    )
    labelled = doc_patterns.join(F.broadcast(pattern_targets), "pattern").dropna()
    targets = labelled.groupBy("doc_id").agg(F.avg("target").alias("target"))
    examples = checkpoint(ngram_model.sample_texts(docs, targets, max_training_rows))
    return WeakClassifier(
        labellers, label_model, ngram_model.fit(examples, max_training_bytes)
    )


def classify_quality(
    docs: DataFrame, classifier: WeakClassifier, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Score the full text of every document in one pass without a shuffle.

    Adds the scorer's ``quality_score`` and ``kept`` (the text has a word and scores at least
    ``min_score``). For auditing, also adds the label model's ``posterior`` and ``flagged_by``, the
    labellers that voted bad. Rows are scored independently, regardless of id. Null or empty text is
    never kept.
    """
    names = pa.array([labeller.name for labeller in classifier.labellers])

    def classify_batch(batch: TextBatch) -> pa.StructArray:
        votes = apply_labelling_functions(batch, classifier.labellers)
        score = classifier.scorer.probabilities(batch)
        row_indices, labeller_indices = np.nonzero(votes == BAD)
        offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1)).astype(
            np.int32
        )
        return to_struct_array(
            quality_score=score,
            kept=(batch.count(batch.words.owners) > 0) & (score >= min_score),
            posterior=classifier.label_model.posterior(votes),
            flagged_by=pa.ListArray.from_arrays(offsets, names.take(labeller_indices)),
        )

    result_schema = (
        "quality_score double, kept boolean, posterior double, flagged_by array<string>"
    )
    return expand_struct(docs, apply_text_udf(classify_batch, result_schema))
