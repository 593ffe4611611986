"""Logistic regression on hashed word and character n-grams: features, training and calibration."""

import logging
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavebook.llm.columns import sanitized_text
from wavebook.llm.text_batches import (
    TextBatch,
    Units,
    apply_text_udf,
    iter_with_overlap,
    iter_text_batches,
)

logger = logging.getLogger("wavebook")

FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS
WORD_ORDERS = (1, 2)
CHARACTER_ORDERS = (2, 3, 4)
MAX_TRAINING_BYTES = 16 << 20

_HALF_BITS = FEATURE_BITS - 1
_EPOCHS = 30
_INITIAL_LEARNING_RATE = 4.0
_BYTES_TO_FILL_BUCKETS = N_FEATURES // 4
_WORDS_PER_BATCH = 1 << 16
_INTERCEPT_INDEX = N_FEATURES
# Every example updates the intercept, so it uses a lower learning rate than the weights.
_INTERCEPT_LEARNING_RATE_SCALE = 0.1
# Consecutive repeats of any word are also counted in this shared bucket.
_REPEATED_WORD_BUCKET = 0
# Multiplicative hashing constant: the odd number nearest to 2^32 divided by the golden ratio.
_MULTIPLIER = np.uint32(0x9E3779B9)


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in COO format, with one row per text and entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


class LinearModel(NamedTuple):
    """A linear model of the log odds that a text is high quality (the positive class)."""

    weights: np.ndarray
    intercept: float
    is_calibrated: bool = False

    def margins(self, batch: TextBatch) -> np.ndarray:
        rows, columns, values = extract_ngram_features(batch)
        return (
            np.bincount(rows, values * self.weights[columns], len(batch))
            + self.intercept
        )

    def probabilities(self, batch: TextBatch) -> np.ndarray:
        return sigmoid(self.margins(batch))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def extract_ngram_features(batch: TextBatch) -> SparseFeatures:
    """Extract hashed n-gram features for each text.

    Each value is the square root of its bucket's relative frequency, giving rows a unit L2 norm.
    Word and character n-grams each get half of the buckets and half of the total frequency.
    """
    word_hashes = np.zeros(len(batch.vocabulary), np.uint32)
    for start in range(0, len(word_hashes), _WORDS_PER_BATCH):
        vocab_chunk = batch.vocabulary[start : start + _WORDS_PER_BATCH].to_numpy(
            zero_copy_only=False
        )
        word_hashes[start : start + len(vocab_chunk)] = [
            *map(xxhash.xxh32_intdigest, vocab_chunk)
        ]

    def iter_section_keys() -> Iterator[list[np.ndarray]]:
        for (word_ids, text_indices), n_overlap in iter_with_overlap(
            batch.words.sections(), max(WORD_ORDERS) - 1
        ):
            words = Units(word_hashes[word_ids], 2 * text_indices.astype(np.uint32))
            repeat_owners = words.owners[1:][
                (np.diff(words.ids) == 0) & (np.diff(words.owners) == 0)
            ]
            yield [
                *_iter_ngram_keys(words, WORD_ORDERS, n_overlap),
                repeat_owners << _HALF_BITS | _REPEATED_WORD_BUCKET,
            ]
        for (code_points, text_indices), n_overlap in iter_with_overlap(
            batch.characters(), max(CHARACTER_ORDERS) - 1
        ):
            characters = Units(code_points, 2 * text_indices.astype(np.uint32) + 1)
            yield [*_iter_ngram_keys(characters, CHARACTER_ORDERS, n_overlap)]

    keys = np.zeros(0, np.uint32)
    counts = np.zeros(0, np.int64)
    for section_keys in iter_section_keys():
        keys, counts = _merge_sorted_counts(
            keys, counts, *np.unique(np.hstack(section_keys), return_counts=True)
        )
    group_ids = (keys >> _HALF_BITS).astype(np.intp)
    frequencies = counts / (2 * np.bincount(group_ids, counts))[group_ids]
    return SparseFeatures(
        group_ids // 2, (keys & (N_FEATURES - 1)).astype(np.int32), np.sqrt(frequencies)
    )


def _iter_ngram_keys(
    units: Units, orders: Sequence[int], n_overlap: int
) -> Iterator[np.ndarray]:
    """Yield the n-gram keys for each order, with the owner in the high bits and the bucket below.

    Skips n-grams that span texts, and those that end within the first ``n_overlap`` units, which
    were counted in the previous section.
    """
    hashes = np.zeros(len(units.ids), np.uint32)
    for order in range(1, max(orders) + 1):
        last_ids = units.ids[order - 1 :]
        last_owners = units.owners[order - 1 :]
        hashes = hashes[: len(last_ids)]
        hashes = ((hashes ^ hashes >> 15) + last_ids) * _MULTIPLIER
        if order in orders:
            is_valid = units.owners[: len(last_ids)] == last_owners
            is_valid[: max(n_overlap - order + 1, 0)] = False
            yield (last_owners << _HALF_BITS | hashes >> (32 - _HALF_BITS))[is_valid]


def _merge_sorted_counts(
    keys: np.ndarray,
    counts: np.ndarray,
    other_keys: np.ndarray,
    other_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Sum two sets of counts by key. Both are sorted, so a stable sort merges them in linear time."""
    keys = np.concatenate([keys, other_keys])
    counts = np.concatenate([counts, other_counts])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    if len(duplicate_indices := np.flatnonzero(keys[1:] == keys[:-1]) + 1):
        counts[duplicate_indices - 1] += counts[duplicate_indices]
        return np.delete(keys, duplicate_indices), np.delete(counts, duplicate_indices)
    return keys, counts


def sample_texts(docs: DataFrame, candidates: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` candidates by a hash of ``doc_id`` and join in their text.

    Only the sampled rows are broadcast, so no other text is shuffled.
    """
    sampled = candidates.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    return texts.groupBy(*candidates.columns).agg(F.max("text").alias("text"))


def fit(examples: DataFrame, max_bytes: int = MAX_TRAINING_BYTES) -> LinearModel:
    """Fit a model to a bounded sample with columns ``doc_id``, ``text`` and ``target``.

    ``target`` is the probability of the positive class. A single stochastic gradient descent run
    receives all examples sorted by id hash, so the model does not depend on tasks or partitioning.
    To bound memory, examples are included until their texts reach ``max_bytes``. Texts are never
    truncated, but each counts for at most the bytes needed to fill every bucket. With no examples,
    all weights are zero.
    """
    id_hash = F.xxhash64("doc_id")
    capped_size = F.least(
        F.octet_length(sanitized_text()), F.lit(_BYTES_TO_FILL_BUCKETS)
    )
    hashes, sizes = (
        np.array(sorted(examples.select(id_hash, capped_size).collect()), int)
        .reshape(-1, 2)
        .T
    )
    selected_hashes = hashes[np.cumsum(sizes) <= max_bytes]
    if not len(selected_hashes):
        return LinearModel(np.zeros(N_FEATURES), 0.0)
    [[weight_bytes]] = (
        examples.filter(id_hash <= int(selected_hashes[-1]))
        .repartition(1)
        .sortWithinPartitions(id_hash, "target")
        .select("target", sanitized_text().alias("text"))
        .mapInArrow(_run_gradient_descent, "weights binary")
        .collect()
    )
    weights = np.frombuffer(weight_bytes)
    return LinearModel(weights[:_INTERCEPT_INDEX], float(weights[_INTERCEPT_INDEX]))


def _iter_sparse_rows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the feature indices and values for each text."""
    for batch in iter_text_batches(texts):
        rows, columns, values = extract_ngram_features(batch)
        row_offsets = np.searchsorted(rows, np.arange(1, len(batch)))
        yield from zip(
            np.split(columns, row_offsets),
            np.split(values.astype(np.float32), row_offsets),
        )


def _run_gradient_descent(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    examples = [
        (target, *row)
        for batch in batches
        for target, row in zip(
            batch["target"].to_pylist(), _iter_sparse_rows(batch["text"])
        )
    ]
    weights = np.zeros(N_FEATURES + 1)
    rng = np.random.default_rng(0)
    for learning_rate in np.linspace(
        _INITIAL_LEARNING_RATE, 0, _EPOCHS, endpoint=False
    ):
        for index in rng.permutation(len(examples)):
            target, columns, values = examples[index]
            active_weights = weights.take(columns)
            update = learning_rate * (
                target - sigmoid(active_weights @ values + weights[_INTERCEPT_INDEX])
            )
            weights.put(columns, active_weights + update * values)
            weights[_INTERCEPT_INDEX] += _INTERCEPT_LEARNING_RATE_SCALE * update
    yield pa.record_batch({"weights": [weights.tobytes()]})


def calibrate(model: LinearModel, held_out: DataFrame) -> LinearModel:
    """Calibrate the model's probabilities with Platt scaling on a bounded held-out set.

    The set must contain both classes, and the model must rank positives higher. Otherwise a warning
    is logged and the model is returned unchanged, with ``is_calibrated`` still false.
    """
    margin = apply_text_udf(lambda batch: pa.array(model.margins(batch)), "double")
    margins, targets = (
        np.array(held_out.select(margin, "target").collect()).reshape(-1, 2).T
    )
    is_positive = targets >= 0.5
    if is_positive.any() and not is_positive.all() and np.ptp(margins):
        slope, offset = fit_platt_scaling(margins, is_positive)
        if slope > 0:
            return LinearModel(
                model.weights * slope, model.intercept * slope + offset, True
            )
    logger.warning(
        "Cannot calibrate on %d good and %d bad examples",
        is_positive.sum(),
        (~is_positive).sum(),
    )
    return model


def fit_platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and offset for Platt scaling (Platt, 1999).

    Label smoothing keeps both finite when the classes are separable.
    """
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])

    def loss(params: np.ndarray) -> float:
        log_odds = design_matrix @ params
        return np.sum(np.logaddexp(0, log_odds) - targets * log_odds)

    params = np.zeros(2)
    for _ in range(100):
        probabilities = sigmoid(design_matrix @ params)
        hessian = design_matrix.T * (
            probabilities * (1 - probabilities)
        ) @ design_matrix + 1e-12 * np.eye(2)
        step = np.linalg.solve(hessian, design_matrix.T @ (targets - probabilities))
        while loss(params + step) > loss(params):
            step /= 2
        params += step
        if np.abs(step).max() < 1e-9:
            break
    return float(params[0]), float(params[1])
