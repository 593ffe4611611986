"""Quality filtering with two base rules and a calibrated n-gram classifier trained on labels."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavebook.llm import ngram_model
from wavebook.llm.columns import expand_struct
from wavebook.llm.ngram_model import LinearModel
from wavebook.llm.text_batches import TextBatch, apply_text_udf, to_struct_array
from wavebook.llm.text_measures import TextMetrics, measure
from wavebook.workspace import checkpoint

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
KEEP_THRESHOLD = 0.5
MAX_TRAINING_ROWS = 6000

_CALIBRATION_FOLDS = 5
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_VERDICT_SCHEMA = (
    ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    + ", base_failed boolean, kept boolean, quality_probability double"
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_bytes: int = ngram_model.MAX_TRAINING_BYTES,
) -> LinearModel:
    """Train a classifier for ``quality`` (0 or 1) on up to ``max_training_rows`` labelled documents.

    A fifth of the sample is held out for calibration, split by text hash so that duplicates stay
    together. Documents that fail the base rules are excluded, as they are rejected regardless of
    the model. Null labels and labels without a matching document are ignored, and multiple labels
    for a document are averaged. With no labels, every text has probability 0.5.
    ``max_training_bytes`` limits the total size of the training texts. The model's
    ``is_calibrated`` flag reports whether calibration succeeded.
    """
    targets = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    base_failed = apply_text_udf(
        lambda batch: pa.array(_fails_base_rules(measure(batch))), "boolean"
    )
    examples = checkpoint(
        ngram_model.sample_texts(docs, targets, max_training_rows).filter(~base_failed)
    )
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    model = ngram_model.fit(examples.filter(~is_held_out), max_training_bytes)
    return ngram_model.calibrate(model, examples.filter(is_held_out))


def apply_quality_rules(
    docs: DataFrame, model: LinearModel, keep_threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Score the full text of each document in one pass, without a shuffle. Adds these columns:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words covered by 8-grams that occur more than once in the text;
    - ``base_failed``: fewer than 20 words, or over 30 percent of them in repeated 8-grams;
    - ``kept``: passes the base rules, and ``quality_probability`` is at least ``keep_threshold``.

    Rows are scored independently, regardless of id. A null or empty text has no words and fails.
    """

    def score_batch(batch: TextBatch) -> pa.StructArray:
        metrics = measure(batch)
        probability = model.probabilities(batch)
        base_failed = _fails_base_rules(metrics)
        return to_struct_array(
            **{name: getattr(metrics, name) for name in _COUNT_COLUMNS},
            base_failed=base_failed,
            kept=~base_failed & (probability >= keep_threshold),
            quality_probability=probability,
        )

    return expand_struct(docs, apply_text_udf(score_batch, _VERDICT_SCHEMA))


def drop_low_quality(
    docs: DataFrame, model: LinearModel, keep_threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return the rows kept by ``apply_quality_rules``, with the input columns unchanged."""
    packed = docs.select("text", F.struct("*").alias("row"))
    return (
        apply_quality_rules(packed, model, keep_threshold)
        .filter("kept")
        .select("row.*")
    )


def _fails_base_rules(metrics: TextMetrics) -> np.ndarray:
    is_repetitive = 100 * metrics.n_repeat_words > MAX_REPEAT_PERCENT * metrics.n_words
    return (metrics.n_words < MIN_WORDS) | is_repetitive
