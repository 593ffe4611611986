"""Respondent-level models for risk scoring, answer imputation and segmentation."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavebook.functions.constants import literal_column
from wavebook.functions.numbers import category
from wavebook.functions.questionnaire import RESPONDENT_KEY, has_respondent_key
from wavebook.operators.regression import (
    cross_products,
    linear_predictor,
    symmetric_matrix,
)
from wavebook.workspace import checkpoint

MAX_PROFILE_FLAGS = 16

_KMEANS_RESTARTS = 50
_KMEANS_MAX_ITERATIONS = 100


def _feature_columns(features: Mapping[str, Column]) -> list[Column]:
    """Cast features to double and fill nulls with 0. Assumes they are centred on typical values."""
    return [
        F.coalesce(value.cast("double"), F.lit(0.0)).alias(name)
        for name, value in features.items()
    ]


def score_later_years(
    interviews: DataFrame,
    outcome: Column,
    features: Mapping[str, Column],
    first_scored_year: int,
) -> DataFrame:
    """Train a logistic regression on earlier years and predict ``risk`` for later records.

    Uses distinct records with a non-null 0/1 ``outcome``. Without training data, every risk is 0.5.
    """
    columns = _feature_columns(features)
    records = (
        interviews.select(
            "record_id", "survey_year", outcome.alias("outcome"), *columns
        )
        .filter("outcome IS NOT NULL")
        .distinct()
    )
    is_scored = F.col("survey_year") >= first_scored_year
    train_df = checkpoint(records.filter(~is_scored).select("outcome", *features))
    coefficients = [0.0]
    if not train_df.isEmpty():
        lr = LogisticRegression(
            labelCol="outcome", family="binomial", regParam=1e-4, tol=1e-5
        )
        model = lr.fit(
            train_df.withColumn("features", array_to_vector(F.array(*features)))
        )
        coefficients = np.nan_to_num([model.intercept, *model.coefficients.toArray()])
    risk = 1 / (1 + F.exp(-linear_predictor(["1", *features], coefficients)))
    return records.filter(is_scored).select("record_id", "outcome", risk.alias("risk"))


def impute_scale(
    interviews: DataFrame,
    variable: str,
    max_code: int,
    features: Mapping[str, Column],
    n_folds: int = 5,
) -> DataFrame:
    """Predict an answer on a scale from 1 to ``max_code`` for every distinct record.

    Returns the ``reported`` answer (null if not on the scale) and the ``predicted`` answer.
    Predictions come from out-of-fold ridge regressions, with all of a respondent's records in the
    same fold to prevent target leakage. Cross-products for all models are aggregated in one pass.
    """
    respondent_hash = F.when(has_respondent_key(), F.xxhash64(*RESPONDENT_KEY))
    fold = F.pmod(
        respondent_hash.otherwise(F.xxhash64("record_id")), F.lit(n_folds)
    ).alias("fold")
    reported = category(variable, 1, max_code).alias("reported")
    records = interviews.select(
        "record_id", reported, fold, *_feature_columns(features)
    )
    records = checkpoint(records.distinct())

    mid = (1 + max_code) / 2
    terms = ["1", *features]
    labelled = records.filter("reported IS NOT NULL").groupBy("fold")
    fold_sums = np.zeros((n_folds, len(terms) + 1, len(terms) + 1))
    for index, triangle in labelled.agg(
        cross_products([*terms, f"(reported - {mid}D)"])
    ).collect():
        fold_sums[index] = symmetric_matrix(triangle)
    scores = []
    for index in range(n_folds):
        train_sums = np.delete(fold_sums, index, axis=0).sum(axis=0)
        ridge_matrix = train_sums[:-1, :-1] + np.eye(len(terms))
        scores.append(
            linear_predictor(terms, np.linalg.solve(ridge_matrix, train_sums[:-1, -1]))
        )
    score = F.rint(mid + F.array(*scores)[F.col("fold")])
    predicted = F.greatest(F.least(score, F.lit(max_code)), F.lit(1)).cast("int")
    return records.select("record_id", "reported", predicted.alias("predicted"))


def segment_profiles(
    interviews: DataFrame, flags: Sequence[Column], n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each distinct record a ``profile`` of 0/1 flags and a 1-based k-means ``segment``.

    There are at most 2 ** len(flags) profiles, so k-means runs on the driver, weighting each by its
    record count. This is equivalent to clustering the records. Segment 1 has the fewest flags.
    """
    if len(flags) > MAX_PROFILE_FLAGS:
        raise ValueError(f"A profile can have at most {MAX_PROFILE_FLAGS} flags")
    profile = F.concat(*(F.when(flag, "1").otherwise("0") for flag in flags))
    records = checkpoint(
        interviews.select("record_id", profile.alias("profile")).distinct()
    )
    counts = dict(sorted(records.groupBy("profile").count().collect()))
    segments = range(1, len(counts) + 1)
    if len(counts) > n_segments:
        points = np.array([list(map(float, profile)) for profile in counts])
        segments = _weighted_k_means(
            points, np.array(list(counts.values())), n_segments, seed
        )
    lookup = literal_column(dict(zip(counts, segments)), "map<string, int>")
    return records.withColumn("segment", lookup[F.col("profile")])


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> list[int]:
    rng = np.random.default_rng(seed)

    def fit_with_random_init() -> tuple[float, list[int]]:
        centroids = points[
            rng.choice(len(points), k, replace=False, p=weights / weights.sum())
        ]
        labels = None
        for _ in range(_KMEANS_MAX_ITERATIONS):
            new_labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            if np.array_equal(new_labels, labels) or len(set(new_labels)) < k:
                break
            labels = new_labels
            member_weights = np.eye(k)[labels].T * weights
            centroids = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )
        inertia = weights @ ((points - centroids[labels]) ** 2).sum(axis=1)
        segment_ids = centroids.sum(axis=1).argsort().argsort() + 1
        return inertia, segment_ids[labels].tolist()

    return min(fit_with_random_init() for _ in range(_KMEANS_RESTARTS))[1]
