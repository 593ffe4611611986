"""Weighted regressions, solved from small cross-product matrices aggregated in Spark."""

import logging
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavebook.functions.numbers import snap_to_zero
from wavebook.operators.estimates import with_weight
from wavebook.session import local_frame
from wavebook.workspace import checkpoint

logger = logging.getLogger("wavebook")

INTERCEPT = "intercept"

_MAX_ITERATIONS = 50
_STEP_TOLERANCE = 1e-7
_RANK_TOLERANCE = 1e-11


def cross_products(terms: Sequence[str], weight: str = "1D") -> Column:
    """Return an aggregate for the upper triangle of the terms' weighted cross-product matrix."""
    sums = (
        f"sum({weight} * {a} * {b})" for a, b in combinations_with_replacement(terms, 2)
    )
    return F.expr(f"array({', '.join(sums)})")


def symmetric_matrix(triangle: Sequence[float]) -> np.ndarray:
    """Expand a :func:`cross_products` result into the full symmetric matrix."""
    size = int((2 * len(triangle)) ** 0.5)
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = triangle
    return upper + np.triu(upper, 1).T


def linear_predictor(terms: Sequence[str], coefficients: Sequence[float]) -> Column:
    """Return the dot product of the terms and their coefficients."""
    return F.expr(
        " + ".join(f"{coef}D * {term}" for term, coef in zip(terms, coefficients))
    )


def _complete_cases(
    df: DataFrame,
    outcome: Column,
    terms: Mapping[str, Column],
    weight: Column | None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    exprs = {**terms, "outcome": outcome}
    cols = (expr.cast("double").alias(name) for name, expr in exprs.items())
    return (
        with_weight(df, weight)
        .select(*group_cols, *cols, "weight")
        .dropna(subset=list(exprs))
    )


def fit_linear_by_group(
    df: DataFrame,
    outcome: Column,
    terms: Mapping[str, Column],
    group_cols: Sequence[str],
    min_rows: int = 30,
    weight: Column | None = None,
) -> DataFrame:
    """Fit weighted least squares in one pass for groups with at least ``min_rows`` complete rows.

    Returns a ``coefficient`` per group and ``term``, null if the group has no unique solution.
    """

    @F.pandas_udf("array<double>")
    def solve(design: pd.Series, weighted: pd.Series) -> pd.Series:
        return pd.Series(map(_solve_least_squares, design, weighted), dtype=object)

    sums = (
        _complete_cases(df, outcome, terms, weight, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS n_rows"),
            cross_products(["1", *terms]).alias("design"),
            cross_products(["1", *terms, "outcome"], "weight").alias("weighted"),
        )
    )
    fits = sums.where(F.col("n_rows") >= min_rows).withColumn(
        "fit", solve("design", "weighted")
    )
    exploded = fits.select(
        "*", F.posexplode(F.lit([INTERCEPT, *terms])).alias("pos", "term")
    )
    coefficient = snap_to_zero(F.expr("fit[pos]")).alias("coefficient")
    return exploded.select(*group_cols, "term", coefficient, "n_rows")


def _solve_least_squares(
    design: Sequence[float], weighted: Sequence[float]
) -> np.ndarray | None:
    # Positive weights preserve rank, but extreme ones would make this check numerically unstable.
    unweighted = symmetric_matrix(design)
    if np.linalg.matrix_rank(unweighted, rtol=_RANK_TOLERANCE, hermitian=True) < len(
        unweighted
    ):
        return None
    sums = symmetric_matrix(weighted)
    try:
        return np.linalg.solve(sums[:-1, :-1], sums[:-1, -1])
    except np.linalg.LinAlgError:
        return None


def fit_logistic(
    df: DataFrame,
    outcome: Column,
    terms: Mapping[str, Column],
    weight: Column | None = None,
) -> DataFrame:
    """Fit a weighted logistic regression to a 0/1 outcome and return one row per ``term``.

    Coded answers have low cardinality, so rows are pre-aggregated by term values and each Newton
    step scans only that result. Coefficients are null if the likelihood has no unique finite maximum.
    """
    cells = checkpoint(
        _complete_cases(df, outcome, terms, weight)
        .groupBy(*terms)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("sum(weight) AS weight"),
            F.expr("sum(weight * outcome) AS cases"),
        )
    )
    n_rows = cells.agg(F.sum("n_rows")).first()[0] or 0
    fit = _maximize_likelihood(cells, ["1", *terms]) if n_rows else None
    coefficients = [None] * (1 + len(terms)) if fit is None else fit.tolist()
    rows = list(zip([INTERCEPT, *terms], coefficients))
    return local_frame(
        df.sparkSession, rows, "term string, coefficient double"
    ).selectExpr("*", "exp(coefficient) AS odds_ratio", f"{n_rows}L AS n_rows")


def _maximize_likelihood(cells: DataFrame, terms: Sequence[str]) -> np.ndarray | None:
    softplus = "greatest(log_odds, 0) + log1p(exp(-abs(log_odds)))"
    gradient_sql = ", ".join(
        f"sum((cases - weight * chance) * {term})" for term in terms
    )
    agg_exprs = [
        F.expr(f"sum(cases * log_odds - weight * ({softplus}))"),
        F.expr(f"array({gradient_sql})"),
        cross_products(terms, "weight * chance * (1 - chance)"),
    ]
    coefs = np.zeros(len(terms))
    step = np.zeros(len(terms))
    best_loglik = -np.inf
    for _ in range(_MAX_ITERATIONS):
        scored = cells.withColumn("log_odds", linear_predictor(terms, coefs + step))
        scored = scored.withColumn("chance", F.expr("1 / (1 + exp(-log_odds))"))
        loglik, gradient, info_triangle = scored.agg(*agg_exprs).first()
        if not loglik >= best_loglik - 1e-12 * abs(best_loglik):
            step /= 2
            continue
        coefs = coefs + step
        best_loglik = loglik
        fisher_info = symmetric_matrix(info_triangle)
        if np.linalg.matrix_rank(fisher_info, hermitian=True) < len(terms):
            logger.warning("The logistic regression has no unique fit")
            return None
        step = np.linalg.solve(fisher_info, gradient)
        if np.abs(step).max() < _STEP_TOLERANCE:
            return coefs + step
    logger.warning(
        "The logistic regression did not converge in %d steps", _MAX_ITERATIONS
    )
    return None
