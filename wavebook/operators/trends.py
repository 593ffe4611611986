"""Prevalence trends and the structural break caused by the sampling frame change."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavebook.functions.numbers import nan_as_null, snap_to_zero
from wavebook.functions.questionnaire import (
    PRE_CUTOVER_WEIGHT,
    FRAME_CHANGE_YEAR,
    POST_CUTOVER_WEIGHT,
    age_band,
    state_code,
    valid_weight,
)
from wavebook.operators.estimates import standard_population, weighted_sums
from wavebook.session import run_concurrently

_JACKKNIFE_GROUPS = 40


def _state_year_prevalence(df: DataFrame, outcome: Column) -> DataFrame:
    return weighted_sums(df, outcome, [state_code(), "survey_year"]).selectExpr(
        "*",
        "weighted_total / weight_sum AS prevalence",
        f"int(survey_year) - {FRAME_CHANGE_YEAR} AS since_change",
        f"survey_year >= {FRAME_CHANGE_YEAR} AS is_late",
    )


def pooled_trend(df: DataFrame, outcome: Column, n_years: int = 3) -> DataFrame:
    """Compute each state's yearly, previous-year and rolling ``n_years`` pooled prevalence.

    Windows are defined in calendar years and never span the sampling frame change.
    """
    state_window = Window.partitionBy("state_code", "is_late").orderBy("since_change")
    rolling_window = state_window.rangeBetween(1 - n_years, 0)
    pooled = F.sum("weighted_total").over(rolling_window) / F.sum("weight_sum").over(
        rolling_window
    )
    return _state_year_prevalence(df, outcome).select(
        "state_code",
        "survey_year",
        "prevalence",
        F.max("prevalence")
        .over(state_window.rangeBetween(-1, -1))
        .alias("previous_prevalence"),
        pooled.alias("pooled_prevalence"),
        F.count("*").over(rolling_window).cast("int").alias("n_pooled_years"),
    )


def estimate_frame_break(df: DataFrame, outcome: Column) -> DataFrame:
    """Fit each state's linear trend per sampling frame and estimate the level shift between them."""
    periods = {
        "before": "if(is_late, NULL, prevalence)",
        "after": "if(is_late, prevalence, NULL)",
    }

    def regress(coef_name: str, period: str) -> Column:
        return F.expr(f"regr_{coef_name}({periods[period]}, since_change)")

    by_state = _state_year_prevalence(df, outcome).groupBy("state_code")
    return by_state.agg(
        *(
            F.expr(f"int(count({expr})) AS n_{period}")
            for period, expr in periods.items()
        ),
        *(
            snap_to_zero(regress("slope", period)).alias(f"slope_{period}")
            for period in periods
        ),
        snap_to_zero(
            regress("intercept", "after") - regress("intercept", "before")
        ).alias("jump"),
    )


def bridge_sampling_frames(
    df: DataFrame, outcome: Column, targets: DataFrame, n_bridge_years: int = 3
) -> DataFrame:
    """Return a yearly series with pre-cutover prevalence adjusted to the new sampling frame.

    The frame change had two effects, each measured as a shift in log odds:

    * ``weighting_shift``: new versus old weights, for respondents who have both.
    * ``coverage_shift``: all phones versus landlines in the first ``n_bridge_years`` of the new
      frame. Both are age-standardized, because weighting already corrects for age.

    Post-cutover years are unchanged. A shift that cannot be estimated is null and is not applied.
    ``shift_std_error`` is the combined shift's standard error, from a delete-a-group jackknife over
    40 groups of clusters. ``bridge_std_error`` is that error propagated to the bridged prevalence.
    """
    shifts = run_concurrently(
        df.sparkSession,
        [
            lambda: _weighting_shifts(df, outcome),
            lambda: _coverage_shifts(df, outcome, targets, n_bridge_years),
        ],
    )
    weighting_shift, coverage_shift = (_finite_or_none(shift[0]) for shift in shifts)
    replicates = [shift[1:] for shift in shifts if math.isfinite(shift[0])]
    variance = (
        (_JACKKNIFE_GROUPS - 1) * np.var(sum(replicates)) if replicates else math.nan
    )
    se = F.lit(_finite_or_none(np.sqrt(variance)))
    odds_ratio = math.exp((weighting_shift or 0.0) + (coverage_shift or 0.0))
    pre_cutover = F.col("survey_year") < FRAME_CHANGE_YEAR
    prevalence = F.expr("weighted_total / weight_sum")
    bridged = odds_ratio * prevalence / (odds_ratio * prevalence + 1 - prevalence)
    return weighted_sums(df, outcome, ["survey_year"]).select(
        "survey_year",
        pre_cutover.alias("bridged"),
        "n_answers",
        prevalence.alias("prevalence"),
        F.when(pre_cutover, weighting_shift).otherwise(0.0).alias("weighting_shift"),
        F.when(pre_cutover, coverage_shift).otherwise(0.0).alias("coverage_shift"),
        F.when(pre_cutover, bridged).otherwise(prevalence).alias("bridged_prevalence"),
        F.when(pre_cutover, se).otherwise(0.0).alias("shift_std_error"),
        F.when(pre_cutover, bridged * (1 - bridged) * se)
        .otherwise(0.0)
        .alias("bridge_std_error"),
    )


def _finite_or_none(value: float) -> float | None:
    return float(value) if math.isfinite(value) else None


def _jackknife_group() -> Column:
    """Hash each cluster to a jackknife group, treating records without a cluster as singletons."""
    fallback_id = F.when(nan_as_null("_psu").isNull(), F.col("record_id"))
    cluster_hash = F.xxhash64("survey_year", "_ststr", "_psu", fallback_id)
    return F.pmod(cluster_hash, F.lit(_JACKKNIFE_GROUPS)).alias("group")


def _jackknife_replicates(group_sums: np.ndarray) -> np.ndarray:
    """Return the full-sample totals, followed by the leave-one-group-out totals."""
    inclusion_mask = np.vstack(
        [np.ones(_JACKKNIFE_GROUPS), 1 - np.eye(_JACKKNIFE_GROUPS)]
    )
    return np.tensordot(inclusion_mask, group_sums, axes=1)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator > 0, denominator, np.nan)


def _log_odds_ratio(proportions: np.ndarray) -> np.ndarray:
    """Return the log odds ratio of the (new, old) proportions along the last axis."""
    valid = np.where((proportions > 0) & (proportions < 1), proportions, np.nan)
    new_log_odds, old_log_odds = np.log(valid / (1 - valid)).T
    return new_log_odds - old_log_odds


def _weighting_shifts(df: DataFrame, outcome: Column) -> np.ndarray:
    overlap = df.select(
        _jackknife_group(),
        outcome.alias("outcome"),
        valid_weight(POST_CUTOVER_WEIGHT).alias("new"),
        valid_weight(PRE_CUTOVER_WEIGHT).alias("old"),
    ).dropna()
    terms = ("outcome * new", "outcome * old", "new", "old")
    group_sums = np.zeros((_JACKKNIFE_GROUPS, len(terms)))
    for group, *sums in (
        overlap.groupBy("group").agg(*(F.sum(F.expr(t)) for t in terms)).collect()
    ):
        group_sums[group] = sums
    return _log_odds_ratio(
        _safe_ratio(*np.hsplit(_jackknife_replicates(group_sums), 2))
    )


def _coverage_shifts(
    df: DataFrame, outcome: Column, targets: DataFrame, n_years: int
) -> np.ndarray:
    year_filter = F.col("survey_year").between(
        FRAME_CHANGE_YEAR, FRAME_CHANGE_YEAR + n_years - 1
    )
    keys = [
        _jackknife_group(),
        age_band().alias("category"),
        F.expr("phonetyp <=> 1 AS is_wired"),
    ]
    cells = (
        weighted_sums(df.filter(year_filter), outcome, keys)
        .join(standard_population(targets, FRAME_CHANGE_YEAR), "category")
        .collect()
    )
    # Axes of sums: jackknife group, age band, (cases, weight), (all phones, landlines).
    n_bands = max((cell.category for cell in cells), default=0) + 1
    sums = np.zeros((_JACKKNIFE_GROUPS, n_bands, 2, 2))
    standard_counts = np.zeros(n_bands)
    for cell in cells:
        totals = [cell.weighted_total, cell.weight_sum]
        frame_mask = [1, cell.is_wired]
        sums[cell.group, cell.category] += np.outer(totals, frame_mask)
        standard_counts[cell.category] = cell.standard_count
    cases, weights = np.moveaxis(_jackknife_replicates(sums), 2, 0)
    age_weights = (standard_counts * (weights[..., 1] > 0))[..., None]
    standardized = np.nansum(_safe_ratio(cases, weights) * age_weights, axis=1)
    return _log_odds_ratio(_safe_ratio(standardized, age_weights.sum(axis=1)))
