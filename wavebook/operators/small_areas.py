"""Small area estimation for districts with too few respondents for a reliable direct estimate.

Each district-year starts from the year's overall prevalence, which is then adjusted at each level
in proportion to the evidence at that level. This is an empirical Bayes beta-binomial model, with
each level's between-group variance estimated by the method of moments. Between-district variance
differs across states, so it is estimated separately for each state.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavebook.functions.questionnaire import district_code, state_code
from wavebook.operators.estimates import weighted_sums
from wavebook.operators.variance import Z_SCORE_95
from wavebook.operators.weights import STATE_YEAR
from wavebook.workspace import checkpoint

# Weight areas by effective sample size so that one extreme weight cannot dominate a state.
_EFFECTIVE_N = (
    "greatest(nanvl(try_divide(pow(weight_sum, 2), squared_weights), 1D), 1D)"
)


def _logit_sql(proportion: str) -> str:
    return f"ln(try_divide({proportion}, 1 - ({proportion})))"


def _inverse_logit_sql(log_odds: str) -> str:
    """Return SQL for the inverse logit, clamped away from 0 and 1 so that it stays invertible."""
    return f"1 / (1 + exp(-greatest(least({log_odds}, 30), -30)))"


def small_area_estimates(
    df: DataFrame, outcome: Column, targets: DataFrame, district: Column | None = None
) -> DataFrame:
    """Estimate prevalence and its 95% interval for each year, state and district with answers.

    ``direct`` is the district's weighted prevalence. ``borrowed`` predicts it from only the state
    and the district's other years, so comparing the two measures model accuracy. ``prevalence``
    uses all answers. Where the state's adult population is known, it is allocated to districts by
    weight to give ``adults`` and ``estimated_cases``. ``district`` defaults to the numeric district
    code and is null for rows without a district.
    """
    district = (district_code() if district is None else district).alias(
        "district_code"
    )
    sums = weighted_sums(df, outcome, ["survey_year", state_code(), district])
    exprs = [
        "weighted_total / weight_sum AS direct",
        f"least({_EFFECTIVE_N}, n_answers) AS n",
    ]
    areas = checkpoint(
        sums.dropna(subset=["state_code", "district_code"]).selectExpr("*", *exprs)
    )
    priors = (
        areas.groupBy("survey_year")
        .agg(
            F.expr("(sum(n * direct) + 0.5D) / (sum(n) + 1) AS share"),
            F.expr("sum(n) + 1 AS n"),
        )
        .selectExpr(
            "survey_year",
            f"{_logit_sql('share')} AS log_odds",
            "1 / (n * share * (1 - share)) AS variance",
        )
    )
    # Adjust by state, state-year, district and district-year, in that order.
    state_fit = _adjust_log_odds(
        _adjust_log_odds(areas.join(priors, "survey_year"), ["state_code"]), STATE_YEAR
    )
    district_fit = _adjust_log_odds(
        state_fit, ["state_code", "district_code"], "state_code", "borrowed"
    )
    fitted = _adjust_log_odds(
        district_fit, [*STATE_YEAR, "district_code"], "state_code"
    )

    margin = f"{Z_SCORE_95} * sqrt(variance)"
    return fitted.join(
        _adults_per_weight(areas, targets), STATE_YEAR, "left"
    ).selectExpr(
        *STATE_YEAR,
        "district_code",
        "n_answers",
        "direct",
        "borrowed",
        f"{_inverse_logit_sql('log_odds')} AS prevalence",
        f"{_inverse_logit_sql('log_odds - ' + margin)} AS ci_low",
        f"{_inverse_logit_sql('log_odds + ' + margin)} AS ci_high",
        "weight_sum * adults_per_weight AS adults",
        f"weight_sum * adults_per_weight * {_inverse_logit_sql('log_odds')} AS estimated_cases",
    )


def _adjust_log_odds(
    areas: DataFrame,
    group_cols: Sequence[str],
    pool_key: str = "true",
    loo_col: str | None = None,
) -> DataFrame:
    """Shift the ``log_odds`` of each group's areas toward the group's observed prevalence.

    Groups with the same ``pool_key`` share one estimate of between-group variance. ``loo_col`` names
    an optional output column for the leave-one-out prediction from the group's other areas.
    """
    groups = checkpoint(
        areas.groupBy(*group_cols, F.expr(f"{pool_key} AS pool")).agg(
            F.expr("sum(n * direct) / sum(n) AS observed"),
            F.expr(f"sum(n * {_inverse_logit_sql('log_odds')}) / sum(n) AS expected"),
            F.expr("sum(n) AS group_n"),
        )
    )

    def posterior_mean_sql(observed: str, expected: str, n: str) -> str:
        return f"((({n}) * {observed} + prior_n * {expected}) / ({n} + prior_n))"

    def shifted_logit_sql(posterior: str, expected: str) -> str:
        return f"log_odds + nvl({_logit_sql(posterior)} - {_logit_sql(expected)}, 0)"

    posterior = posterior_mean_sql("observed", "expected", "group_n")
    added_variance = f"1 / ((group_n + prior_n) * {posterior} * (1 - {posterior}))"
    columns = {
        "log_odds": F.expr(shifted_logit_sql(posterior, "expected")),
        "variance": F.expr(
            f"pow(prior_n / (group_n + prior_n), 2) * variance + {added_variance}"
        ),
    }
    if loo_col:
        observed, expected = (
            f"try_divide(group_n * {mean} - n * {value}, group_n - n)"
            for mean, value in [
                ("observed", "direct"),
                ("expected", _inverse_logit_sql("log_odds")),
            ]
        )
        loo_posterior = posterior_mean_sql(observed, expected, "group_n - n")
        columns[loo_col] = F.expr(
            _inverse_logit_sql(shifted_logit_sql(loo_posterior, expected))
        )
    joined = areas.join(
        groups.join(_estimate_prior_sizes(groups), "pool"), list(group_cols)
    )
    return joined.withColumns(columns).drop(
        "pool", "observed", "expected", "group_n", "prior_n"
    )


def _estimate_prior_sizes(groups: DataFrame) -> DataFrame:
    """Estimate the prior's effective sample size, ``prior_n``, for each ``pool``.

    It is derived from the overdispersion between the pool's groups. That estimate is floored at its
    own standard error: sparse data may fail to show real variation, and assuming there is none
    would make the intervals too narrow.
    """
    chi_square = (
        "sum(group_n * pow(observed - expected, 2) / (expected * (1 - expected)))"
    )
    overdispersion = f"greatest({chi_square} - count(*), sqrt(2 * count(*)), 1)"
    correlation = f"least({overdispersion} / greatest(sum(group_n - 1), 1), 0.5D)"
    return groups.groupBy("pool").agg(F.expr(f"1 / {correlation} - 1 AS prior_n"))


def _adults_per_weight(areas: DataFrame, targets: DataFrame) -> DataFrame:
    grouped = targets.filter("margin = 'sex'").groupBy(*STATE_YEAR)
    adults = grouped.agg(
        F.expr("if(count(adults) = count(*), sum(double(adults)), NULL) AS total")
    )
    weights = areas.groupBy(*STATE_YEAR).agg(F.sum("weight_sum").alias("state_weight"))
    return weights.join(adults, STATE_YEAR).selectExpr(
        *STATE_YEAR, "total / state_weight AS adults_per_weight"
    )
