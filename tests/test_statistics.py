"""Test weighting, resampling, sketches and models against reference results and holdout data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    run_sql,
    sql_to_pandas,
    create_input_df,
)
from wavebook.functions.questionnaire import fair_or_poor
from wavebook.operators import (
    prediction,
    regression,
    sampling,
    small_areas,
    trends,
    variance,
)
from wavebook.operators.weights import STATE_YEAR, trim_weights, weighted_records
from wavebook.queries import estimates, models, quality
from wavebook.queries.sql import statement
from wavebook.sources.tables import read_table

WEIGHTED_RECORDS = "SELECT DISTINCT * FROM ${answers} WHERE weight IS NOT NULL"


def pandas_to_rows(pdf, *columns):
    return list(zip(*(pdf[name].tolist() for name in columns)))


def test_raking_matches_record_level_proportional_fitting(spark, folder):
    records = sql_to_pandas(folder, f"{WEIGHTED_RECORDS} AND survey_year >= 2011")
    margins = {"age": "_ageg5yr", "sex": "stated_sex", "school": "school"}
    for margin, variable in margins.items():
        targets_sql = f"""SELECT survey_year, state_code::DOUBLE AS state_code,
                             category::DOUBLE AS {variable}, adults AS {margin}_adults
                      FROM population_targets WHERE margin = '{margin}' AND adults > 0"""
        records = records.merge(sql_to_pandas(folder, targets_sql))
    for margin, variable in list(margins.items()) * 10:
        margin_totals = records.groupby([*STATE_YEAR, variable]).weight.transform("sum")
        records["weight"] *= records[f"{margin}_adults"] / margin_totals
    assert len(records) > 100
    expected = pandas_to_rows(records, "record_id", *STATE_YEAR, "weight")
    assert_rows(estimates.rake_weights(spark, folder), expected)


def trim_again_and_again(weights):
    cap = 3 * weights.mean()
    total = weights.sum()
    trimmed = weights.copy()
    while (trimmed > cap).any():
        is_capped = trimmed >= cap
        trimmed[is_capped] = cap
        trimmed[~is_capped] *= (total - cap * is_capped.sum()) / trimmed[
            ~is_capped
        ].sum()
    return trimmed


def test_trimming_matches_iterative_capping(spark, folder):
    records = sql_to_pandas(folder, WEIGHTED_RECORDS)
    groups = records.groupby(STATE_YEAR, dropna=False)
    records["trimmed"] = groups.weight.transform(trim_again_and_again)
    assert (records.trimmed != records.weight).any()
    expected = pandas_to_rows(records, "record_id", "survey_year", "weight", "trimmed")
    assert_rows(estimates.trim_weights(spark, folder), expected)


def test_trimming_handles_weights_requiring_many_iterations(spark):
    weights = 1.7 ** np.arange(60)
    rows = [(2024, 1.0, weight) for weight in weights.tolist()]
    trimmed_df = trim_weights(spark.createDataFrame(rows, [*STATE_YEAR, "weight"]))
    expected = zip(weights.tolist(), trim_again_and_again(weights).tolist())
    assert_rows(trimmed_df.select("weight", "trimmed_weight"), expected)


def test_stratified_sample_has_exact_sizes_and_scaled_weights(spark, folder):
    records = sql_to_pandas(folder, WEIGHTED_RECORDS).set_index("record_id")
    stratum_sizes = records.groupby(STATE_YEAR, dropna=False).weight.transform("size")
    sampled = (
        estimates.stratified_sample(spark, folder).toPandas().set_index("record_id")
    )
    strata = sampled.groupby(STATE_YEAR, dropna=False)
    assert sampled.index.is_unique
    assert strata.ngroups == records.groupby(STATE_YEAR, dropna=False).ngroups
    assert (sampled.n_stratum == stratum_sizes[sampled.index]).all()
    assert (sampled.n_drawn == np.ceil(sampled.n_stratum / 10)).all()
    assert (sampled.n_drawn == strata.n_drawn.transform("size")).all()
    expected_weights = (
        records.weight[sampled.index] * sampled.n_stratum / sampled.n_drawn
    )
    assert np.allclose(sampled.sample_weight, expected_weights, rtol=1e-12)


def test_stratified_sample_depends_only_on_seed(spark, sample):
    records = weighted_records(read_table(spark, sample, "interviews"))

    def draw_ids(df, **options):
        return {
            row[0]
            for row in collect_rows(
                sampling.stratified_sample(df, STATE_YEAR, **options)
            )
        }

    ids = draw_ids(records)
    assert ids == draw_ids(records.orderBy(F.rand(3)).repartition(5), slice_bits=2)
    stratum_sizes = np.array(
        [row[-1] for row in collect_rows(records.groupBy(*STATE_YEAR).count())]
    )
    expected_overlap = (np.ceil(stratum_sizes / 10) ** 2 / stratum_sizes).sum()
    assert len(ids & draw_ids(records, seed=1)) == pytest.approx(
        expected_overlap, abs=4 * expected_overlap**0.5
    )
    median_id = records.agg(F.median("record_id")).first()[0]
    assert np.mean([record_id < median_id for record_id in ids]) == pytest.approx(
        0.5, abs=0.06
    )


def test_bootstrap_approximates_linearized_standard_error(spark, folder):
    expected = sql_to_pandas(
        folder, "FROM ${design_standard_errors} ORDER BY survey_year"
    )
    actual = (
        estimates.bootstrap_standard_errors(spark, folder)
        .orderBy("survey_year")
        .toPandas()
    )
    assert actual.survey_year.tolist() == expected.survey_year.tolist()
    assert np.allclose(actual.prevalence, expected.prevalence, rtol=1e-9)
    assert (actual.n_replicates == 200).all() and (actual.std_error >= 0).all()
    has_enough_dof = expected.n_clusters - expected.n_strata >= 100
    assert (
        (actual.std_error / expected.std_error - 1).abs()[has_enough_dof] < 0.25
    ).all()


def test_bootstrap_is_independent_of_row_order(spark, awkward):
    interviews = read_table(spark, awkward, "interviews")
    expected = variance.bootstrap_errors(interviews, fair_or_poor(), block_size=4)
    actual = variance.bootstrap_errors(
        interviews.repartition(7), fair_or_poor(), block_size=4
    )
    assert_rows(actual, collect_rows(expected))


@pytest.mark.parametrize("n_clusters", [2, 8, 9, 37])
def test_replicate_factors_sum_to_cluster_count_across_blocks(n_clusters):
    blocks = range(-(-n_clusters // 8))
    factors = np.hstack(
        [variance.replicate_factors(5, n_clusters, b, 8, 20_000) for b in blocks]
    )
    assert factors.shape == (20_000, n_clusters)
    assert np.allclose(factors.sum(axis=1), n_clusters)
    assert np.allclose(factors.mean(axis=0), 1, atol=0.04)
    assert np.allclose(factors.var(axis=0), 1, atol=0.06)


def test_approximate_quantile_rank_error_is_within_half_a_percent(spark, folder):
    values_sql = """SELECT survey_year, var_name, list(value ORDER BY value)
                FROM ${numeric_cells} WHERE value IS NOT NULL GROUP BY ALL"""
    values_by_group = {
        row[:2]: np.array(row[2]) for row in run_sql(folder, values_sql).fetchall()
    }
    actual = sorted(collect_rows(quality.approx_quantiles(spark, folder)))
    assert len({row[:3] for row in actual}) == len(actual) == 5 * len(values_by_group)
    assert actual == sorted(actual, key=lambda row: (row[:2], row[4]))
    for year, name, percentile, n, estimate in actual:
        values = values_by_group[year, name]
        quantile = percentile / 100
        assert n == len(values) and estimate in values
        assert (values < estimate).sum() <= (quantile + 0.005) * n + 1
        assert (values <= estimate).sum() >= (quantile - 0.005) * n - 1


def test_approximate_distinct_counts_are_within_five_percent(spark, folder):
    interviews = sql_to_pandas(
        folder, "SELECT * EXCLUDE (record_id, received_at) FROM interviews"
    )
    expected = {
        (name.upper(), year): (group[name].count(), group[name].nunique())
        for year, group in [(None, interviews), *interviews.groupby("survey_year")]
        for name in interviews.columns[1:]
        if group[name].count()
    }
    actual = collect_rows(quality.approx_distinct_values(spark, folder))
    assert len(actual) == len(expected)
    for name, year, n_values, n_distinct in actual:
        exact_count, exact_distinct = expected[name, year]
        assert n_values == exact_count
        assert abs(n_distinct - exact_distinct) <= max(2, 0.05 * exact_distinct)


def test_logit_solves_likelihood_equations(spark, folder):
    records = sql_to_pandas(
        folder,
        """SELECT 1 AS intercept, (age - 50) / 10 AS age_decades, school, smoke100 = 1 AS smoked,
                  moveany = 1 AS active, survey_year >= 2011 AS late_era, fair_poor, weight
           FROM ${health_answers}
           WHERE age BETWEEN 18 AND 99 AND school IN (1, 2, 3, 4, 5, 6)
             AND smoke100 IN (1, 2) AND moveany IN (1, 2)""",
    ).astype(float)
    fit = models.fit_health_logit(spark, folder).toPandas()
    design = records[fit.term].to_numpy()
    residuals = records.fair_poor - 1 / (1 + np.exp(-design @ fit.coefficient))
    assert (
        np.abs(design.T @ (records.weight * residuals)).max()
        < 1e-10 * records.weight.sum()
    )
    assert np.allclose(fit.odds_ratio, np.exp(fit.coefficient))
    assert fit.n_rows.tolist() == [len(records)] * 6


def test_state_regressions_match_numpy_least_squares(spark, folder):
    records = sql_to_pandas(
        folder,
        """SELECT 1 AS intercept, (age - 50) / 10 AS age_decades,
                  (survey_year - 2011) / 10 AS year_decades, stated_sex = 2 AS woman,
                  moveany = 1 AS active, _state, _bmi, sqrt(weight) AS scale
           FROM ${answers}
           WHERE isfinite(_state) AND isfinite(_bmi) AND age BETWEEN 18 AND 99
             AND moveany IN (1, 2) AND stated_sex IN (1, 2) AND weight IS NOT NULL""",
    ).astype(float)
    terms, expected = records.columns[:5], []
    for state, group in records.groupby("_state"):
        fit = np.linalg.lstsq(
            group[terms].mul(group.scale, axis=0), group["_bmi"] * group.scale
        )[0]
        expected += [
            (state, *term, len(group)) for term in zip(terms, fit) if len(group) >= 30
        ]
    assert_rows(models.fit_bmi_regression(spark, folder), expected)


def test_collinear_terms_yield_null_coefficients(spark):
    rows = [(1, float(i), float(i % 3 == 0), 1.0 + i) for i in range(40)]
    df = spark.createDataFrame(rows, "state int, x double, y double, w double")
    terms = {"once": F.col("x"), "twice": 2 * F.col("x")}
    linear = regression.fit_linear_by_group(
        df, F.col("y"), terms, ["state"], weight=F.col("w")
    )
    logit = regression.fit_logistic(df, F.col("y"), terms, F.col("w"))
    for fit in (linear, logit):
        assert_rows(fit.select("coefficient", "n_rows"), [(None, 40)] * 3)


def area_under_curve(scores, is_case):
    return (scores.rank()[is_case].mean() - (is_case.sum() + 1) / 2) / (~is_case).sum()


def test_diabetes_model_scores_holdout_and_beats_age_baseline(spark, folder):
    adults = sql_to_pandas(
        folder,
        """SELECT DISTINCT record_id, survey_year, age, diabetes = 1 AS is_case FROM ${answers}
           WHERE diabetes IS NOT NULL AND age BETWEEN 18 AND 99 ORDER BY record_id""",
    )
    holdout = adults[adults.survey_year >= 2022].reset_index()
    scored = models.predict_diabetes(spark, folder).orderBy("record_id").toPandas()
    assert scored.record_id.tolist() == holdout.record_id.tolist()
    assert (scored.has_diabetes == holdout.is_case).all() and scored.risk.between(
        0, 1
    ).all()
    if len(holdout) >= 1000:
        age_auc = area_under_curve(holdout.age, holdout.is_case)
        assert area_under_curve(scored.risk, holdout.is_case) >= age_auc + 0.02
        base_rate = adults[adults.survey_year < 2022].is_case.mean()
        assert ((scored.risk - holdout.is_case) ** 2).mean() < (
            (base_rate - holdout.is_case) ** 2
        ).mean()


def test_income_imputation_preserves_reported_values(spark, folder):
    expected_sql = """SELECT DISTINCT record_id, hhincome IN (1, 2, 3, 4, 5, 6, 7, 8) IS NOT TRUE AS gap,
                               if(gap, NULL, hhincome)::INT FROM interviews"""
    result_df = models.impute_income(spark, folder)
    assert_rows(
        result_df.drop("predicted", "income"), run_sql(folder, expected_sql).fetchall()
    )
    actual = result_df.toPandas()
    assert actual.predicted.between(1, 8).all()
    assert (actual.income == actual.reported.fillna(actual.predicted)).all()


def test_income_imputation_beats_median_baseline(spark, sample):
    observed = models.impute_income(spark, sample).where("NOT imputed").toPandas()
    baseline_mae = (observed.reported - observed.reported.median()).abs().mean()
    assert (observed.predicted - observed.reported).abs().mean() <= 0.85 * baseline_mae


def test_imputation_has_no_target_leakage(spark):
    def predict_income(reported_income):
        rows = [{"record_id": i, "hhincome": 4.0, "kids": 0.0} for i in range(1, 40)]
        rows.append({"record_id": 0, "hhincome": reported_income, "kids": 1000.0})
        interviews = create_input_df(spark, "interviews", rows)
        result_df = prediction.impute_scale(
            interviews, "hhincome", 8, {"telltale": F.col("kids")}
        )
        return result_df.where("record_id = 0").first().predicted

    assert predict_income(1.0) == predict_income(8.0) == 4


def test_segmentation_clusters_respondents_by_profile(spark, folder):
    profiles_sql = """
        SELECT DISTINCT record_id, concat(
            if(fair_poor = 1, 1, 0), if(smoke100 = 1, 1, 0), if(moveany = 2, 1, 0),
            if(isfinite(_bmi) AND _bmi >= 30, 1, 0), if(diabetes = 1, 1, 0), if(insured = 2, 1, 0))
        FROM ${answers}"""
    result_df = models.segment_respondents(spark, folder)
    assert_rows(result_df.drop("segment"), run_sql(folder, profiles_sql).fetchall())
    actual = result_df.toPandas()
    assert set(actual.segment) == {1, 2, 3, 4, 5}
    assert (actual.groupby("profile").segment.nunique() == 1).all()
    features = pd.DataFrame([list(map(int, profile)) for profile in actual.profile])
    squared_errors = (
        features - features.groupby(actual.segment).transform("mean")
    ) ** 2
    assert (
        squared_errors.sum().sum()
        <= 0.65 * ((features - features.mean()) ** 2).sum().sum()
    )


def test_small_area_estimates_beat_direct_estimates_and_cover_true_prevalence(spark):
    rng = np.random.default_rng(4)
    log_odds = -1.2 + rng.normal(0, 0.5, (8, 1)) + rng.normal(0, 0.4, (8, 25))
    true_prevalence = 1 / (1 + np.exp(-log_odds))
    rows = [
        {
            "survey_year": year,
            "_state": float(state),
            "district": f"{district + 1:03}",
            "genhlth": 5.0 if rng.random() < prevalence else 1.0,
            "_llcpwt": rng.uniform(1, 3),
        }
        for (state, district), prevalence in np.ndenumerate(true_prevalence)
        for year in range(2015, 2023)
        for _ in range(rng.integers(1, 12))
    ]
    target_row = {"survey_year": 2020, "state_code": 1, "margin": "sex", "adults": 500}
    targets = create_input_df(spark, "population_targets", [target_row, target_row])
    interviews = create_input_df(spark, "interviews", rows)
    actual = small_areas.small_area_estimates(
        interviews, fair_or_poor(), targets
    ).toPandas()
    expected = true_prevalence[actual.state_code.astype(int), actual.district_code - 1]
    assert len(actual) == true_prevalence.size * 8
    mse = ((actual.prevalence - expected) ** 2).mean()
    assert mse < 0.15 * ((actual.direct - expected) ** 2).mean()
    assert (
        mse
        < 0.75 * (true_prevalence - true_prevalence.mean(axis=1, keepdims=True)).var()
    )
    assert ((actual.ci_low <= expected) & (expected <= actual.ci_high)).mean() >= 0.93
    # Leaking a row's own responses into its borrowed estimate would correlate the two errors.
    assert (
        abs(np.corrcoef(actual.borrowed - expected, actual.direct - expected)[0, 1])
        < 0.1
    )
    assert actual.adults.sum() == pytest.approx(1000) and actual.adults.count() == 25


def test_small_area_estimates_are_valid_on_full_tables(spark, folder):
    actual = estimates.small_area_estimates(spark, folder)
    assert_matches_sql(
        actual.select(actual.columns[:5]), folder, statement("district_shares")
    )
    assert (
        actual.toPandas()
        .eval("0 < ci_low < estimate < ci_high < 1 and 0 < borrowed < 1")
        .all()
    )


def test_borrowing_across_years_beats_state_baseline_for_sparse_districts(
    spark, sample
):
    pooled_sql = """SELECT DISTINCT survey_year, _state AS state_code, district,
            sum(cases) OVER state_year / sum(_llcpwt) OVER state_year AS state_share,
            sum(cases) OVER all_years / sum(_llcpwt) OVER all_years AS district_share
        FROM (SELECT DISTINCT *, _llcpwt * (genhlth >= 4)::INT AS cases FROM district_interviews)
        WHERE genhlth IN (1, 2, 3, 4, 5) AND isfinite(_llcpwt) AND _llcpwt > 0 AND district != ''
        WINDOW state_year AS (PARTITION BY _state, survey_year),
            all_years AS (PARTITION BY _state, district)"""
    joined = (
        estimates.small_area_estimates(spark, sample)
        .toPandas()
        .merge(sql_to_pandas(sample, pooled_sql))
    )

    def weighted_mse(predicted):
        return np.average(
            (predicted - joined.direct_share) ** 2, weights=joined.n_answers
        )

    assert (
        weighted_mse(joined.estimate)
        < weighted_mse(joined.borrowed)
        <= 0.75 * weighted_mse(joined.state_share)
    )
    assert (joined.ci_high - joined.ci_low).mean() < 0.35
    assert joined.district_share.between(joined.ci_low, joined.ci_high).mean() >= 0.9


def test_bridging_removes_discontinuity_caused_by_coverage_change(spark):
    def make_respondents(year, phone_type, n_cases):
        common = {"survey_year": year, "phonetyp": phone_type, "_ageg5yr": 3.0}
        weights = {"_finalwt": 1.0, "_llcpwt": 2.0 if year >= 2010 else None}
        return [
            {**common, **weights, "genhlth": 4.0 if i < n_cases else 1.0}
            for i in range(10)
        ]

    rows = make_respondents(2009, None, 2) + make_respondents(2010, None, 2)
    rows += make_respondents(2011, 1.0, 2) + make_respondents(2011, 2.0, 6)
    target_row = {"survey_year": 2011, "margin": "age", "category": 3, "adults": 10}
    bridged_df = trends.bridge_sampling_frames(
        create_input_df(spark, "interviews", rows),
        fair_or_poor(),
        create_input_df(spark, "population_targets", [target_row]),
    )
    assert_rows(
        bridged_df.select("survey_year", "prevalence", "bridged_prevalence"),
        [(2009, 0.2, 0.4), (2010, 0.2, 0.4), (2011, 0.4, 0.4)],
    )


def test_bridging_applies_shifts_only_before_2011(spark, folder):
    actual = estimates.bridge_eras(spark, folder).orderBy("survey_year").toPandas()
    prevalence_sql = """SELECT sum(weight * fair_poor) / sum(weight) AS share FROM ${health_answers}
                GROUP BY survey_year ORDER BY survey_year"""
    assert np.allclose(actual.prevalence, sql_to_pandas(folder, prevalence_sql).share)
    log_odds_shift = np.log(
        (1 / actual.prevalence - 1) / (1 / actual.bridged_prevalence - 1)
    )
    assert np.allclose(log_odds_shift, actual.weighting_shift + actual.coverage_shift)
    assert ((log_odds_shift != 0) == (actual.survey_year < 2011)).all()


def test_bridging_recovers_known_shift_within_sampling_error(spark):
    # Half the population has a landline and a prevalence of 0.2; overall prevalence is 0.3.
    n_rows = 20_000
    true_shift = np.log(0.3 / 0.7) - np.log(0.2 / 0.8)
    interviews = spark.range(0, n_rows, 1, 2).selectExpr(
        "id AS record_id",
        "explode(array(2010S, 2011S)) AS survey_year",
        "id % 2 + 1D AS phonetyp",
        "double(id) AS _psu",
        *(f"1D AS {name}" for name in ("_ststr", "_ageg5yr", "_finalwt", "_llcpwt")),
    )
    sampled = interviews.where("survey_year = 2011 OR phonetyp = 1")
    responses = sampled.withColumn(
        "genhlth", F.expr("if(rand(3) < 0.2 * phonetyp, 5D, 1D)")
    )
    target_row = {"survey_year": 2011, "margin": "age", "category": 1, "adults": 10}
    targets = create_input_df(spark, "population_targets", [target_row])
    before, after = sorted(
        trends.bridge_sampling_frames(responses, fair_or_poor(), targets).collect()
    )
    true_se = np.sqrt(
        ((0.5 / 0.21 - 1 / 0.16) ** 2 * 0.16 + (0.5 / 0.21) ** 2 * 0.24) / 10_000
    )
    assert before.shift_std_error == pytest.approx(true_se, rel=0.35)
    assert before.coverage_shift == pytest.approx(
        true_shift, abs=3 * before.shift_std_error
    )
    assert before.bridged_prevalence == pytest.approx(after.prevalence, abs=0.02)


def test_shrinkage_reduces_variance_across_sparse_districts(spark, sample):
    actual = estimates.district_survey_estimates(spark, sample).toPandas()
    assert actual.eval("0 < ci_low < prevalence < ci_high < 1").all()
    assert actual.prevalence.var() < actual.direct.var() / 2
