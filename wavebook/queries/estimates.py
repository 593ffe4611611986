"""Queries for weighted estimates, variance estimation and survey weight adjustment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavebook.functions.numbers import finite
from wavebook.functions.questionnaire import (
    PRE_CUTOVER_WEIGHT,
    age_band,
    unhealthy_days,
    fair_or_poor,
    has_diabetes,
    sex_code,
    state_code,
)
from wavebook.operators import (
    estimates,
    sampling,
    small_areas,
    trends,
    variance,
    weights,
)
from wavebook.sources.tables import read_table, read_tables

STANDARD_POPULATION_YEAR = 2020


def weighted_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate weighted totals and means by year and state.

    The measures are fair or poor health and mentally unhealthy days.
    """
    measures = {"fair_poor": fair_or_poor(), "mental_days": unhealthy_days("menthlth")}
    interviews = read_table(spark, folder, "interviews")
    return estimates.weighted_estimates(
        interviews, measures, ["survey_year", state_code()]
    )


def state_map(spark: SparkSession, folder: str) -> DataFrame:
    """Rank diabetes prevalence by state and year, and bin it into five choropleth classes."""
    return estimates.state_map(read_table(spark, folder, "interviews"), has_diabetes())


def age_standardized_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate crude and age-standardized diabetes prevalence by year and state."""
    interviews, targets = read_tables(spark, folder, "interviews", "population_targets")
    standard_population = estimates.standard_population(
        targets, STANDARD_POPULATION_YEAR
    )
    return estimates.standardized_prevalence(
        interviews,
        has_diabetes(),
        ["survey_year", state_code()],
        "_ageg5yr",
        standard_population,
    )


def weighted_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate education and general health by year, with row, column and total percents."""
    interviews = read_table(spark, folder, "interviews")
    return estimates.crosstab(interviews, rows=("school", 6), columns=("genhlth", 5))


def prevalence_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a publication-ready cube of fair or poor health by year, state, sex and age."""
    dimensions = [
        "survey_year",
        state_code(),
        sex_code().alias("sex_code"),
        age_band().alias("age_band"),
    ]
    return estimates.prevalence_cube(
        read_table(spark, folder, "interviews"), fair_or_poor(), dimensions
    )


def weighted_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact weighted quantiles of body mass index by year."""
    interviews = read_table(spark, folder, "interviews")
    quantiles = estimates.weighted_quantiles(
        interviews, finite("_bmi"), ["survey_year"]
    )
    return quantiles.withColumnRenamed("value", "bmi")


def pooled_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual, prior-year and three-year pooled estimates of fair or poor health by state."""
    return trends.pooled_trend(read_table(spark, folder, "interviews"), fair_or_poor())


def era_break(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate state trends in fair or poor health before and after the sampling frame change."""
    return trends.estimate_frame_break(
        read_table(spark, folder, "interviews"), fair_or_poor()
    )


def bridge_eras(spark: SparkSession, folder: str) -> DataFrame:
    """Build a time series of fair or poor health that is comparable across sampling frames."""
    interviews, targets = read_tables(spark, folder, "interviews", "population_targets")
    return trends.bridge_sampling_frames(interviews, fair_or_poor(), targets).orderBy(
        "survey_year"
    )


def small_area_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate fair or poor health by district and year from both surveys, with intervals.

    Records are deduplicated, and districts are matched by exact string value.
    """
    table_names = ("interviews", "district_interviews", "population_targets")
    interviews, district_interviews, targets = read_tables(spark, folder, *table_names)
    records = interviews.select(
        *district_interviews.columns, PRE_CUTOVER_WEIGHT
    ).distinct()
    pooled = records.unionByName(
        district_interviews.distinct(), allowMissingColumns=True
    )
    with_location = pooled.filter(
        finite("_state").isNotNull() & (F.col("district") != "")
    )
    area_estimates = small_areas.small_area_estimates(
        with_location, fair_or_poor(), targets, F.col("district")
    )
    return area_estimates.selectExpr(
        "survey_year",
        "state_code",
        "district_code AS district",
        "n_answers",
        "direct AS direct_share",
        "borrowed",
        "prevalence AS estimate",
        "ci_low",
        "ci_high",
    )


def district_survey_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate fair or poor health, with intervals, for the district survey's small areas."""
    interviews, targets = read_tables(
        spark, folder, "district_interviews", "population_targets"
    )
    interviews = interviews.selectExpr("*", f"double(NULL) AS {PRE_CUTOVER_WEIGHT}")
    area_estimates = small_areas.small_area_estimates(
        interviews, fair_or_poor(), targets
    )
    return area_estimates.drop("borrowed", "adults", "estimated_cases")


def design_standard_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate fair or poor health by year, with a linearized standard error and interval."""
    return variance.linearized_errors(
        read_table(spark, folder, "interviews"), fair_or_poor()
    )


def state_standard_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate fair or poor health by state and year, with standard errors and design effects."""
    interviews = read_table(spark, folder, "interviews")
    return variance.domain_errors(interviews, fair_or_poor(), [state_code()])


def bootstrap_standard_errors(
    spark: SparkSession, folder: str, seed: int = 0
) -> DataFrame:
    """Estimate fair or poor health by year, with a cluster bootstrap standard error."""
    interviews = read_table(spark, folder, "interviews")
    return variance.bootstrap_errors(interviews, fair_or_poor(), seed=seed)


def weight_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the validity and variability of the weights by year and state."""
    return weights.weight_diagnostics(read_table(spark, folder, "interviews"))


def rake_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Rake weights to each state's yearly adult population totals by age, sex and education."""
    return weights.rake_weights(
        *read_tables(spark, folder, "interviews", "population_targets")
    )


def trim_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Cap weights at three times the mean for their year and state, preserving group totals."""
    records = weights.weighted_records(read_table(spark, folder, "interviews"))
    return weights.trim_weights(records).drop("state_code")


def stratified_sample(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Draw a 10% sample stratified by state and year, reweighted to represent all respondents."""
    records = weights.weighted_records(read_table(spark, folder, "interviews"))
    return sampling.stratified_sample(records, weights.STATE_YEAR, seed=seed)
