"""Queries for regression, prediction and respondent segmentation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavebook.functions.numbers import category, finite
from wavebook.functions.questionnaire import (
    FRAME_CHANGE_YEAR,
    adult_age,
    fair_or_poor,
    has_diabetes,
    yes_no_indicator,
    sex_code,
)
from wavebook.operators import prediction, regression
from wavebook.session import tune_for_wide_rows
from wavebook.sources.tables import read_table


def _age_decades() -> Column:
    return (adult_age() - 50) / 10


def _year_decades() -> Column:
    return F.expr(f"(survey_year - {FRAME_CHANGE_YEAR}) / 10")


def fit_health_logit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a logistic regression of fair or poor health and return adjusted odds ratios.

    The predictors are age, education, smoking, exercise and sampling frame.
    """
    terms = {
        "age_decades": _age_decades(),
        "school": category("school", 1, 6),
        "smoked": yes_no_indicator("smoke100"),
        "active": yes_no_indicator("moveany"),
        "late_era": F.col("survey_year") >= FRAME_CHANGE_YEAR,
    }
    return regression.fit_logistic(
        read_table(spark, folder, "interviews"), fair_or_poor(), terms
    )


def fit_bmi_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear regression of body mass index on age, year, sex and exercise for each state."""
    terms = {
        "age_decades": _age_decades(),
        "year_decades": _year_decades(),
        "woman": sex_code() - 1,
        "active": yes_no_indicator("moveany"),
    }
    interviews = read_table(spark, folder, "interviews").withColumn(
        "state_code", finite("_state")
    )
    return regression.fit_linear_by_group(
        interviews.filter("state_code IS NOT NULL"),
        finite("_bmi"),
        terms,
        ["state_code"],
    )


def predict_diabetes(
    spark: SparkSession, folder: str, first_scored_year: int = 2022
) -> DataFrame:
    """Score adults' diabetes risk from ``first_scored_year`` onward, training on earlier years."""
    features = {
        "age_decades": _age_decades(),
        "age_curve": _age_decades() ** 2,
        "year_decades": _year_decades(),
        "body_mass": F.expr("if(_bmi >= 10 AND _bmi <= 100, (_bmi - 27) / 5, NULL)"),
        "ill_health": category("genhlth", 1, 5) - 2.5,
        "schooling": category("school", 1, 6) - 4,
        "inactive": F.expr("moveany = 2"),
        "smoked": F.expr("smoke100 = 1"),
        "high_pressure": F.expr("CASE bphigh4 WHEN 1 THEN 1 WHEN 3 THEN -0.5D END"),
        "heart_disease": F.expr("heartdx = 1"),
    }
    adults = read_table(spark, folder, "interviews").filter(adult_age().isNotNull())
    scored = prediction.score_later_years(
        adults, has_diabetes(), features, first_scored_year
    )
    return scored.selectExpr("record_id", "outcome = 1 AS has_diabetes", "risk")


def impute_income(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's household income, imputing missing values from its other responses."""
    tune_for_wide_rows(spark)
    features = {
        "schooling": category("school", 1, 6) - 4,
        "ill_health": category("genhlth", 1, 5) - 2.5,
        "age_decades": _age_decades(),
        "year_decades": _year_decades(),
        "woman": sex_code() - 1.5,
        "out_of_work": F.expr("jobstat IN (3, 4, 8)"),
        "uninsured": F.expr("insured = 2"),
        "inactive": F.expr("moveany = 2"),
        "smoked": F.expr("smoke100 = 1"),
        "abstains": F.expr("drinkfrq = 888"),
    }
    interviews = read_table(spark, folder, "interviews")
    return prediction.impute_scale(interviews, "hhincome", 8, features).selectExpr(
        "record_id",
        "reported IS NULL AS imputed",
        "reported",
        "predicted",
        "coalesce(reported, predicted) AS income",
    )


def segment_respondents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster respondents into five segments by their risk factors."""
    risk_flags = [
        fair_or_poor() == 1,
        F.expr("smoke100 = 1"),
        F.expr("moveany = 2"),
        finite("_bmi") >= 30,
        has_diabetes() == 1,
        F.expr("insured = 2"),
    ]
    return prediction.segment_profiles(
        read_table(spark, folder, "interviews"), risk_flags
    )
