"""Queries that validate, correct, profile and audit the interviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavebook.functions.numbers import nan_as_null
from wavebook.functions.questionnaire import state_code
from wavebook.operators import comparability, profiling, quality
from wavebook.plans.corrections import RespondentStore
from wavebook.plans.screening import ScreenedInterviews
from wavebook.session import tune_for_wide_rows
from wavebook.sources.tables import read_table, read_tables
from wavebook.workspace import new_folder


def validate_interviews(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid and quarantined interviews separately and return each invalid record's errors."""
    tune_for_wide_rows(spark)
    screened = ScreenedInterviews(spark, new_folder(spark, "screened"))
    screened.write(read_table(spark, folder, "interviews"))
    return screened.problems()


def merge_corrections(
    spark: SparkSession, folder: str, cutoff: str = "2020-01-01T00:00:00Z"
) -> DataFrame:
    """Load the records received before ``cutoff``, then upsert the rest.

    Returns the latest record for each respondent.
    """
    interviews = read_table(spark, folder, "interviews")
    is_before_cutoff = F.col("received_at") < F.lit(cutoff).cast("timestamp")
    respondents = RespondentStore(spark, new_folder(spark, "respondents"))
    respondents.upsert(interviews.filter(is_before_cutoff))
    respondents.upsert(interviews.filter(~is_before_cutoff))
    response_columns = (
        nan_as_null(name).alias(name) for name in ("genhlth", "hhincome")
    )
    return respondents.latest.read().select(
        "survey_year",
        state_code(),
        "seqno",
        "record_id",
        *response_columns,
        "n_versions"
    )


def variable_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute missing and distinct counts, range and mean for each numeric variable and year."""
    tune_for_wide_rows(spark)
    return profiling.profile_variables(read_table(spark, folder, "interviews"))


def approx_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles for each numeric variable and year."""
    tune_for_wide_rows(spark)
    return profiling.approx_quantiles(read_table(spark, folder, "interviews"))


def approx_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each variable's cardinality to distinguish codes from measures and IDs."""
    tune_for_wide_rows(spark)
    return profiling.approx_distinct_values(read_table(spark, folder, "interviews"))


def precision_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find variables that need double precision and measure the loss from downcasting them."""
    tune_for_wide_rows(spark)
    return profiling.measure_precision_loss(read_table(spark, folder, "interviews"))


def item_nonresponse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each question's nonresponse rate by year and state."""
    tune_for_wide_rows(spark)
    return quality.item_nonresponse(
        *read_tables(spark, folder, "interviews", "variable_rules")
    )


def sentinel_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between the global sentinel list and each variable's nonresponse codes."""
    tune_for_wide_rows(spark)
    return quality.audit_sentinel_masking(
        *read_tables(spark, folder, "interviews", "variable_rules")
    )


def answer_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Measure year-over-year drift in each question's weighted responses, resolving renames."""
    tune_for_wide_rows(spark)
    return comparability.compute_response_drift(
        *read_tables(spark, folder, "interviews", "variable_rules")
    )
