"""Column definitions for the health questionnaire: weights, renamed questions and outcomes.

The estimators take these as arguments, so supporting another questionnaire only requires new
expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from wavebook.functions.codes import code_number
from wavebook.functions.numbers import category, nan_as_null

# The first year that sampled both landline and mobile phones, and each frame's weight column.
FRAME_CHANGE_YEAR = 2011
PRE_CUTOVER_WEIGHT = "_finalwt"
POST_CUTOVER_WEIGHT = "_llcpwt"

# Ingestion metadata columns, as opposed to interview answers.
RECORD_COLUMNS = ("record_id", "survey_year", "received_at")

# A respondent's composite key, and the sort columns that determine their latest record.
RESPONDENT_KEY = ["survey_year", "_state", "seqno"]
VERSION_ORDER = ["received_at", "record_id"]

# Variables that can have labels. Excludes identifiers, dates, remarks and weights.
CODED_VARIABLES = """
    _state callend district calllang phonetyp sex sexvar age _ageg5yr school hhincome jobstat
    homelife kids genhlth menthlth bodydays sleephrs diabete2 diabete3 diabete4 diabonst bphigh4
    heartdx wheeze smoke100 smokenow vapenow drinkfrq moveany beltuse insured lastseen _bmi
""".split()

# Quantitative variables, whose values can be ordered.
MEASURED_VARIABLES = ("age", "_bmi", PRE_CUTOVER_WEIGHT, POST_CUTOVER_WEIGHT)

FAIR_OR_POOR_LABELS = ("Fair", "Poor")


def get_answer_columns(interviews_df: DataFrame) -> list[str]:
    """Return the names of the answer columns, excluding record metadata."""
    return [name for name in interviews_df.columns if name not in RECORD_COLUMNS]


def get_numeric_answer_columns(interviews_df: DataFrame) -> list[str]:
    """Return the names of the numeric (double) answer columns."""
    return [
        field.name for field in interviews_df.schema if field.dataType == DoubleType()
    ]


def valid_weight(name: str) -> Column:
    """Return the weight if it is finite and positive, else null."""
    return F.expr(f"CASE WHEN {name} > 0 AND {name} < double('inf') THEN {name} END")


def sampling_frame_weight(
    cutover_year: int = FRAME_CHANGE_YEAR, year_col: str = "survey_year"
) -> Column:
    """Return the valid weight for the row's sampling frame, with no fallback to the other frame."""
    return F.when(
        F.expr(f"{year_col} >= {cutover_year}"), valid_weight(POST_CUTOVER_WEIGHT)
    ).otherwise(valid_weight(PRE_CUTOVER_WEIGHT))


def state_code() -> Column:
    """Return ``_state`` as ``state_code``, with NaN normalized to null."""
    return nan_as_null("_state").alias("state_code")


def district_code() -> Column:
    """Return the district as a numeric ``district_code``; null for nonresponse or invalid text."""
    code = code_number("district")
    return F.when((code > 0) & ~code.isin(777, 999), code).alias("district_code")


def has_respondent_key() -> Column:
    """Check that the respondent's state and sequence number are neither null nor NaN."""
    return nan_as_null("_state").isNotNull() & nan_as_null("seqno").isNotNull()


def interview_date() -> Column:
    """Parse ``idate`` as MMDDYYYY, or as MMDDYY in the 1900s. Invalid dates become null."""
    return F.expr(r"""CASE WHEN idate RLIKE r'\A([0-9]{6}|[0-9]{8})\z' THEN date(
        try_make_timestamp_ntz(
            int(substr(idate, 5)) + if(length(idate) = 6, 1900, 0),
            int(substr(idate, 1, 2)), int(substr(idate, 3, 2)), 0, 0, 0)) END""")


def reported_sex() -> Column:
    """Return the reported sex from the column used in the row's survey year."""
    return F.expr("if(survey_year >= 2019, sexvar, sex)")


def sex_code() -> Column:
    """Return 1 for male and 2 for female, else null."""
    return F.when(reported_sex().isin(1, 2), reported_sex().cast("int"))


def age_band() -> Column:
    """Return the five-year age band if it is between 1 and 13, else null."""
    return category("_ageg5yr", 1, 13)


def adult_age() -> Column:
    """Return the age in years if it is between 18 and 99, else null."""
    return F.expr("CASE WHEN age >= 18 AND age <= 99 THEN age END")


def yes_no_indicator(name: str) -> Column:
    """Recode a yes/no answer from 1/2 to 1/0; other values become null."""
    return F.expr(f"CASE {name} WHEN 1 THEN 1D WHEN 2 THEN 0D END")


def fair_or_poor() -> Column:
    """Return 1 for fair or poor general health, 0 for better health, and null for nonresponse."""
    return F.expr(
        "CASE WHEN genhlth IN (4, 5) THEN 1D WHEN genhlth IN (1, 2, 3) THEN 0D END"
    )


def has_diabetes() -> Column:
    """Recode the year's diabetes question: 1 if diagnosed, 0 for other valid answers, else null."""
    answer = (
        "CASE WHEN survey_year <= 2010 THEN diabete2 WHEN survey_year <= 2018 THEN diabete3 "
        "ELSE diabete4 END"
    )
    return F.expr(
        f"CASE WHEN {answer} = 1 THEN 1D WHEN {answer} IN (2, 3, 4) THEN 0D END"
    )


def unhealthy_days(name: str) -> Column:
    """Return unhealthy days in the past month, mapping 88 ("none") to 0 and nonresponse to null."""
    return F.expr(
        f"CASE WHEN {name} >= 1 AND {name} <= 30 THEN {name} WHEN {name} = 88 THEN 0 END"
    )
