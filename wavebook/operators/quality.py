"""Interview data quality checks: invalid records, item nonresponse and sentinel masking errors."""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavebook.functions.codes import SENTINEL_CODES, code_number_sql, key_number
from wavebook.functions.numbers import finite_sql, nan_as_null
from wavebook.functions.questionnaire import (
    sampling_frame_weight,
    has_respondent_key,
    interview_date,
    get_numeric_answer_columns,
    state_code,
)
from wavebook.operators.binding import var_name_in
from wavebook.operators.profiling import count_values, summarize_variables
from wavebook.operators.scaling import broadcast_if_small
from wavebook.session import empty_frame

_SENTINEL_NUMBERS = frozenset(int(code) for code in SENTINEL_CODES if code.isdigit())


def build_record_checks() -> dict[str, Column]:
    """Return the failure condition of each record-level check, keyed by problem name."""
    year_offset = F.year(interview_date()) - F.col("survey_year")
    return {
        "no_key": ~has_respondent_key(),
        "bad_weight": sampling_frame_weight().isNull(),
        "bad_date": ~year_offset.isin(0, 1).eqNullSafe(True),
        "bad_code": ~nan_as_null("genhlth").isin(1, 2, 3, 4, 5, 7, 9),
        "broken_skip": nan_as_null("smokenow").isNotNull()
        & F.expr("NOT smoke100 <=> 1"),
    }


def flag_problems(interviews: DataFrame) -> DataFrame:
    """Add a ``problems`` array of failed checks. Duplicate detection shuffles only record IDs."""
    duplicate_flags = interviews.groupBy("record_id").agg(
        F.expr("count(*) > 1 AS repeated")
    )
    duplicates = broadcast_if_small(duplicate_flags.filter("repeated"))
    checks = {"repeated": F.col("repeated"), **build_record_checks()}
    problems = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
    flagged = interviews.join(duplicates, "record_id", "left").withColumn(
        "problems", problems
    )
    return flagged.drop("repeated")


def _collect_nonresponse_codes(
    interviews: DataFrame, rules: DataFrame
) -> dict[str, set[int]]:
    """Map numeric variables to integer nonresponse codes, collecting at most one row per column."""
    columns = {name.upper(): name for name in get_numeric_answer_columns(interviews)}
    codes_df = (
        rules.filter(var_name_in(columns) & F.col("missing_codes").isNotNull())
        .select("var_name", F.explode_outer("missing_codes").alias("code"))
        .groupBy("var_name")
        .agg(F.collect_set(key_number("code")))
    )
    return {columns[name]: set(codes) for name, codes in sorted(codes_df.collect())}


def _code_in_sql(name: str, codes: set[int]) -> str:
    return f"({code_number_sql(name)} IN ({', '.join(map(str, codes)) or 'NULL'}))"


def item_nonresponse(interviews: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the nonresponse rate by year and state for each question with nonresponse codes."""
    missing_codes = _collect_nonresponse_codes(
        interviews, rules.filter("size(missing_codes) > 0")
    )
    if not missing_codes:
        return empty_frame(
            interviews.sparkSession,
            "survey_year smallint, state_code double, var_name string, n_asked bigint, "
            "n_nonanswers bigint, nonresponse_rate double",
        )
    nonresponse_exprs = {
        name: f"if({finite_sql(name)} IS NULL, NULL, {_code_in_sql(name, codes)} <=> true)"
        for name, codes in missing_codes.items()
    }
    counts = summarize_variables(
        interviews.select("*", state_code()),
        ["survey_year", "state_code"],
        nonresponse_exprs,
        "count({0}) AS n_asked, count_if({0}) AS n_nonanswers",
    )
    return counts.filter("n_asked > 0").selectExpr(
        "*", "n_nonanswers / n_asked AS nonresponse_rate"
    )


def audit_sentinel_masking(interviews: DataFrame, rules: DataFrame) -> DataFrame:
    """Report masked valid answers ('erased') and unmasked nonresponse codes ('missed') by year."""
    missing_codes = _collect_nonresponse_codes(interviews, rules)
    # Count all other finite values under one unused code to keep grouping cardinality low.
    mismatches = {
        name: codes ^ _SENTINEL_NUMBERS for name, codes in missing_codes.items()
    }
    other_code = next(
        c for c in count() if all(c not in codes for codes in mismatches.values())
    )
    exprs = {
        name: f"CASE WHEN {_code_in_sql(name, codes)} THEN {code_number_sql(name)} "
        f"WHEN {finite_sql(name)} IS NOT NULL THEN {other_code} END"
        for name, codes in mismatches.items()
    }
    n_finite = F.sum("n_rows").over(Window.partitionBy("survey_year", "var_name"))
    finding = F.when(F.col("value").isin(*_SENTINEL_NUMBERS), "erased").otherwise(
        "missed"
    )
    return (
        count_values(interviews, exprs)
        .filter("value IS NOT NULL")
        .withColumns({"affected_share": F.col("n_rows") / n_finite, "finding": finding})
        .filter(F.col("value") != other_code)
        .withColumn("code", F.col("value").cast("string"))
        .select(
            "survey_year", "var_name", "code", "finding", "n_rows", "affected_share"
        )
    )
