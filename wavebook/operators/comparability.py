"""Measure drift in each question's response distribution to check whether years are comparable."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavebook.functions.codes import whole_number_sql
from wavebook.functions.numbers import snap_to_zero
from wavebook.functions.questionnaire import get_numeric_answer_columns
from wavebook.operators.binding import var_name_in
from wavebook.operators.estimates import with_weight
from wavebook.operators.profiling import count_values
from wavebook.workspace import checkpoint


def compute_response_drift(interviews: DataFrame, rules: DataFrame) -> DataFrame:
    """Compare each question's weighted response distribution with its previous available year.

    A question is identified by the concept in a numeric variable's rule, falling back to the
    variable name, so it is tracked across renames. ``distance`` is the total variation distance
    between the two years' code distributions, from 0 to 1. The interviews are scanned once and
    aggregated to one row per question, year and code.
    """
    numeric_columns = {
        name.upper(): name for name in get_numeric_answer_columns(interviews)
    }
    questions = rules.filter(var_name_in(numeric_columns)).selectExpr(
        "var_name", "nvl(concept, var_name) AS question"
    )
    question_columns = [
        numeric_columns[name]
        for name in questions.agg(F.collect_set("var_name")).first()[0]
    ]
    value_exprs = {
        name: whole_number_sql(name)
        for name in sorted(question_columns or numeric_columns.values())
    }
    keys = ["question", "survey_year"]
    code_totals = checkpoint(
        count_values(with_weight(interviews), value_exprs, totals=["weight"])
        .filter("value IS NOT NULL")
        .join(questions, "var_name")
        .groupBy(*keys, "value")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("weight").alias("weight"))
    )
    year_window = Window.partitionBy("question").orderBy("survey_year")
    year_totals = code_totals.groupBy(*keys).agg(
        F.lag("survey_year").over(year_window).alias("previous_year"),
        F.lead("survey_year").over(year_window).alias("next_year"),
        F.sum("n_rows").alias("n_answers"),
        F.sum("weight").alias("year_weight"),
    )
    # A code's share is added in its own year's comparison and subtracted in the next year's.
    signed_years_sql = "stack(2, survey_year, 1, next_year, -1) AS (survey_year, sign)"
    drift = (
        code_totals.join(year_totals, keys)
        .selectExpr(
            "question", "value", "weight / year_weight AS share", signed_years_sql
        )
        .groupBy(*keys, "value")
        .agg(F.expr("sum(sign) AS balance"), F.expr("abs(sum(sign * share)) AS moved"))
        .groupBy(*keys)
        .agg(
            F.expr("count_if(balance > 0) AS n_new_codes"),
            F.expr("count_if(balance < 0) AS n_lost_codes"),
            snap_to_zero(F.expr("least(sum(moved) / 2, 1)")).alias("distance"),
        )
    )
    year_pairs = year_totals.filter("previous_year IS NOT NULL").drop(
        "next_year", "year_weight"
    )
    return year_pairs.join(drift, keys)
