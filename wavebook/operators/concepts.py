"""Harmonize answers by concept, the shared name for variables that ask the same question."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wavebook.functions.codes import code_number
from wavebook.functions.constants import literal_column
from wavebook.functions.questionnaire import get_numeric_answer_columns
from wavebook.operators.binding import var_name_in

_ANSWERS_SCHEMA = (
    "array<struct<concept: string, source_var: string, asked: boolean, code: bigint>>"
)


def resolve_concept_sources(wave_columns: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each rule with the ``years`` in which its variable is its concept's first column."""
    concept_rules = rules.filter("concept IS NOT NULL")
    return (
        wave_columns.withColumn("var_name", F.upper("var_name"))
        .join(concept_rules, "var_name")
        .groupBy("survey_year", "concept")
        .agg(F.expr("min_by(var_name, column_id) AS var_name"))
        .groupBy("var_name")
        .agg(F.collect_list("survey_year").alias("years"))
        .join(concept_rules, "var_name")
    )


def harmonize(
    interviews: DataFrame, wave_columns: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return one row per distinct record and concept, with the code from the year's source variable.

    Nonresponse codes become null. Sources are collected to the driver, since there is at most one
    per numeric column.
    """
    numeric_columns = {
        name.upper(): name for name in get_numeric_answer_columns(interviews)
    }
    sources = resolve_concept_sources(
        wave_columns, rules.filter(var_name_in(numeric_columns))
    ).collect()

    def build_answer_struct(source: Row) -> Column:
        code = code_number(numeric_columns[source.var_name])
        missing_codes = literal_column(
            list(filter(None, source.missing_codes or ())), "array<string>"
        )
        return F.struct(
            F.lit(source.concept),
            F.lit(source.var_name),
            F.array_contains(
                literal_column(source.years, "array<smallint>"), F.col("survey_year")
            ),
            F.when(~F.array_contains(missing_codes, code.cast("string")), code),
        )

    source_columns = (numeric_columns[source.var_name] for source in sources)
    return (
        interviews.select("record_id", "survey_year", *source_columns)
        .distinct()
        .select(
            "record_id",
            "survey_year",
            F.inline(F.array(*map(build_answer_struct, sources)).cast(_ANSWERS_SCHEMA)),
        )
        .filter("asked")
        .selectExpr(
            "record_id", "concept", "survey_year", "source_var", "code AS answer_code"
        )
    )
