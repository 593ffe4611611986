"""Queries that attach value labels to interviews and count responses by label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavebook.functions.codes import label_name
from wavebook.functions.numbers import nan_as_null
from wavebook.functions.questionnaire import (
    CODED_VARIABLES,
    FAIR_OR_POOR_LABELS,
    POST_CUTOVER_WEIGHT,
    MEASURED_VARIABLES,
)
from wavebook.operators import bands, binding, concepts, drift, frequencies, labeling
from wavebook.operators.years import Years, in_years
from wavebook.session import tune_for_wide_rows
from wavebook.sources.tables import read_table, read_tables


def yearly_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest dictionary entries for each year."""
    return binding.get_latest_dictionary(read_table(spark, folder, "code_labels"))


def _count_labelled(
    spark: SparkSession, folder: str, variables: list[str], years: Years = None
) -> DataFrame:
    interviews = in_years(read_table(spark, folder, "interviews"), years)
    dictionary = in_years(yearly_dictionary(spark, folder), years)
    return frequencies.count_labelled(interviews, dictionary, variables)


def resolve_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the format and resolution method for every variable in a year's data or layouts."""
    columns, layouts, labels, rules = read_tables(
        spark, folder, "wave_columns", "layout_entries", "code_labels", "variable_rules"
    )
    key_exprs = ["survey_year", "upper(var_name) AS var_name"]
    variables = (
        columns.selectExpr(*key_exprs).union(layouts.selectExpr(*key_exprs)).distinct()
    )
    return binding.resolve_formats(variables, labels, rules)


def mask_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each year's dictionary as used for labelling, with sentinel code labels masked."""
    return binding.mask_sentinels(yearly_dictionary(spark, folder)).drop("entry_id")


def code_key(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows by year, coded variable and dictionary lookup key."""
    tune_for_wide_rows(spark)
    counts = frequencies.count_keys(
        read_table(spark, folder, "interviews"), CODED_VARIABLES
    )
    return counts.select("survey_year", "var_name", "code", "n_rows")


def dictionary_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find codes that are added, removed or relabelled between years."""
    return drift.dictionary_drift(yearly_dictionary(spark, folder))


def attach_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label every interview using the default rules."""
    tune_for_wide_rows(spark)
    interviews = read_table(spark, folder, "interviews")
    labelled = labeling.attach_labels(
        interviews, yearly_dictionary(spark, folder), CODED_VARIABLES
    )
    return labelled.selectExpr(
        "record_id", "survey_year", *map(label_name, CODED_VARIABLES)
    )


def attach_labels_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Label every interview using the analyst-defined rules, which preserve all valid responses."""
    tune_for_wide_rows(spark)
    interviews, rules = read_tables(spark, folder, "interviews", "variable_rules")
    dictionary = yearly_dictionary(spark, folder)
    labelled = labeling.attach_corrected_labels(
        interviews, dictionary, rules, CODED_VARIABLES
    )
    return labelled.selectExpr(
        "record_id", "survey_year", *map(label_name, CODED_VARIABLES)
    )


def attach_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each interview's within-year percentile for age, body mass index and survey weight."""
    tune_for_wide_rows(spark)
    interviews, rules = read_tables(spark, folder, "interviews", "variable_rules")
    labelled = bands.attach_bands(interviews, MEASURED_VARIABLES, rules)
    return labelled.selectExpr(
        "record_id", "survey_year", *map(label_name, MEASURED_VARIABLES)
    )


def harmonize_variables(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's response for every concept, resolving variable renames across years."""
    return concepts.harmonize(
        *read_tables(spark, folder, "interviews", "wave_columns", "variable_rules")
    )


def prevalence_by_state_year(
    spark: SparkSession, folder: str, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` state-year groups by prevalence of fair or poor health."""
    counts = _count_labelled(spark, folder, ["_state", "genhlth"])
    rates = frequencies.prevalence(
        counts,
        "genhlth_lbl",
        FAIR_OR_POOR_LABELS,
        ["_state_lbl", "survey_year"],
        top_n,
        "n_rows",
    )
    return rates.toDF("state_lbl", "survey_year", "n_answers", "pct_fair_poor")


def prevalence_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage reporting fair or poor health in each year."""
    counts = _count_labelled(spark, folder, ["genhlth"])
    rates = frequencies.prevalence(
        counts, "genhlth_lbl", FAIR_OR_POOR_LABELS, ["survey_year"], count="n_rows"
    )
    return rates.withColumnRenamed("pct", "pct_fair_poor").orderBy("survey_year")


def label_frequency(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """Count one year's respondents by general health label, in descending order of frequency."""
    counts = _count_labelled(spark, folder, ["genhlth"], [year])
    return frequencies.frequency_table(counts, "genhlth_lbl", count="n_rows")


def respondents_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows by survey year."""
    return frequencies.count_rows_by_year(read_table(spark, folder, "interviews"))


def preview(spark: SparkSession, folder: str, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` records with all their variables and labels."""
    first_rows = frequencies.preview(
        read_table(spark, folder, "interviews"), n_rows, ["record_id"]
    )
    return labeling.attach_labels(
        first_rows, yearly_dictionary(spark, folder), CODED_VARIABLES
    )


def valid_responses(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """Return one year's valid general health responses with state and weight for downstream use."""
    interviews = in_years(read_table(spark, folder, "interviews"), [year])
    dictionary = in_years(yearly_dictionary(spark, folder), [year])
    responses = frequencies.filter_valid_responses(interviews, "genhlth", below=7)
    return labeling.attach_labels(responses, dictionary, ["_state"]).select(
        "record_id",
        F.col("_state_lbl").alias("state_lbl"),
        "genhlth",
        nan_as_null(POST_CUTOVER_WEIGHT).alias("weight"),
    )


def codebook_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full codebook, with code frequencies for each coded variable and year."""
    tune_for_wide_rows(spark)
    interviews, columns = read_tables(spark, folder, "interviews", "wave_columns")
    return frequencies.build_codebook(
        interviews, columns, yearly_dictionary(spark, folder)
    )
