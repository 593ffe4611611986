"""Unweighted counts and percentages by label, extracts, and the full codebook."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavebook.functions.codes import code_key, code_number, whole_number_sql
from wavebook.functions.numbers import percent_of_count
from wavebook.functions.questionnaire import sampling_frame_weight, get_answer_columns
from wavebook.operators.binding import DICTIONARY_KEY, var_name_in, bind_formats
from wavebook.operators.labeling import attach_labels
from wavebook.operators.profiling import count_values
from wavebook.workspace import checkpoint


def count_labelled(
    interviews: DataFrame, dictionary: DataFrame, variables: Sequence[str]
) -> DataFrame:
    """Count rows (``n_rows``) per year and combination of codes, then attach labels.

    Aggregating first means that a label is looked up once per combination instead of once per row.
    """
    codes = (code_number(name).alias(name) for name in variables)
    counts = interviews.groupBy("survey_year", *codes).agg(F.expr("count(*) AS n_rows"))
    return attach_labels(counts, dictionary, variables)


def frequency_table(
    df: DataFrame, label_col: str, count: str | None = None
) -> DataFrame:
    """Count rows (``n_rows``) per label, including null, with ``sort_pos`` by descending count.

    For pre-aggregated input, ``count`` names the column that holds the row counts.
    """
    counts = df.groupBy(label_col).agg(F.sum(count or F.lit(1)).alias("n_rows"))
    # A single-partition window is safe: the row count is bounded by the format's number of labels.
    largest_first = Window.orderBy(F.desc("n_rows"), F.asc_nulls_last(label_col))
    return counts.withColumn("sort_pos", F.row_number().over(largest_first))


def prevalence(
    df: DataFrame,
    label_col: str,
    values: Collection[str],
    by: Sequence[str],
    top_n: int | None = None,
    count: str | None = None,
) -> DataFrame:
    """Count non-null labels (``n_answers``) and the percentage in ``values`` (``pct``) per group.

    ``top_n`` keeps only the groups with the highest percentages, breaking ties by the group columns.
    """
    row_count = F.col(count) if count else F.lit(1)
    group_stats = (
        df.filter(F.col(label_col).isNotNull())
        .groupBy(*by)
        .agg(
            F.sum(row_count).alias("n_answers"),
            F.sum(
                F.when(F.col(label_col).isin(list(values)), row_count).otherwise(0)
            ).alias("n_cases"),
        )
        .select(*by, "n_answers", percent_of_count("n_cases", "n_answers").alias("pct"))
    )
    if top_n is None:
        return group_stats
    return group_stats.orderBy(F.desc("pct"), *map(F.asc_nulls_last, by)).limit(top_n)


def count_rows_by_year(df: DataFrame, year_col: str = "survey_year") -> DataFrame:
    """Count rows (``n_rows``) per year."""
    return df.groupBy(year_col).agg(F.expr("count(*) AS n_rows"))


def filter_valid_responses(df: DataFrame, variable: str, below: float) -> DataFrame:
    """Keep rows whose answer is less than ``below``, the first non-response code. Drops NaN."""
    return df.filter(F.col(variable) < below)


def preview(df: DataFrame, n_rows: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n_rows`` rows. The result is non-deterministic without ``order_by``."""
    return (df.orderBy(*order_by) if order_by else df).limit(n_rows)


def count_keys(
    df: DataFrame, variables: Sequence[str], totals: Sequence[str] = ()
) -> DataFrame:
    """Count rows and sum ``totals`` per year, ``var_name`` and dictionary key (``code``)."""
    counts = count_values(
        df, {name: whole_number_sql(name) for name in variables}, totals
    )
    return counts.withColumn("code", code_key("value")).drop("value")


def build_codebook(
    interviews: DataFrame, wave_columns: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Compute the row count and weighted percentage per year, format-bound variable and code."""
    answer_cols = {name.upper(): name for name in get_answer_columns(interviews)}
    wave_vars = wave_columns.select(
        "survey_year", F.upper("var_name").alias("var_name")
    )
    wave_vars = wave_vars.filter(var_name_in(answer_cols))
    bindings = checkpoint(
        bind_formats(dictionary).join(wave_vars, wave_vars.columns, "left_semi")
    )
    bound_vars = sorted(bindings.agg(F.collect_set("var_name")).first()[0])

    weighted = interviews.withColumn(
        "weight", F.coalesce(sampling_frame_weight(), F.lit(0.0))
    )
    year_weights = weighted.groupBy("survey_year").agg(
        F.sum("weight").alias("year_weight")
    )
    return (
        count_keys(
            weighted, [answer_cols[name] for name in bound_vars], totals=["weight"]
        )
        .join(bindings, ["survey_year", "var_name"])
        .join(dictionary.withColumn("listed", F.lit(True)), DICTIONARY_KEY, "left")
        .join(year_weights, "survey_year")
        .selectExpr(
            "survey_year",
            "var_name",
            "code",
            "listed IS NOT NULL AS in_dictionary",
            "code_label",
            "n_rows",
            "100 * try_divide(weight, year_weight) AS weighted_pct",
        )
    )
