"""Exact and approximate profiling statistics per variable and year. Each job scans the data once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavebook.functions.constants import literal_column
from wavebook.functions.numbers import finite_sql
from wavebook.functions.questionnaire import (
    get_numeric_answer_columns,
    get_answer_columns,
)
from wavebook.functions.text import quote_name

_FLOAT32_MAX = (2 - 2**-23) * 2.0**127


def _variable_name(variables: Sequence[str]) -> Column:
    """Return the upper-case name of the variable at index ``pos`` as a ``var_name`` column."""
    names = literal_column([name.upper() for name in variables], "array<string>")
    return names[F.col("pos")].alias("var_name")


def count_values(
    df: DataFrame, value_exprs: Mapping[str, str], totals: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows`` and sums of ``totals`` per year, ``var_name`` and ``value``, including nulls.

    ``value_exprs`` maps each variable to the SQL expression for its value. Variables are identified
    by index until after the aggregation, which keeps the grouping keys fixed-width.
    """
    # Build the array in a separate projection, as Spark may skip codegen inside a generator.
    array_df = df.selectExpr(
        "survey_year", *totals, f"array({', '.join(value_exprs.values())}) AS cells"
    )
    exploded_df = array_df.selectExpr(
        "survey_year", *totals, "posexplode_outer(cells) AS (pos, value)"
    )
    counts_df = exploded_df.groupBy("survey_year", "pos", "value").agg(
        F.expr("count(*) AS n_rows"), *(F.sum(name).alias(name) for name in totals)
    )
    return counts_df.select("*", _variable_name(list(value_exprs))).drop("pos")


def summarize_variables(
    df: DataFrame,
    group_cols: Sequence[str],
    value_exprs: Mapping[str, str],
    agg_template: str,
) -> DataFrame:
    """Aggregate all variables in one pass, then unpivot to one row per group and ``var_name``.

    ``agg_template`` lists the SQL aggregates, with ``{0}`` as a placeholder for a variable's value.
    """
    exprs_by_alias = {
        f"value_{index}": expr for index, expr in enumerate(value_exprs.values())
    }
    structs_sql = ", ".join(
        f"struct({agg_template.format(alias)})" for alias in exprs_by_alias
    )
    return (
        df.selectExpr(
            *group_cols,
            *(f"{expr} AS {alias}" for alias, expr in exprs_by_alias.items()),
        )
        .groupBy(*group_cols)
        .agg(F.expr(f"array({structs_sql}) AS summaries"))
        .selectExpr(*group_cols, "posexplode(summaries) AS (pos, summary)")
        .select(*group_cols, _variable_name(list(value_exprs)), "summary.*")
    )


def _finite_values(interviews: DataFrame) -> dict[str, str]:
    return {name: finite_sql(name) for name in get_numeric_answer_columns(interviews)}


def profile_variables(interviews: DataFrame) -> DataFrame:
    """Compute yearly filled, missing and exact distinct counts, range and mean per numeric variable."""
    counts_df = count_values(interviews, _finite_values(interviews))
    n_filled_sql = "sum(if(value IS NULL, 0, n_rows))"
    return counts_df.groupBy("survey_year", "var_name").agg(
        F.expr(f"{n_filled_sql} AS n_filled"),
        F.expr(f"sum(n_rows) - {n_filled_sql} AS n_missing"),
        F.expr("count(value) AS n_distinct"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
        F.expr(f"try_divide(sum(value * n_rows), {n_filled_sql}) AS mean_value"),
    )


def measure_precision_loss(interviews: DataFrame) -> DataFrame:
    """Report variables that lose precision as float32, with distinct counts before and after."""
    float32_stats_df = (
        count_values(interviews, _finite_values(interviews))
        .filter(F.abs("value") <= _FLOAT32_MAX)
        .groupBy("survey_year", "var_name", F.expr("float(value) AS narrow"))
        .agg(
            F.expr("sum(n_rows) AS n_values"),
            F.expr("sum(if(value = float(value), 0, n_rows)) AS n_changed"),
            F.expr("max(abs(value - float(value))) AS max_error"),
            F.expr("count(*) AS n_distinct"),
        )
    )
    variable_stats_df = float32_stats_df.groupBy("survey_year", "var_name").agg(
        F.expr("sum(n_values) AS n_values"),
        F.expr("sum(n_changed) AS n_changed"),
        F.expr("max(max_error) AS max_error"),
        F.expr("sum(n_distinct) AS n_distinct"),
        F.expr("count(*) AS n_distinct_narrowed"),
    )
    return variable_stats_df.filter("n_changed > 0")


def approx_quantiles(
    interviews: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate yearly quantiles per numeric variable, with relative rank error <= 1 / ``accuracy``."""
    probabilities_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    agg_template = f"count({{0}}) AS n_values, percentile_approx({{0}}, array({probabilities_sql}), {accuracy}) AS found"
    return (
        summarize_variables(
            interviews, ["survey_year"], _finite_values(interviews), agg_template
        )
        .selectExpr("*", "posexplode(found) AS (pos, estimate)")
        .withColumn("percentile", F.lit(list(percentiles))[F.col("pos")])
        .select("survey_year", "var_name", "percentile", "n_values", "estimate")
    )


def approx_distinct_values(
    interviews: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate each variable's distinct count per year and overall (the row with a null year).

    Yearly HyperLogLog sketches are merged for the overall estimate. The default precision has a
    standard error of 0.8%, and small counts are exact.
    """
    numeric_cols = get_numeric_answer_columns(interviews)

    def build_hash_sql(name: str) -> str:
        column = quote_name(name)
        is_missing = (
            f"{column} IS NULL OR isnan({column})"
            if name in numeric_cols
            else f"{column} IS NULL"
        )
        return f"if({is_missing}, NULL, xxhash64({column}))"

    value_exprs = {
        name: build_hash_sql(name) for name in get_answer_columns(interviews)
    }
    agg_template = (
        f"count({{0}}) AS n_values, hll_sketch_agg({{0}}, {precision_bits}) AS sketch"
    )
    estimate_sql = "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(n_values))"
    return (
        summarize_variables(interviews, ["survey_year"], value_exprs, agg_template)
        .filter("n_values > 0")
        .groupingSets(
            [["var_name", "survey_year"], ["var_name"]], "var_name", "survey_year"
        )
        .agg(
            F.expr("sum(n_values) AS n_values"), F.expr(f"{estimate_sql} AS n_distinct")
        )
    )
