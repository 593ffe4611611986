"""Weighted population estimates.

An *outcome* is a numeric expression that is null where the respondent gave no answer. A *weight* is
null where it is invalid, and defaults to the weight of each year's sampling frame. Every estimate
pre-aggregates rows to sums per group, so skew (a state with a third of the rows) adds no cost.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavebook.functions.numbers import category
from wavebook.functions.questionnaire import sampling_frame_weight, state_code
from wavebook.operators.scaling import running_totals

GroupColumns = Sequence[Column | str]


def with_weight(df: DataFrame, weight: Column | None = None) -> DataFrame:
    """Add a ``weight`` column and drop the rows where it is null."""
    weighted = df.withColumn(
        "weight", sampling_frame_weight() if weight is None else weight
    )
    return weighted.filter("weight IS NOT NULL")


def weighted_sums(
    df: DataFrame, outcome: Column, by: GroupColumns, weight: Column | None = None
) -> DataFrame:
    """Compute ``n_answers``, ``weight_sum``, ``weighted_total``, ``squared_weights`` per group."""
    answers = (
        with_weight(df, weight)
        .withColumn("outcome", outcome)
        .filter("outcome IS NOT NULL")
    )
    return answers.groupBy(*by).agg(
        F.expr("count(*) AS n_answers"),
        F.expr("sum(weight) AS weight_sum"),
        F.expr("sum(double(weight) * outcome) AS weighted_total"),
        F.expr("sum(double(weight) * weight) AS squared_weights"),
    )


def weighted_estimates(
    df: DataFrame,
    measures: Mapping[str, Column],
    by: GroupColumns,
    weight: Column | None = None,
) -> DataFrame:
    """Estimate the population total and mean of each named outcome per group, in one pass."""
    measure_structs = (
        F.struct(F.lit(name).alias("measure"), outcome.cast("double").alias("value"))
        for name, outcome in measures.items()
    )
    unpivoted = df.select("*", F.inline(F.array(*measure_structs)))
    sums = weighted_sums(unpivoted, F.col("value"), [*by, "measure"], weight).drop(
        "squared_weights"
    )
    return sums.selectExpr("*", "weighted_total / weight_sum AS weighted_mean")


def state_map(
    df: DataFrame, outcome: Column, n_classes: int = 5, weight: Column | None = None
) -> DataFrame:
    """Compute each state's weighted percentage, rank and choropleth class per year."""
    sums = weighted_sums(df, outcome, ["survey_year", state_code()], weight)
    year_window = Window.partitionBy("survey_year")
    return (
        sums.filter("state_code IS NOT NULL")
        # Round twice so that floating-point summation order cannot break an exact tie.
        .withColumn(
            "pct", F.expr("round(round(100 * (weighted_total / weight_sum), 10), 1)")
        )
        .withColumn("state_rank", F.rank().over(year_window.orderBy(F.desc("pct"))))
        .withColumn("n_states", F.count("*").over(year_window))
        .selectExpr(
            "survey_year",
            "state_code",
            "n_answers",
            "pct",
            "state_rank",
            f"int(1 + {n_classes}L * (state_rank - 1) div n_states) AS map_class",
        )
    )


def standard_population(
    targets: DataFrame, year: int, margin: str = "age"
) -> DataFrame:
    """Sum adults across all states into a ``standard_count`` per ``category`` of a margin."""
    margin_targets = targets.filter(
        (F.col("survey_year") == year) & (F.col("margin") == margin)
    )
    by_category = margin_targets.filter("adults > 0").groupBy("category")
    return by_category.agg(F.expr("sum(double(adults)) AS standard_count"))


def standardized_prevalence(
    df: DataFrame,
    outcome: Column,
    by: GroupColumns,
    band_col: str,
    standard_pop: DataFrame,
    weight: Column | None = None,
) -> DataFrame:
    """Compute ``crude`` and directly standardized (``adjusted``) prevalence per group."""
    band_sums = weighted_sums(
        df, outcome, [*by, F.col(band_col).alias("category")], weight
    )
    grouped = band_sums.join(standard_pop, "category").groupBy(
        *band_sums.columns[: len(by)]
    )
    expected_cases_sql = "sum(weighted_total / weight_sum * standard_count)"
    return grouped.agg(
        F.expr("int(count(*)) AS n_bands"),
        F.expr("sum(weighted_total) / sum(weight_sum) AS crude"),
        F.expr(f"{expected_cases_sql} / sum(standard_count) AS adjusted"),
    )


def crosstab(
    df: DataFrame,
    rows: tuple[str, int],
    columns: tuple[str, int],
    weight: Column | None = None,
) -> DataFrame:
    """Cross-tabulate two variables per year, including empty cells.

    ``rows`` and ``columns`` are ``(variable name, maximum code)`` pairs; codes start at 1.
    """
    (row_var, n_rows), (column_var, n_columns) = rows, columns
    codes = [
        category(name, 1, max_code).alias(name) for name, max_code in (rows, columns)
    ]
    entry_sql = f"struct(array({row_var}, {column_var}), struct(n_answers, weight_sum))"
    all_cells = (
        weighted_sums(df, F.lit(1), ["survey_year", *codes], weight)
        .dropna(subset=[row_var, column_var])
        .groupBy("survey_year")
        .agg(F.expr(f"map_from_entries(collect_list({entry_sql})) AS cells"))
        .withColumn(row_var, F.expr(f"explode(sequence(1, {n_rows}))"))
        .withColumn(column_var, F.expr(f"explode(sequence(1, {n_columns}))"))
        .selectExpr(
            "survey_year",
            row_var,
            column_var,
            f"nvl(cells[array({row_var}, {column_var})].n_answers, 0) AS n_rows",
            f"nvl(cells[array({row_var}, {column_var})].weight_sum, 0) AS weight_sum",
        )
    )

    def percent_of(*margin_cols: str) -> Column:
        total = F.sum("weight_sum").over(
            Window.partitionBy("survey_year", *margin_cols)
        )
        return 100 * F.try_divide("weight_sum", total)

    return all_cells.withColumns(
        {
            "row_pct": percent_of(row_var),
            "column_pct": percent_of(column_var),
            "total_pct": percent_of(),
        }
    )


def prevalence_cube(
    df: DataFrame,
    outcome: Column,
    dimensions: GroupColumns,
    min_answers: int = 50,
    weight: Column | None = None,
) -> DataFrame:
    """Compute prevalence for every grouping set, suppressing it in groups below ``min_answers``.

    ``rolled_up`` is a bitmask of the omitted dimensions, with the first as the highest bit. Rows
    are pre-aggregated to the finest grain before the cube replicates them to every grouping set.
    """
    base_sums = weighted_sums(df, outcome, dimensions, weight)
    dimension_cols = base_sums.columns[: len(dimensions)]
    prevalence_sql = f"if(sum(n_answers) >= {min_answers}, sum(weighted_total) / sum(weight_sum), NULL)"
    cube = base_sums.cube(*dimension_cols).agg(
        F.expr("int(grouping_id()) AS rolled_up"),
        F.expr("sum(n_answers) AS n_answers"),
        F.expr(f"{prevalence_sql} AS prevalence"),
    )
    return cube.select("rolled_up", *dimension_cols, "n_answers", "prevalence")


def weighted_quantiles(
    df: DataFrame,
    outcome: Column,
    by: Sequence[str],
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
    weight: Column | None = None,
) -> DataFrame:
    """Return the smallest ``value`` per group whose cumulative weight reaches each percentile."""
    value_sums = weighted_sums(df, outcome, [*by, outcome.alias("value")], weight)
    cumulative = running_totals(
        value_sums.select(*by, "value", "weight_sum", "n_answers"),
        by,
        ["value"],
        weight=F.col("weight_sum"),
        answers=F.col("n_answers"),
    )
    # The tolerance prevents floating-point error in the sums from breaking an exact tie.
    reaches_percentile = "running_weight / total_weight >= percentile / 100 - 1e-13"
    return (
        cumulative.withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .filter(reaches_percentile)
        .groupBy(*by, "percentile")
        .agg(F.expr("min(value) AS value"), F.expr("max(total_answers) AS n_answers"))
    )
