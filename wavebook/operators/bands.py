"""Per-year quantile bands for labelling measurements that have no format.

The bands form a regular range lookup. It can be stored and reused to label the source table, later
batches and streams with the same boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavebook.functions.codes import code_number, key_number
from wavebook.operators.binding import (
    MAX_CODE,
    MIN_CODE,
    var_name_in,
    get_nonresponse_codes,
)
from wavebook.operators.labeling import Labeler
from wavebook.operators.scaling import running_totals
from wavebook.workspace import checkpoint

PERCENTILES = 100

_VARIABLE_KEY = ["survey_year", "var_name"]


def attach_bands(
    df: DataFrame,
    variables: Sequence[str],
    rules: DataFrame,
    n_bands: int = PERCENTILES,
) -> DataFrame:
    """Add ``<variable>_lbl`` with each value's quantile band within its survey year.

    Unlike a ranking window, this avoids sorting each year's rows: only value counts are shuffled.
    """
    return Labeler(checkpoint(build_band_lookup(df, variables, rules, n_bands))).label(
        df, variables
    )


def build_band_lookup(
    df: DataFrame,
    variables: Sequence[str],
    rules: DataFrame,
    n_bands: int = PERCENTILES,
) -> DataFrame:
    """Build a lookup of ``n_bands`` quantile bands per year and variable, labelled like '37 of 100'.

    As with codes, only the integer part of a value is used. Duplicate rows each count. A value's
    band depends on the fraction of answers below it, so ties share a band and the other bands they
    would span are skipped. An unseen value gets the band of the next lower observed value, or the
    first band if there is none. Missing values, numbers beyond 64 bits, nonresponse codes from
    ``rules`` and rows without a year are neither counted nor labelled.
    """
    if n_bands < 1 or not variables:
        raise ValueError("Expected at least one band and one variable")
    counts = checkpoint(_count_values(df, variables))
    nonresponse_codes = get_nonresponse_codes(
        counts.select(*_VARIABLE_KEY).distinct(), rules.filter(var_name_in(variables))
    )
    masked_codes = nonresponse_codes.select(
        *_VARIABLE_KEY, key_number("code").alias("low")
    )
    masked_codes = masked_codes.filter(F.col("low") < MAX_CODE).distinct()

    answer_counts = counts.join(masked_codes, [*_VARIABLE_KEY, "low"], "left_anti")
    cumulative_counts = running_totals(
        answer_counts, _VARIABLE_KEY, ["low"], rows=F.col("count")
    )
    band = F.expr(f"{n_bands} * (running_rows - count) DIV total_rows + 1 AS band")
    band_starts = cumulative_counts.groupBy(*_VARIABLE_KEY, band).agg(
        F.min("low").alias("start")
    )
    next_start = F.lead("start").over(
        Window.partitionBy(*_VARIABLE_KEY).orderBy("band")
    )
    bands = band_starts.withColumn("following", next_start).selectExpr(
        *_VARIABLE_KEY,
        f"if(band = 1, {MIN_CODE}, start) AS low",
        f"nvl(following, {MAX_CODE}) - 1 AS high",
        "1 AS precedence",
        f"band || ' of {n_bands}' AS code_label",
    )
    return bands.union(masked_codes.selectExpr("*", "low", "0", "string(NULL)"))


def _count_values(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    stack_args = (
        arg for name in variables for arg in (F.lit(name.upper()), code_number(name))
    )
    stacked = F.stack(F.lit(len(variables)), *stack_args).alias("var_name", "low")
    return (
        df.select("survey_year", stacked)
        .dropna()
        .groupBy(*_VARIABLE_KEY, "low")
        .count()
    )
