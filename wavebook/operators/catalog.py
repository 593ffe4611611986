"""The catalog's two tables, variable labels and value labels, and the lookups on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavebook.operators.keyed import last_per_key, upsert

VARIABLE_KEY = ["var_name", "survey_year"]
VALUE_KEY = ["format_name", "survey_year", "code"]


def variable_labels(layouts: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep the last description per variable and year by ``order_by``, even with a null label."""
    columns = [*VARIABLE_KEY, "var_label", "section_name"]
    return last_per_key(
        layouts.select(*columns, *order_by), VARIABLE_KEY, order_by
    ).select(*columns)


def complete_variable_labels(layout_labels: DataFrame, headers: DataFrame) -> DataFrame:
    """Add variables found only in transport ``headers``, and flag the others as ``in_layout``.

    Added variables use their year's last non-null header label, by release and then header position.
    """
    latest_label = "max_by(var_label, struct(release_id, ord)) FILTER (WHERE var_label IS NOT NULL)"
    header_labels = headers.groupBy(*VARIABLE_KEY).agg(
        F.expr(f"{latest_label} AS var_label")
    )
    fallback_labels = header_labels.selectExpr(
        "*", "string(NULL) AS section_name", "false AS in_layout"
    )
    return upsert(
        fallback_labels,
        layout_labels.withColumn("in_layout", F.lit(True)),
        VARIABLE_KEY,
    )


def value_labels(dictionaries: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep the last label per format, year and code by ``order_by``, without masking sentinels."""
    columns = [*VALUE_KEY, "code_label"]
    if len(order_by) == 1:
        # Aggregating strings requires a sort, so first reduce each label to its last occurrence.
        dictionaries = dictionaries.groupBy(*columns).agg(
            F.max(*order_by).alias(*order_by)
        )
    return last_per_key(
        dictionaries.select(*columns, *order_by), VALUE_KEY, order_by
    ).select(*columns)


def merge_value_labels(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert rows from label documents, recording each key's ``action`` and latest ``doc_id``."""
    entries = updates.select(*VALUE_KEY, "code_label", "doc_id")
    latest_entries = last_per_key(entries, VALUE_KEY, ["doc_id"])
    old_labels = existing.selectExpr(
        *VALUE_KEY, "code_label AS old_label", "true AS existed"
    )
    return old_labels.join(latest_entries, VALUE_KEY, "full").selectExpr(
        *VALUE_KEY,
        "if(doc_id IS NULL, old_label, code_label) AS code_label",
        """CASE WHEN existed IS NULL THEN 'inserted'
                WHEN doc_id IS NULL OR old_label <=> code_label THEN 'unchanged'
                ELSE 'updated' END AS action""",
        "doc_id",
    )


def describe_variable(variables: DataFrame, name: str) -> DataFrame:
    """Return a variable's description for every year in which it appears."""
    matches = variables.filter(F.col("var_name") == name)
    return matches.select("survey_year", "var_name", "var_label", "section_name")


def search_variables(variables: DataFrame, text: str) -> DataFrame:
    """Return the distinct variables and labels whose label contains ``text``, ignoring case."""
    matches = variables.filter(F.lower("var_label").contains(text.lower()))
    return matches.select("var_name", "var_label").distinct()


def list_codes(values: DataFrame, format_name: str, year: int) -> DataFrame:
    """List a format's codes with a ``sort_pos``: integers by value, then ranges and words as text."""
    numeric_sort_key = F.expr(
        r"if(trim(code) RLIKE r'\A[+-]?[0-9]+\z', "
        "struct(double(code) AS rough, try_cast(code AS DECIMAL(38)) AS exact), NULL)"
    )
    window = Window.partitionBy("format_name").orderBy(
        numeric_sort_key.asc_nulls_last(), "code"
    )
    format_codes = values.filter(
        (F.col("format_name") == format_name) & (F.col("survey_year") == year)
    )
    return format_codes.select(
        "code", "code_label", F.row_number().over(window).alias("sort_pos")
    )
