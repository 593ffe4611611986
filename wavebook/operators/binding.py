"""Bind variables to formats and build the lookups that map their codes to labels.

A *dictionary* has one row per ``survey_year``, ``format_name`` and ``code``, with a ``code_label``.

A *lookup* is a dictionary prepared for joining to data. It has one row per year, ``var_name`` and
code interval from ``low`` to ``high``. Where intervals overlap, the lowest ``precedence`` wins.
"""

import re
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavebook.functions.codes import (
    SENTINEL_CODES,
    code_number_sql,
    key_number,
    whole_number_sql,
)
from wavebook.operators.keyed import first_per_key, last_per_key

DICTIONARY_KEY = ["survey_year", "format_name", "code"]

# Strategies for binding a variable to a format, in priority order.
BINDINGS = ("explicit", "same_name", "s_prefix")
_EXPLICIT, _SAME_NAME, _S_PREFIX = range(len(BINDINGS))

MIN_CODE = -(2**63)
# No double has this value, so it represents all numbers beyond 64 bits, which only OTHER matches.
MAX_CODE = 2**63 - 1
# Replaces range bounds with this many digits or more. It exceeds every code, and range widths
# still fit in a decimal.
_OPEN_RANGE_BOUND = 10**37


def lookup_code_sql(name: str) -> str:
    """Return SQL that converts a column value to its lookup code, or null if not a finite number."""
    overflow_code = f"if({whole_number_sql(name)} IS NULL, NULL, {MAX_CODE})"
    return f"nvl({code_number_sql(name)}, {overflow_code})"


def year_key_sql(part_index: int | str) -> str:
    """Return SQL that packs the survey year and a lookup part index into a single join key.

    Compared separately, the index would become a filter and each join would need its own broadcast.
    """
    return f"shiftleft(bigint(survey_year), 32) + {part_index}"


def get_latest_dictionary(code_labels: DataFrame) -> DataFrame:
    """Return the latest entry for each year, format and code."""
    return last_per_key(code_labels, DICTIONARY_KEY, ["entry_id"])


def mask_sentinels(
    dictionary: DataFrame, sentinels: Collection[str] = SENTINEL_CODES
) -> DataFrame:
    """Set the labels of sentinel codes (matched case-insensitively) to null, keeping their rows.

    Using one list for all variables also masks valid answers coded 7 or 9, which biases estimates.
    :func:`build_corrected_lookup` uses each variable's own list instead.
    """
    if not sentinels:
        return dictionary
    is_sentinel = F.col("code").rlike(
        rf"(?i)\A(?:{'|'.join(map(re.escape, sentinels))})\z"
    )
    return dictionary.withColumn(
        "code_label", F.when(~is_sentinel, F.col("code_label"))
    )


def var_name_in(variables: Iterable[str]) -> Column:
    """Return a predicate that matches ``var_name`` against the upper-cased ``variables``."""
    return F.col("var_name").isin([name.upper() for name in variables])


def match_formats_by_name(formats: DataFrame) -> DataFrame:
    """Return each row once per ``var_name`` that its format matches by name, with a ``preference``.

    A format matches the variable of the same name. As a fallback, format SX matches variable _X.
    """
    underscore_name = (
        "if(startswith(format_name, 'S'), '_' || substr(format_name, 2), NULL)"
    )
    candidates_sql = (
        f"stack(2, format_name, {_SAME_NAME}, {underscore_name}, {_S_PREFIX})"
    )
    candidates = formats.selectExpr("*", f"{candidates_sql} AS (var_name, preference)")
    return candidates.filter("var_name IS NOT NULL")


def bind_formats(dictionary: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Return ``format_name`` and ``bound_by`` for each year and variable with a matching format.

    A rule's explicit format takes priority over name matches in the years where that format exists.
    """
    formats = dictionary.select("survey_year", "format_name").distinct()
    candidates = match_formats_by_name(formats)
    if rules is not None:
        explicit = rules.selectExpr(
            "format_name", "var_name", f"{_EXPLICIT} AS preference"
        )
        candidates = candidates.unionByName(formats.join(explicit, "format_name"))
    bound_by = F.lit(list(BINDINGS))[F.col("preference")].alias("bound_by")
    best_matches = first_per_key(
        candidates, ["survey_year", "var_name"], ["preference"]
    )
    return best_matches.select("survey_year", "var_name", "format_name", bound_by)


def resolve_formats(
    variables: DataFrame, dictionary: DataFrame, rules: DataFrame | None = None
) -> DataFrame:
    """Add the binding, or 'unbound', to rows of ``survey_year`` and upper-case ``var_name``."""
    resolved = variables.join(
        bind_formats(dictionary, rules), ["survey_year", "var_name"], "left"
    )
    return resolved.fillna({"bound_by": "unbound"})


def build_exact_lookup(
    dictionary: DataFrame,
    variables: Iterable[str],
    sentinels: Collection[str] = SENTINEL_CODES,
) -> DataFrame:
    """Build the conventional lookup: bind formats by name and match plain non-sentinel integers."""
    best_preference = F.min("preference").over(
        Window.partitionBy("survey_year", "var_name")
    )
    return (
        match_formats_by_name(mask_sentinels(dictionary, sentinels))
        .filter(var_name_in(variables))
        .withColumns({"best": best_preference, "low": key_number("code")})
        .filter(f"preference = best AND low < {MAX_CODE} AND code_label IS NOT NULL")
        .selectExpr(
            "survey_year",
            "var_name",
            "low",
            "low AS high",
            "0 precedence",
            "code_label",
        )
    )


def build_corrected_lookup(
    dictionary: DataFrame, variables: Iterable[str], rules: DataFrame
) -> DataFrame:
    """Build a lookup that masks nonresponse codes per variable, so valid answers keep their labels.

    A variable's ``missing_codes`` are masked, defaulting to the sentinels if it has no list. Other
    codes match in priority order: exact code, padded code, narrowest range, then OTHER. Ties go to
    the latest entry.
    """
    bindings = bind_formats(dictionary, rules).filter(var_name_in(variables))
    masked_codes = get_nonresponse_codes(bindings, rules)
    entries = bindings.join(
        _with_code_intervals(dictionary), ["survey_year", "format_name"]
    )
    return _rank_intervals(
        entries, masked_codes, ["survey_year", "var_name"], "~entry_id"
    )


def get_nonresponse_codes(variables: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per nonresponse ``code`` for each ``survey_year`` and ``var_name``."""
    missing_codes = F.coalesce("missing_codes", F.lit(list(SENTINEL_CODES)))
    with_rules = variables.join(
        rules.select("var_name", "missing_codes"), "var_name", "left"
    )
    return with_rules.select(
        "survey_year", "var_name", F.explode(missing_codes).alias("code")
    )


def build_format_intervals(
    dictionary: DataFrame,
    by: Sequence[str],
    sentinels: Collection[str] = SENTINEL_CODES,
) -> DataFrame:
    """Build the intervals of each format, keyed by ``by`` and ranked as in a corrected lookup.

    Sentinels are masked even inside a range. Ties go to the code that sorts first.
    """
    codes = F.explode(F.lit(list(sentinels)).cast("array<string>")).alias("code")
    masked_codes = dictionary.select(*by).distinct().select(*by, codes)
    return _rank_intervals(_with_code_intervals(dictionary), masked_codes, by, "code")


def _rank_intervals(
    entries: DataFrame, masked_codes: DataFrame, by: Sequence[str], tie_break: str
) -> DataFrame:
    masked_intervals = masked_codes.withColumn("low", key_number("code")).selectExpr(
        "*", "low AS high", "0 tier"
    )
    intervals = (
        entries.unionByName(masked_intervals, allowMissingColumns=True)
        .filter(f"low <= high AND high >= {MIN_CODE} AND low < {MAX_CODE}")
        .selectExpr(
            *by,
            f"bigint(greatest(low, {MIN_CODE})) AS low",
            f"bigint(least(high, {MAX_CODE} - int(tier < 4))) AS high",
            f"struct(tier, try_subtract(high, low) AS width, {tie_break} AS tie) AS precedence",
            "code_label",
        )
    )
    return first_per_key(intervals, [*by, "low", "high"], ["precedence"])


def _with_code_intervals(dictionary: DataFrame) -> DataFrame:
    """Add each code's ``low`` and ``high`` bounds and the priority ``tier`` of its match type."""

    def parse_bound(group: int) -> Column:
        digits = rf"regexp_extract(replace(code, ' '), r'\A(-?[0-9]+)(?:-(-?[0-9]+))?\z', {group})"
        clamped = (
            f"regexp_replace({digits}, '[1-9][0-9]{{37,}}', '{_OPEN_RANGE_BOUND}')"
        )
        return F.expr(f"try_cast(nullif({clamped}, '') AS DECIMAL(38))")

    is_other = F.col("code").rlike(r"(?i)\Aother\z")
    tier = (
        F.when(is_other, 4)
        .when(parse_bound(2).isNotNull(), 3)
        .when(key_number("code").isNull(), 2)
    )
    return dictionary.withColumns(
        {
            "low": F.when(is_other, MIN_CODE).otherwise(parse_bound(1)),
            "high": F.when(is_other, MAX_CODE).otherwise(
                F.coalesce(parse_bound(2), parse_bound(1))
            ),
            "tier": tier.otherwise(1),
        }
    )
