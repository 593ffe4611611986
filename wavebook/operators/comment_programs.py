"""Parse code lists from the comments that follow LABEL statements in SAS reader programs.

Older releases have no format program and document their codes only in these comments, either as
``/* ... */`` blocks or as star comments (``* ... ;``). Each program is a row with a ``doc_text``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavebook.functions.text import (
    INTEGER_PATTERN,
    NAME_CHAR_PATTERN,
    QUOTED_PATTERN,
    SPACE_PATTERN,
    STRING_PATTERN,
    find_all,
    inside_quotes,
    string_content,
    strip_space,
)
from wavebook.operators.format_programs import expand_code_specs, estimate_parsing_tasks
from wavebook.operators.keyed import last_per_key

_OPTIONAL_SPACE = f"{SPACE_PATTERN}*+"

# Matches LABEL, a variable and a description, either quoted or running up to a newline, ';' or '/'.
_LABEL_PREFIX = rf"(?is)LABEL{SPACE_PATTERN}++({NAME_CHAR_PATTERN}++){_OPTIONAL_SPACE}={_OPTIONAL_SPACE}"
_LABEL = rf"{_LABEL_PREFIX}(?:{QUOTED_PATTERN}|[^\n;/]*+){_OPTIONAL_SPACE}"

# Patterns for a LABEL statement and its comment, one per comment style, in priority order.
STYLES = {
    "block": rf"{_LABEL};?{_OPTIONAL_SPACE}/\*(.*?)\*/",
    "star": rf"{_LABEL};(?={SPACE_PATTERN}*?\n){_OPTIONAL_SPACE}\*([^;]++);",
}

_ENTRY = rf"({INTEGER_PATTERN}){_OPTIONAL_SPACE}={_OPTIONAL_SPACE}({QUOTED_PATTERN})"

# Strict mode patterns. A description counts as quoted only if it ends at the closing quote, and a
# star comment ends only at a ';' at the end of a line. Both styles are matched in one scan.
_BLANKS = rf"[{SPACE_PATTERN}&&[^\r\n]]*+"
_LINE_END = r"[\r\n]|\z"
_DESCRIPTION = rf"(?>{STRING_PATTERN}(?={_BLANKS}(?:;|/?\*|{_LINE_END}))|(?:[^\r\n;/]++|/(?!\*))*+)"
_COMMENT = rf"/\*(.*?)\*/|\*(.*?);(?={_BLANKS}(?:{_LINE_END}))"
_STRICT_STATEMENT = (
    rf"{_LABEL_PREFIX}{_DESCRIPTION}{_OPTIONAL_SPACE};?+{_OPTIONAL_SPACE}(?:{_COMMENT})"
)

_NUMBER = r"-?(?<!\d)(?:\d*+\.\d++|\d++)"
_ITEM = rf"{_NUMBER}(?:{_BLANKS}-{_BLANKS}{_NUMBER})?+"
_SPEC = rf"({_ITEM}(?:{_BLANKS},{_BLANKS}{_ITEM})*+){_BLANKS}={_BLANKS}"
# Each entry is first moved to its own line. Its label then ends at the line's last matching quote.
_ENTRY_START = rf"""(?=[-.\d]){_SPEC}['"]"""
_STRICT_ENTRY = rf"""\n{_SPEC}('[^\r\n]*'|"[^\r\n]*")"""


def parse_comment_entries(
    programs: DataFrame,
    by: Sequence[str],
    styles: Sequence[str] = tuple(STYLES),
    strict: bool = False,
    n_tasks: int | None = None,
) -> DataFrame:
    """Return one row per commented statement and code, where ``by`` identifies a program.

    ``style_pos`` indexes ``styles`` and ``statement_pos`` numbers each style's statements from 1.
    Leading zeros are stripped, empty labels are dropped, and then the last entry per code is kept.

    By default an entry is an integer and a string that ends at the next matching quote, so ``1-52``
    parses as -52 and ``'CAN'T SAY'`` as CAN, which keeps results comparable with existing extracts.
    ``strict`` parses full lists of numbers and ranges, expands short ranges, and ends a label at
    the last matching quote before the next entry or the end of the line. It numbers the statements
    of both styles together. See ``format_dictionaries`` for ``n_tasks``.
    """
    parse_statements = _parse_statements_strict if strict else _parse_statements
    repartitioned = programs.repartition(
        n_tasks or estimate_parsing_tasks(programs), *by
    )
    statements = parse_statements(repartitioned, by, styles)
    entries = statements.select(
        "*", F.posexplode(_entries(strict)).alias("entry_pos", "entry")
    )
    if strict:
        normalized_specs = F.regexp_replace(
            "entry.code", rf"{SPACE_PATTERN}|(?<![\d.])0+(?=\d)", ""
        )
        with_codes = expand_code_specs(
            entries.withColumn("spec", F.explode(F.split(normalized_specs, ",")))
        )
    else:
        normalized_code = F.regexp_replace(
            "entry.code", r"\A-?0*(0)\z|\A(-?)0+", "$1$2"
        )
        with_codes = entries.withColumn("code", normalized_code)

    key = [*by, "style_pos", "statement_pos", "code"]
    label = strip_space(
        (string_content if strict else inside_quotes)(F.col("entry.label"))
    )
    labelled = with_codes.select(
        *key, F.upper("name").alias("var_name"), label.alias("code_label"), "entry_pos"
    )
    return last_per_key(labelled.filter("code_label != ''"), key, ["entry_pos"]).drop(
        "entry_pos"
    )


def _entries(strict: bool) -> Column:
    if not strict:
        return find_all("body", _ENTRY, "code", "label")
    return find_all(
        F.regexp_replace("body", _ENTRY_START, "\n$0"), _STRICT_ENTRY, "code", "label"
    )


def _parse_statements(
    programs: DataFrame, by: Sequence[str], styles: Sequence[str]
) -> DataFrame:
    """Extract each commented statement's ``style_pos``, ``statement_pos``, ``name`` and ``body``."""
    matches_by_style = F.array(
        *(find_all("doc_text", STYLES[style], "name", "body") for style in styles)
    )
    return (
        programs.select(
            *by, F.posexplode(matches_by_style).alias("style_pos", "statements")
        )
        .selectExpr(*by, "style_pos", "posexplode(statements) AS (index, statement)")
        .selectExpr(*by, "style_pos", "index + 1 AS statement_pos", "statement.*")
    )


def _parse_statements_strict(
    programs: DataFrame, by: Sequence[str], styles: Sequence[str]
) -> DataFrame:
    """Extract the same columns as ``_parse_statements``. ``body`` is empty for unmatched styles."""
    statements = find_all("doc_text", _STRICT_STATEMENT, "name", *STYLES)
    bodies = ", ".join(f"statement.{style}" for style in styles)
    return programs.select(
        *by, F.posexplode(statements).alias("index", "statement")
    ).selectExpr(
        *by,
        "index + 1 AS statement_pos",
        "statement.name",
        f"posexplode(array({bodies})) AS (style_pos, body)",
    )


def comment_dictionaries(
    programs: DataFrame,
    by: Sequence[str],
    strict: bool = False,
    n_tasks: int | None = None,
) -> DataFrame:
    """Build each program's dictionary, using variable names as format names.

    All of a variable's codes come from one statement: its first block comment that contains codes,
    falling back to its first star comment.
    """
    priority_window = Window.partitionBy(*by, "var_name").orderBy(
        "style_pos", "statement_pos"
    )
    return (
        parse_comment_entries(programs, by, strict=strict, n_tasks=n_tasks)
        .withColumn("place", F.rank().over(priority_window))
        .filter("place = 1")
        .selectExpr(*by, "var_name AS format_name", "code", "code_label")
    )
