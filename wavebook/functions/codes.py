"""Expressions that normalize cell values into label lookup keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavebook.functions.numbers import huge_digits_sql
from wavebook.functions.text import SPACE_PATTERN, quote_name

BLANK = "BLANK"

# Conventional codes for "don't know", "refused" or "missing", shared by all variables.
SENTINEL_CODES = (
    "7",
    "77",
    "777",
    "7777",
    "77777",
    "9",
    "99",
    "999",
    "9999",
    "99999",
    BLANK,
)

# Valid numeric strings. Stricter than Spark's cast, which also accepts suffixes, as in '1d'.
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

LABEL_SUFFIX = "_lbl"


def label_name(variable: str) -> str:
    """Return the name of a variable's label column."""
    return variable + LABEL_SUFFIX


def _parse_number_sql(value: str) -> str:
    number = rf"regexp_extract(string({value}), r'\A{SPACE_PATTERN}*({NUMBER_PATTERN}){SPACE_PATTERN}*\z')"
    return f"double(nullif({number}, ''))"


def whole_number_sql(name: str) -> str:
    """Return SQL that truncates any finite number or numeric string toward zero, as a double."""
    value = quote_name(name)
    number = (
        f"if(typeof({value}) = 'string', {_parse_number_sql(value)}, double({value}))"
    )
    return (
        f"CASE WHEN abs({number}) < {2**63}D THEN double(bigint({number})) "
        f"WHEN abs({number}) < double('inf') THEN {number} END"
    )


def code_number_sql(name: str) -> str:
    """Return SQL that truncates a number or numeric string toward zero, as a bigint.

    The result is null if the value is missing, infinite, non-numeric or overflows 64 bits.
    """
    value = quote_name(name)
    return (
        f"CASE WHEN typeof({value}) = 'string' "
        f"THEN try_cast({_parse_number_sql(value)} AS BIGINT) "
        f"WHEN {value} >= {-(2**63)}D AND {value} < {2**63}D THEN bigint({value}) END"
    )


def code_number(name: str) -> Column:
    """Return :func:`code_number_sql` as a Column."""
    return F.expr(code_number_sql(name))


def code_key_sql(name: str) -> str:
    """Return SQL for a value's lookup key: its integer part as a string, or ``BLANK`` if none."""
    overflow_digits = huge_digits_sql(f"({whole_number_sql(name)})")
    return f"coalesce(string({code_number_sql(name)}), {overflow_digits}, '{BLANK}')"


def code_key(name: str) -> Column:
    """Return :func:`code_key_sql` as a Column."""
    return F.expr(code_key_sql(name))


def key_number(code: str) -> Column:
    """Parse column ``code`` as a canonical integer key; values like '01' or '1-5' become null."""
    text = quote_name(code)
    return F.expr(
        rf"CASE WHEN {text} RLIKE r'\A(?:0|-?[1-9][0-9]*)\z' THEN try_cast({text} AS BIGINT) END"
    )
