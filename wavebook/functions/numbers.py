"""Numeric expressions for data in which missing values may be null, NaN or infinite."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavebook.functions.text import quote_name

ZERO_TOLERANCE = 1e-9


def finite_sql(name: str) -> str:
    """Return SQL that replaces a column's non-finite values with null."""
    value = quote_name(name)
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def finite(name: str) -> Column:
    """Return :func:`finite_sql` as a Column."""
    return F.expr(finite_sql(name))


def nan_as_null(name: str) -> Column:
    """Replace NaN with null so that all missing values are grouped together."""
    value = quote_name(name)
    return F.expr(f"CASE WHEN NOT isnan({value}) THEN {value} END")


def category(name: str, min_code: int, max_code: int) -> Column:
    """Cast whole numbers in ``[min_code, max_code]`` to int; other values become null."""
    value = quote_name(name)
    return F.expr(
        f"CASE WHEN {value} >= {min_code} AND {value} <= {max_code} AND {value} = rint({value}) "
        f"THEN int({value}) END"
    )


def percent_of_count(count_col: str, total_col: str) -> Column:
    """Return 100 * count / total rounded half up to one decimal, or null if the total is 0.

    Integer arithmetic rounds ties exactly, unlike a floating-point ratio.
    """
    count_col = quote_name(count_col)
    total_col = quote_name(total_col)
    return F.expr(
        f"((2000 * {count_col} + {total_col}) div nullif(2 * {total_col}, 0)) / 10D"
    )


def sum_sql(terms: Sequence[str]) -> str:
    """Return SQL for a pairwise sum, keeping the expression tree shallow for hundreds of terms."""
    if len(terms) <= 1:
        return terms[0] if terms else "0"
    middle = len(terms) // 2
    return f"({sum_sql(terms[:middle])} + {sum_sql(terms[middle:])})"


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``ZERO_TOLERANCE`` of zero with 0 to remove floating-point noise."""
    return F.when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def number_as_text_sql(name: str) -> str:
    """Return SQL that formats a float column as a string.

    Whole numbers are written exactly, without a decimal point or exponent. A float that overflows
    64 bits is an integer times a power of two, which a decimal represents exactly.
    """
    value = quote_name(name)
    overflow_cases = " ".join(
        f"WHEN abs({value}) < pow(2, {63 + shift}) THEN string(try_multiply("
        f"CAST(bigint({value} / pow(2, {shift})) AS DECIMAL(38)), {2**shift}BD))"
        for shift in (40, 80)
    )
    return (
        f"coalesce(CASE WHEN {value} != rint({value}) THEN NULL "
        f"WHEN abs({value}) < pow(2, 63) THEN string(bigint({value})) {overflow_cases} END, "
        f"string({value}))"
    )


def number_as_text(name: str) -> Column:
    """Return :func:`number_as_text_sql` as a Column."""
    return F.expr(number_as_text_sql(name))


def huge_digits_sql(number: str) -> str:
    """Return SQL for the exact digits of a finite double that overflows a 64-bit integer.

    No exact Spark type covers this range, so the significand is stored in limbs of 18 decimal
    digits and doubled once for each power of two in the exponent.
    """
    exponent = f"int(log2(abs({number}))) - 56"
    initial_limbs = f"array_append(array_repeat(0L, 17), bigint(abs({number}) / pow(2, {exponent})))"
    doubled_limb = (
        f"2 * limb % {10**18} + 2 * nvl(get(limbs, place + 1), 0) div {10**18}"
    )
    doubling_step = (
        f"(limbs, turn) -> transform(limbs, (limb, place) -> {doubled_limb})"
    )
    limbs = f"aggregate(sequence(1, {exponent}), {initial_limbs}, {doubling_step})"
    digits = f"array_join(transform({limbs}, limb -> lpad(string(limb), 18, '0')), '')"
    return f"if({number} < 0, '-', '') || trim(LEADING '0' FROM {digits})"
