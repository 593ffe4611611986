"""Add a readable label next to each coded column, using the dictionary for the row's survey year.

Lookups within the size limits are inlined as literals in a single projection, with no join or
shuffle. Variables with larger lookups are labelled by broadcast joins within the same stage.
Streaming input uses the same code, regardless of lookup size.
"""

from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavebook.functions.codes import (
    SENTINEL_CODES,
    code_number_sql,
    label_name,
    whole_number_sql,
)
from wavebook.functions.constants import literal_sql
from wavebook.functions.numbers import sum_sql
from wavebook.functions.text import quote_name
from wavebook.operators.binding import (
    MAX_CODE,
    build_corrected_lookup,
    build_exact_lookup,
)
from wavebook.operators.label_joins import JoinedLookup

# Limits for inlining lookups as literals. Each row does a linear scan of its year's codes and of
# all ranges, so above these counts a hash join is faster even if the lookup uses little memory.
MAX_CONSTANT_ENTRIES = 50_000
MAX_CONSTANT_BYTES = 8 << 20
MAX_CODES_PER_YEAR = 1000
MAX_RANGES = 32

# Longer labels are collected to the driver only after their total size has been checked.
_TYPICAL_LABEL_BYTES = 4096


def attach_labels(
    df: DataFrame,
    dictionary: DataFrame,
    variables: Sequence[str],
    sentinels: Collection[str] = SENTINEL_CODES,
) -> DataFrame:
    """Add ``<variable>_lbl`` after each variable.

    The label is null for missing values, unknown codes, sentinels and years without a format.
    """
    return Labeler(build_exact_lookup(dictionary, variables, sentinels)).label(
        df, variables
    )


def attach_corrected_labels(
    df: DataFrame, dictionary: DataFrame, rules: DataFrame, variables: Sequence[str]
) -> DataFrame:
    """Add labels like :func:`attach_labels`, using the corrected lookup.

    This accounts for explicit formats, actual non-response codes, ranges and OTHER.
    """
    return Labeler(build_corrected_lookup(dictionary, variables, rules)).label(
        df, variables
    )


class Labeler:
    """A label lookup keyed by ``survey_year``, prepared once for reuse across tables."""

    def __init__(
        self, lookup: DataFrame, max_constant_entries: int = MAX_CONSTANT_ENTRIES
    ):
        self._entries, self._oversized = _collect_small_lookups(
            lookup, max_constant_entries
        )
        self._joined = (
            JoinedLookup(lookup, self._oversized) if self._oversized else None
        )

    def label(
        self, df: DataFrame, variables: Sequence[str], year: int | None = None
    ) -> DataFrame:
        """Add ``<variable>_lbl`` after each variable, replacing any existing label column.

        Pass ``year`` if all rows belong to that year. If the lookup is too large to broadcast,
        batch input is scanned eagerly for its codes and read again later, so it must be
        deterministic.
        """
        coded_cols = [name for name in df.columns if name in variables]
        stale_label_cols = set(map(label_name, coded_cols)).difference(coded_cols)
        input_cols = [name for name in df.columns if name not in stale_label_cols]
        joined, select_exprs = df, []
        if oversized_cols := [
            name for name in coded_cols if name.upper() in self._oversized
        ]:
            joined = self._joined.label(
                df.selectExpr(*map(quote_name, input_cols)), oversized_cols, year
            )
        for name in input_cols:
            select_exprs.append(quote_name(name))
            if name not in variables:
                continue
            variable, label_col = name.upper(), quote_name(label_name(name))
            if name in oversized_cols:
                select_exprs.append(label_col)
            else:
                entries = [
                    e for e in self._entries[variable] if year in (None, e.survey_year)
                ]
                select_exprs.append(
                    f"{_constant_label_sql(name, entries)} AS {label_col}"
                )
        return joined.selectExpr(*select_exprs)


class _LookupEntry(NamedTuple):
    survey_year: int
    var_name: str
    low: int
    high: int
    precedence: tuple | int
    code_label: str | None
    is_long: bool | None


def _entries(lookup: DataFrame) -> list[_LookupEntry]:
    return [
        _LookupEntry(*row) for row in lookup.select(*_LookupEntry._fields).collect()
    ]


def _collect_small_lookups(
    lookup: DataFrame, max_entries: int
) -> tuple[dict[str, list], list[str]]:
    """Return the entries of variables small enough to inline, and the names of oversized ones."""
    is_long = f"octet_length(code_label) > {_TYPICAL_LABEL_BYTES}"
    capped_lookup = lookup.withColumns(
        {
            "is_long": F.expr(is_long),
            "code_label": F.expr(f"if({is_long}, NULL, code_label)"),
        }
    )
    # Fast path: one bounded collect handles the common case where the whole lookup fits.
    rows = _entries(capped_lookup.limit(max_entries + 1))
    oversized = []
    if len(rows) > max_entries or not _fits_constant_limits(rows):
        oversized = _oversized(lookup, max_entries)
        small_lookup = lookup.filter(~F.col("var_name").isin(oversized))
        rows = _entries(small_lookup.withColumn("is_long", F.lit(False)))
    entries = defaultdict(list)
    for row in rows:
        entries[row.var_name].append(row)
    return entries, oversized


def _fits_constant_limits(rows: Sequence[_LookupEntry]) -> bool:
    code_counts = Counter((row.var_name, row.survey_year) for row in rows)
    ranges = {(row.var_name, row.low, row.high) for row in rows if row.low < row.high}
    return (
        not any(row.is_long for row in rows)
        and sum(len((row.code_label or "").encode()) for row in rows)
        <= MAX_CONSTANT_BYTES
        and all(n <= MAX_CODES_PER_YEAR for n in code_counts.values())
        and all(
            n <= MAX_RANGES for n in Counter(name for name, _, _ in ranges).values()
        )
    )


def _oversized(lookup: DataFrame, entry_budget: int) -> list[str]:
    year_counts = lookup.groupBy("var_name", "survey_year").count()
    sizes = (
        lookup.groupBy("var_name")
        .agg(
            F.expr("count(*) AS n_entries"),
            F.expr("nvl(sum(octet_length(code_label)), 0) AS n_bytes"),
            F.expr("count(DISTINCT low, high) FILTER (WHERE low < high) AS n_ranges"),
        )
        .join(
            year_counts.groupBy("var_name").agg(F.max("count").alias("n_codes")),
            "var_name",
        )
    )
    oversized, byte_budget = [], MAX_CONSTANT_BYTES
    for size in sorted(sizes.collect(), key=lambda size: size.n_entries):
        exceeds_scan_limits = (
            size.n_codes > MAX_CODES_PER_YEAR or size.n_ranges > MAX_RANGES
        )
        if (
            exceeds_scan_limits
            or size.n_entries > entry_budget
            or size.n_bytes > byte_budget
        ):
            oversized.append(size.var_name)
        else:
            entry_budget = entry_budget - size.n_entries
            byte_budget = byte_budget - size.n_bytes
    return oversized


def _constant_label_sql(variable: str, entries: Sequence[_LookupEntry]) -> str:
    """Build SQL that looks up a row's label in its year's single codes, falling back to ranges."""
    if not entries:
        return "string(NULL)"
    years = range(
        min(e.survey_year for e in entries), max(e.survey_year for e in entries) + 1
    )
    code_maps = [{} for _ in years]
    ranges = [[] for _ in years]
    for entry in entries:
        if entry.low == entry.high:
            code_maps[entry.survey_year - years.start][entry.low] = entry.code_label
        else:
            ranges[entry.survey_year - years.start].append(entry)

    code = code_number_sql(variable)
    year_index = f"int(survey_year) - {years.start}"
    # JSON supports only string keys, so cast them back to bigint.
    string_keyed_maps = literal_sql(code_maps, "array<map<string, string>>")
    code_map = (
        f"get(CAST({string_keyed_maps} AS array<map<bigint, string>>), {year_index})"
    )
    if not any(ranges):
        return f"{code_map}[{code}]"

    # The range boundaries split the integers into disjoint intervals, each with one label per year.
    bounds = sorted(
        {
            bound
            for year_ranges in ranges
            for e in year_ranges
            for bound in (e.low, e.high + 1)
        }
    )
    labels = [
        (
            [None, *(_find_range_label(year_ranges, bound) for bound in bounds)]
            if year_ranges
            else None
        )
        for year_ranges in ranges
    ]
    interval_index = sum_sql([f"int({code} >= {bound})" for bound in bounds])
    overflow_index = (
        f"if({whole_number_sql(variable)} IS NULL, NULL, {bisect(bounds, MAX_CODE)})"
    )
    interval_index = f"nvl({interval_index}, {overflow_index})"
    range_label = f"get({literal_sql(labels, 'array<array<string>>')}, {year_index})[{interval_index}]"
    return (
        f"if(map_contains_key({code_map}, {code}), {code_map}[{code}], {range_label})"
    )


def _find_range_label(ranges: Sequence[_LookupEntry], code: int) -> str | None:
    matches = [entry for entry in ranges if entry.low <= code <= entry.high]
    return (
        min(matches, key=lambda entry: entry.precedence).code_label if matches else None
    )
