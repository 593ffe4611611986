"""Attach labels using only equi-joins, for lookups too large to inline as literals.

Single codes are joined directly on the code. Ranges can overlap and have no join key, so they are
split once into disjoint intervals, and consecutive intervals are grouped into small buckets. These
are grouped recursively into a multi-level index, where each join yields the bucket key for the
next. The index does not depend on the input data, so streaming input is supported.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavebook.functions.codes import label_name
from wavebook.functions.constants import literal_column
from wavebook.functions.text import quote_name
from wavebook.operators import scaling
from wavebook.operators.binding import lookup_code_sql, year_key_sql
from wavebook.operators.code_ranges import split_into_disjoint_intervals
from wavebook.operators.frequent_codes import ENTRY_BYTES_SQL, label_by_frequency
from wavebook.workspace import checkpoint

BUCKET_ROWS = 64

_VARIABLE = ["survey_year", "var_name"]
_SINGLE_CODES, _STRETCHES = 0, 1
_MAX_LEVELS = 64


class JoinedLookup:
    """A join-based lookup, indexed and sized once for reuse across tables or streams.

    The index has one part per variable and level. Of the parts needed for the input's columns and
    year, as many as fit in ``scaling.MAX_BROADCAST_BYTES`` share a single broadcast, which avoids
    shuffling the input. For the remaining parts, batch input shuffles only the rows with rare
    codes, while streaming input shuffles every micro-batch.
    """

    def __init__(self, lookup: DataFrame, variables: list[str]):
        self._variables = variables
        entries = checkpoint(lookup.filter(F.col("var_name").isin(variables)))
        single_codes = entries.filter("low = high").selectExpr(
            *_VARIABLE,
            f"{_SINGLE_CODES} AS level",
            "low AS bucket",
            "low",
            "high",
            "code_label",
        )
        levels = [single_codes.withColumn("child", F.lit(None).cast("long"))]
        if not (ranges := entries.filter("low < high")).isEmpty():
            levels += _build_bucket_levels(
                split_into_disjoint_intervals(ranges, _VARIABLE)
            )
        var_index = (
            F.array_position(
                literal_column(variables, "array<string>"), F.col("var_name")
            )
            - 1
        )
        index = reduce(DataFrame.unionByName, levels)
        self._index = checkpoint(
            index.withColumn("part", var_index * _MAX_LEVELS + F.col("level"))
        )

        sizes = self._index.groupBy("survey_year", "part").agg(
            F.expr(f"sum({ENTRY_BYTES_SQL}) AS n_bytes"),
            F.expr(f"every(level > {_STRETCHES} AND child = 0) AS is_needless"),
        )
        self._sizes = sizes.collect()

    def label(
        self, df: DataFrame, names: Sequence[str], year: int | None = None
    ) -> DataFrame:
        """Append labels for the named columns. Pass ``year`` if all rows belong to that year."""
        parts = {name: self._parts(name, year) for name in names}
        sizes = sorted(
            (size for col_parts in parts.values() for size in col_parts.items()),
            key=itemgetter(1),
        )
        broadcast_parts = scaling.select_within_broadcast_limit(sizes)
        index = (
            self._index if year is None else self._index.filter(f"survey_year = {year}")
        )

        def get_part_lookup(part: int) -> DataFrame:
            if part in broadcast_parts:
                return F.broadcast(index.filter(F.col("part").isin(broadcast_parts)))
            return scaling.hint_shuffle_join(index.filter(F.col("part") == part))

        def join_label(input_df: DataFrame, name: str) -> DataFrame:
            return _join_parts(
                input_df, name, {part: get_part_lookup(part) for part in parts[name]}
            )

        oversized_cols = [
            name for name in names if parts[name].keys() - broadcast_parts
        ]
        if oversized_cols and not df.isStreaming:
            df = label_by_frequency(df, oversized_cols, join_label)
            names = [name for name in names if name not in oversized_cols]
        return reduce(join_label, names, df)

    def _parts(self, name: str, year: int | None) -> dict[int, int]:
        """Return the size in bytes of each index part a column needs, for ``year`` or all years."""
        var_index = self._variables.index(name.upper())
        sizes = [size for size in self._sizes if size.part // _MAX_LEVELS == var_index]
        sizes = [size for size in sizes if year in (None, size.survey_year)]
        required_parts = sorted({size.part for size in sizes if not size.is_needless})
        return {
            part: sum(size.n_bytes for size in sizes if size.part == part)
            for part in required_parts
        }


def _join_parts(
    df: DataFrame, name: str, part_lookups: Mapping[int, DataFrame]
) -> DataFrame:
    """Append a column's label using one join per index part, from the top level down."""
    label = label_name(name)
    # Variable names never contain spaces, so these temporary columns cannot collide with them.
    temp_cols = {suffix: f"{label} {suffix}" for suffix in ("code", "bucket", "hit")}
    code_col, bucket_col, match_col, label_col = map(
        quote_name, [*temp_cols.values(), label]
    )
    df = df.selectExpr(
        "*",
        f"{lookup_code_sql(name)} AS {code_col}",
        f"0L AS {bucket_col}",
        f"string(NULL) AS {label_col}",
    )
    entry_sql = f"struct({year_key_sql('part')} AS key, bucket, low, high, child, code_label) AS {match_col}"
    column_updates = {
        temp_cols["bucket"]: F.expr(f"{match_col}.child"),
        label: F.expr(f"if({match_col} IS NULL, {label_col}, {match_col}.code_label)"),
    }
    # Single codes are joined last so that they take precedence over ranges.
    for part in sorted(part_lookups, reverse=True):
        bucket_key = code_col if part % _MAX_LEVELS == _SINGLE_CODES else bucket_col
        join_condition = F.expr(
            f"{year_key_sql(part)} = {match_col}.key AND {bucket_key} = {match_col}.bucket "
            f"AND {code_col} >= {match_col}.low AND {code_col} <= {match_col}.high"
        )
        joined = df.join(
            part_lookups[part].selectExpr(entry_sql), join_condition, "left"
        )
        df = joined.withColumns(column_updates).drop(temp_cols["hit"])
    return df.drop(*temp_cols.values())


def _build_bucket_levels(intervals: DataFrame) -> list[DataFrame]:
    """Build index levels bottom-up, bucketing intervals until each variable has one root bucket."""
    intervals = checkpoint(intervals)
    max_position = intervals.agg(F.max("place")).first()[0] or 0
    nodes = intervals.withColumnRenamed("place", "child")
    levels = []
    while not levels or BUCKET_ROWS ** len(levels) <= max_position:
        level_sql = f"{_STRETCHES + len(levels)} AS level"
        levels.append(
            nodes.selectExpr("*", level_sql, f"child DIV {BUCKET_ROWS} AS bucket")
        )
        buckets = levels[-1].groupBy(*_VARIABLE, F.col("bucket").alias("child"))
        nodes = buckets.agg(F.min("low").alias("low"), F.max("high").alias("high"))
        nodes = nodes.selectExpr("*", "string(NULL) AS code_label")
    return levels
