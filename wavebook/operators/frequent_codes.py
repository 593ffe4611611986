"""Label a table with minimal shuffling when its dictionary is too large to broadcast.

Most rows use only a few of a large dictionary's codes. A column-pruned scan counts the codes in
use, and only those counts are shuffled to join the dictionary. The most frequent codes are then
broadcast with their labels, so a full row is shuffled only if it has a code outside that broadcast.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavebook.functions.codes import label_name
from wavebook.functions.text import quote_name
from wavebook.operators import scaling
from wavebook.operators.binding import lookup_code_sql, year_key_sql
from wavebook.workspace import checkpoint

JoinLabel = Callable[[DataFrame, str], DataFrame]

# Estimated broadcast size of one code and its label, in bytes.
ENTRY_BYTES_SQL = "96 + nvl(octet_length(code_label), 0)"

# Codes of similar frequency are hashed into this many tiers to fill the broadcast budget closely.
_TIERS_PER_DOUBLING = 64


def label_by_frequency(
    df: DataFrame, names: Sequence[str], join_label: JoinLabel
) -> DataFrame:
    """Append a label for each named column, as ``join_label`` would, minimizing shuffled rows.

    All columns share one broadcast of at most ``scaling.MAX_BROADCAST_BYTES``. It includes frequent
    codes that have no label, so those cause no shuffle; neither do missing values.
    ``df`` is scanned more than once and must be deterministic.
    """
    tiered_dfs = (
        _rank_codes_by_frequency(df, col_index, name, join_label)
        for col_index, name in enumerate(names)
    )
    codes = checkpoint(reduce(DataFrame.union, tiered_dfs))
    tier_sizes = codes.groupBy("tier").agg(F.expr(f"sum({ENTRY_BYTES_SQL})")).collect()
    broadcast_tiers = scaling.select_within_broadcast_limit(
        sorted(tier_sizes, reverse=True)
    )
    if tier_sizes and not broadcast_tiers:
        return reduce(join_label, names, df)

    frequent_codes = codes.filter(F.col("tier") >= min(broadcast_tiers, default=0))
    joined = df
    label_exprs = []
    resolved_conditions = []
    for col_index, name in enumerate(names):
        match_col = quote_name(f"{label_name(name)} hit")
        code = lookup_code_sql(name)
        lookup = F.broadcast(
            frequent_codes.selectExpr(f"struct(key, code, code_label) AS {match_col}")
        )
        join_condition = (
            f"{year_key_sql(col_index)} = {match_col}.key AND {code} = {match_col}.code"
        )
        joined = joined.join(lookup, F.expr(join_condition), "left")
        label_exprs.append(f"{match_col}.code_label AS {quote_name(label_name(name))}")
        resolved_conditions.append(
            f"({match_col} IS NOT NULL OR {code} IS NULL OR survey_year IS NULL)"
        )

    input_cols = [*map(quote_name, df.columns)]
    is_resolved = F.expr(" AND ".join(resolved_conditions))
    if len(broadcast_tiers) == len(tier_sizes):
        return joined.selectExpr(*input_cols, *label_exprs)
    fallback_rows = reduce(
        join_label, names, joined.filter(~is_resolved).selectExpr(*input_cols)
    )
    return (
        joined.filter(is_resolved)
        .selectExpr(*input_cols, *label_exprs)
        .union(fallback_rows)
    )


def _rank_codes_by_frequency(
    df: DataFrame, col_index: int, name: str, join_label: JoinLabel
) -> DataFrame:
    """Return a column's codes per year, with labels and a ``tier`` that rises with frequency."""
    codes = df.selectExpr("survey_year", f"{lookup_code_sql(name)} AS code").dropna()
    counts = (
        codes.groupBy("survey_year", "code")
        .count()
        .toDF("survey_year", name, "row count")
    )
    code_col = quote_name(name)
    base_tier = f"int(log2(`row count`)) * {_TIERS_PER_DOUBLING}"
    return join_label(counts, name).selectExpr(
        f"{year_key_sql(col_index)} AS key",
        f"{code_col} AS code",
        f"{quote_name(label_name(name))} AS code_label",
        f"{base_tier} + pmod(hash(survey_year, {code_col}), {_TIERS_PER_DOUBLING}) AS tier",
    )
