"""Flatten overlapping code ranges into disjoint intervals with one label each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavebook.operators.binding import MAX_CODE
from wavebook.operators.keyed import first_per_key
from wavebook.operators.scaling import running_totals
from wavebook.workspace import checkpoint


def split_into_disjoint_intervals(ranges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Split each group's ranges at every boundary and label the resulting intervals by precedence.

    Ranges run from ``low`` to ``high``, and the lowest ``precedence`` wins. Returns the labelled
    intervals with an ascending ``place`` index. Ranges are reduced to one per aligned block before
    being joined to the boundaries, so the cost stays linear regardless of nesting depth.
    """
    boundaries = ranges.selectExpr(*by, "explode(array(low, try_add(high, 1))) AS low")
    numbered = running_totals(
        boundaries.dropna().distinct(), by, ["low"], cuts=F.lit(1)
    )
    starts = checkpoint(numbered.selectExpr(*by, "running_cuts - 1 AS place", "low"))
    ends = starts.selectExpr(*by, "place - 1 AS place", "try_subtract(low, 1) AS high")

    blocks = _best_range_per_block(ranges, by)
    candidates = (
        starts.join(blocks.select(*by, "scale").distinct(), list(by))
        .withColumn("block", F.expr("shiftright(low, scale)"))
        .join(blocks, [*by, "scale", "block"])
    )
    return (
        first_per_key(candidates, starts.columns, ["precedence"])
        .filter("code_label IS NOT NULL")
        .join(ends, [*by, "place"], "left")
        .selectExpr(*starts.columns, f"nvl(high, {MAX_CODE}) AS high", "code_label")
    )


def _best_range_per_block(ranges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Decompose ranges into dyadic blocks and keep the lowest ``precedence`` per block.

    Each range is covered by the fewest aligned blocks of ``2 ** scale`` codes.
    """
    max_scale = "int(least(ceil(log2(double(try_subtract(high, low)) + 1)), 63))"
    offset_mask = "~shiftleft(-1L, scale)"
    blocks = (
        ranges.selectExpr("*", f"explode(sequence(0, {max_scale})) AS scale")
        .selectExpr(
            "*",
            f"shiftright(low, scale) + int((low & {offset_mask}) != 0) AS first",
            f"shiftright(high, scale) - int((~high & {offset_mask}) != 0) AS last",
        )
        .filter("first <= last")
        .selectExpr(
            "*",
            "stack(2, first, first % 2 != 0, last, last % 2 = 0) AS (block, is_tile)",
        )
        .filter("is_tile")
        .select(*by, "scale", "block", "precedence", "code_label")
    )
    return first_per_key(blocks, [*by, "scale", "block"], ["precedence"])
