"""Interleave sources so that every prefix of the mixture matches their target proportions.

Implements proportionate-fair scheduling (Baruah et al., "Proportionate Progress", 1996). Block
``b`` of a source with weight ``w`` is released at slot ``floor(b / w)`` and must be scheduled
before slot ``ceil((b + 1) / w)``. Earliest-deadline-first scheduling meets all deadlines, so a
source never deviates from its target by a full block. Weights are stored as integer shares of a
total, so the windows are exact even for very small weights. Everything runs in the JVM.
"""

import math
from collections.abc import Mapping
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavebook.llm.columns import join_lookup_table
from wavebook.llm.deadlines import schedule_earliest_deadline_first
from wavebook.operators.scaling import (
    broadcast_if_small,
    repartition_across_cores,
    running_totals,
)
from wavebook.session import local_frame
from wavebook.workspace import checkpoint

SIZE_EXPONENT = 0.5
MAX_SHORTFALL = 0.02
RANGE_SLOTS = 1000

# The 38 digits of decimal precision are split between the weight and the block index.
WEIGHT_DIGITS = 24
_BLOCK_DIGITS = 14
_ROOT_DECIMALS = 12
_MAX_SLOT = 9 * 10**18
_BLOCKS_PER_BATCH = 1 << 16


def schedule_mixture(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    block_size: int = 1,
    max_shortfall: float = MAX_SHORTFALL,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Return one row per ``doc_id`` and ``source`` with its position in the mixture.

    ``weights`` gives each source's target share of the documents and need not be normalized. It
    defaults to the square root of each source's size, which downweights dominant sources. Each
    source's documents are shuffled using ``seed`` and split into blocks of ``block_size``. Large
    sources are spread across multiple tasks.

    If ``size`` is given (e.g. a token count), weights and ``block_size`` use that unit instead of
    documents, so sources with long texts are not overrepresented in training. Documents are never
    split: each belongs to the block it starts in, so a source may be ahead by one extra document.
    A size that is null or below 1 counts as 1.

    The output has ``target_weight``, the ``block`` with its ``release``, ``deadline`` and ``slot``,
    the document's ``position``, and ``kept``. Documents are never repeated, so the mixture ends,
    and ``kept`` becomes false, once sources with more than ``max_shortfall`` of the total weight
    have no full block left. Until then, the slots of a small exhausted source stay empty.

    Null is treated as a regular source. Sources without a positive weight are not kept, and weights
    of sources without documents are ignored. Documents that are not kept have a null slot and
    position. Rows are deduplicated by id and source, keeping the largest size. Deadline ties are
    broken by source sort order. Text is only read if ``size`` references it. The number of sources
    is unbounded; a task sorts a few narrow rows per source. Weights are interpreted as decimal
    literals, with a precision of ``WEIGHT_DIGITS`` digits relative to their sum.
    """
    if block_size < 1 or not 0 <= max_shortfall < 1:
        raise ValueError(
            "Expected a positive block size and a shortfall from 0 to below 1"
        )
    size = F.lit(1) if size is None else F.greatest(size.cast("long"), F.lit(1))
    unique_docs = checkpoint(
        docs.groupBy("doc_id", "source").agg(F.max(size).alias("size"))
    )
    sizes = unique_docs.groupBy("source").agg(F.sum("size").alias("supply"))
    sources = checkpoint(_with_shares(sizes, weights))
    n_sources, total_shares = sources.agg(F.count("*"), F.sum("share")).first()
    total_shares = int(total_shares or 1)

    # Only schedule up to the slot by which the shortfall is guaranteed to exceed the limit.
    cutoffs = sources.withColumn("block", F.expr(f"supply DIV {block_size}"))
    n_slots = _find_first_shortfall_slot(
        cutoffs.withColumn("slot", _deadline_slot(total_shares)),
        max_shortfall * total_shares,
    )
    schedule = schedule_earliest_deadline_first(
        _generate_released_blocks(sources, total_shares, n_slots),
        n_slots,
        n_sources,
        RANGE_SLOTS + n_sources,
    )
    slots = checkpoint(schedule.select("block.source", "block.block", "slot"))
    join_keys = {"source": F.col("source"), "block": F.col("block")}
    end_slot = _find_first_shortfall_slot(
        join_lookup_table(cutoffs, slots, join_keys), max_shortfall * total_shares
    )

    shuffled = unique_docs.withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
    ranked = running_totals(
        shuffled, ["source"], ["draw", "doc_id"], size=F.col("size")
    )
    blocks = join_lookup_table(
        ranked, broadcast_if_small(sources), {"source": F.col("source")}
    ).selectExpr(
        "*", "running_size - size AS start", f"start DIV {block_size} AS block"
    )
    return join_lookup_table(
        blocks, slots.filter(F.col("slot") < end_slot), join_keys
    ).select(
        "doc_id",
        "source",
        F.expr(f"nvl(double(share) / {total_shares}D, 0) AS target_weight"),
        "block",
        _release_slot(total_shares).alias("release"),
        _deadline_slot(total_shares).alias("deadline"),
        "slot",
        F.expr(f"slot * {block_size} + start % {block_size} AS position"),
        F.isnotnull("slot").alias("kept"),
    )


def mix_sources(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the rows kept by ``schedule``, ordered by position, with the input columns unchanged."""
    positions = broadcast_if_small(
        schedule.filter("kept").select("doc_id", "source", "position")
    )
    packed = docs.select("doc_id", "source", F.struct("*").alias("row"))
    joined = join_lookup_table(
        packed, positions, {"doc_id": F.col("doc_id"), "source": F.col("source")}
    )
    return joined.filter("position IS NOT NULL").orderBy("position").select("row.*")


def _with_shares(
    sizes: DataFrame, weights: Mapping[str | None, float] | None
) -> DataFrame:
    """Keep sources with a positive weight and add an integer ``share`` proportional to it."""
    share_type = f"decimal({WEIGHT_DIGITS})"
    if weights is None:
        default_share = F.pow("supply", SIZE_EXPONENT) * 10**_ROOT_DECIMALS
        return sizes.withColumn("share", default_share.cast(share_type))
    shares = [
        (source, Decimal(share))
        for source, share in _to_integer_shares(weights).items()
    ]
    share_lookup = local_frame(
        sizes.sparkSession, shares, f"source string, share {share_type}"
    )
    return join_lookup_table(sizes, share_lookup, {"source": F.col("source")}).filter(
        "share IS NOT NULL"
    )


def _to_integer_shares(weights: Mapping[str | None, float]) -> dict[str | None, int]:
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items() if weight
    }
    total_weight = sum(exact_weights.values())
    common_denominator = math.lcm(
        *((weight / total_weight).denominator for weight in exact_weights.values())
    )
    scale = min(common_denominator, 10**WEIGHT_DIGITS - len(exact_weights))
    return {
        source: math.ceil(weight / total_weight * scale)
        for source, weight in exact_weights.items()
    }


def _multiply_by_ratio(
    count: str, numerator: str, denominator: str, round_up: bool
) -> Column:
    """Compute the exact floor or ceiling of ``count * numerator / denominator``.

    The result is capped at ``_MAX_SLOT`` to avoid long overflow; no mixture reaches that length.
    """
    product = f"CAST({count} AS DECIMAL({_BLOCK_DIGITS})) * {numerator}"
    quotient = f"{product} DIV {denominator} + int({round_up} AND {product} % {denominator} > 0)"
    exceeds_limit = f"double({count}) * {numerator} / {denominator} >= {_MAX_SLOT}"
    return F.expr(f"if({exceeds_limit}, {_MAX_SLOT}, {quotient})")


def _release_slot(total_shares: int) -> Column:
    return _multiply_by_ratio("block", f"{total_shares}BD", "share", round_up=False)


def _deadline_slot(total_shares: int) -> Column:
    return _multiply_by_ratio("block + 1", f"{total_shares}BD", "share", round_up=True)


def _generate_released_blocks(
    sources: DataFrame, total_shares: int, n_slots: int
) -> DataFrame:
    """Generate every block released within ``n_slots`` slots, even those with no documents."""
    n_blocks = _multiply_by_ratio(
        f"{n_slots}", "share", f"{total_shares}BD", round_up=True
    )
    batch_starts = f"explode(sequence(0, n_blocks - 1, {_BLOCKS_PER_BATCH})) AS first"
    block_indices = f"explode(sequence(first, least(first + {_BLOCKS_PER_BATCH}, n_blocks) - 1)) AS block"
    batches = repartition_across_cores(
        sources.withColumn("n_blocks", n_blocks).selectExpr("*", batch_starts)
    )
    block = F.struct(
        _deadline_slot(total_shares).alias("deadline"), "source", "block"
    ).alias("block")
    return batches.selectExpr("*", block_indices).select(
        _release_slot(total_shares).alias("release"), block
    )


def _find_first_shortfall_slot(cutoffs: DataFrame, max_exhausted_shares: float) -> int:
    """Return the first ``slot`` at which the total share of exhausted sources exceeds the limit."""
    cumulative = running_totals(
        cutoffs.filter("slot IS NOT NULL"), [], ["slot"], share=F.col("share")
    )
    over_limit = cumulative.filter(F.col("running_share") > float(max_exhausted_shares))
    return over_limit.agg(F.min("slot")).first()[0] or 0
