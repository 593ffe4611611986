"""Distributed earliest-deadline-first (EDF) scheduling of blocks using window functions.

Each slot is assigned to the released block with the earliest deadline. To parallelize this, slots
are partitioned into ranges, and each range needs to know which blocks are pending at its start.
The backlog size at any time is a prefix sum, regardless of scheduling order. Blocks due after a
range boundary have the lowest priority, so they are scheduled before the boundary only when they
would otherwise exceed that backlog size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavebook.operators.scaling import running_totals
from wavebook.workspace import checkpoint

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def schedule_earliest_deadline_first(
    blocks: DataFrame, n_slots: int, max_open: int, slots_per_range: int
) -> DataFrame:
    """Return the ``slot`` of each ``block`` scheduled within the first ``n_slots`` slots.

    ``blocks`` has a ``release`` column (the earliest allowed slot) and a ``block`` struct whose
    first field is ``deadline``; the other fields break ties. The blocks must fill every slot and
    have feasible deadlines, and at most ``max_open`` may be open (released but not yet due) between
    two slots. Each task sorts ``slots_per_range`` slots and their blocks at a time; this setting
    does not affect the result.
    """
    arrivals = blocks.filter(F.col("release") < n_slots).selectExpr(
        "release AS time", "block"
    )
    slots = blocks.sparkSession.range(n_slots).toDF("time")
    events = arrivals.unionByName(slots, allowMissingColumns=True).selectExpr(
        "*", f"time DIV {slots_per_range} AS part", "if(block IS NULL, -1, 1) AS step"
    )
    forward_window = Window.partitionBy("part").orderBy(
        "time", F.asc_nulls_last("block")
    )
    reverse_window = Window.partitionBy("part").orderBy(
        F.desc("time"), F.desc_nulls_first("block")
    )
    events = events.withColumn(
        "level", F.sum("step").over(forward_window.rowsBetween(*_CUMULATIVE_FRAME))
    )
    suffix_min = F.min("level").over(reverse_window.rowsBetween(*_CUMULATIVE_FRAME))
    events = checkpoint(events.withColumn("dip", suffix_min))

    crossings = _find_boundary_crossings(
        events, slots_per_range, (n_slots - 1) // slots_per_range
    )
    pending = _assign_slots(_build_overflow_events(crossings), max_open).filter(
        "slot IS NULL"
    )
    carryover = checkpoint(
        pending.selectExpr("part + 1 AS part", "-1L AS time", "block")
    )
    assignments = _assign_slots(
        carryover.union(events.select(*carryover.columns)), slots_per_range + max_open
    )
    return assignments.filter("slot IS NOT NULL").drop("part")


def _find_boundary_crossings(
    events: DataFrame, slots_per_range: int, last_part: int
) -> DataFrame:
    """Return one row per block and ``part`` where the block is still open at the end of the part.

    ``room`` is the minimum backlog size between the block's release and that boundary.
    """
    part_stats = events.groupBy("part").agg(
        F.sum("step").alias("net"), F.min("level").alias("lowest")
    )
    part_backlogs = running_totals(part_stats, [], ["part"], net=F.col("net"))
    deadline_part = f"least((block.deadline - 1) DIV {slots_per_range}, {last_part})"
    min_backlog = F.expr("running_net - net + if(part = first_part, dip, lowest)")
    block_window = (
        Window.partitionBy("block").orderBy("part").rowsBetween(*_CUMULATIVE_FRAME)
    )
    return (
        events.withColumnRenamed("part", "first_part")
        .filter(f"block IS NOT NULL AND {deadline_part} > first_part")
        .withColumn(
            "part", F.expr(f"explode(sequence(first_part, {deadline_part} - 1))")
        )
        .join(part_backlogs, "part")
        .select(
            "part", "time", "block", F.min(min_backlog).over(block_window).alias("room")
        )
    )


def _build_overflow_events(crossings: DataFrame) -> DataFrame:
    """Order each boundary's open blocks by release, adding a slot wherever they exceed ``room``."""
    release_window = Window.partitionBy("part").orderBy("time", "block")
    excess = F.col("number") - F.col("room")
    is_overflow = excess > F.greatest(
        F.max(excess).over(release_window.rowsBetween(*_PRECEDING_FRAME)), F.lit(0)
    )
    return (
        crossings.withColumn("number", F.row_number().over(release_window))
        .withColumn("overflows", is_overflow)
        .withColumn(
            "block", F.expr("explode(if(overflows, array(block, NULL), array(block)))")
        )
        .selectExpr("part", "number AS time", "block")
    )


def _assign_slots(events: DataFrame, max_blocks: int) -> DataFrame:
    """Assign each slot in a ``part`` to the highest-priority block pending at its ``time``.

    Rows with a null block represent slots. The rank of each slot's block is resolved one bit at a
    time: the slot goes to the later half of its candidates if and only if the earlier half leaves
    it idle, i.e. their running balance reaches a new minimum. Unscheduled blocks get a null slot.
    """
    deadline_window = Window.partitionBy("part").orderBy(F.asc_nulls_last("block"))
    rank = F.when(F.isnull("block"), 0).otherwise(
        F.row_number().over(deadline_window) - 1
    )
    events = events.withColumns({"is_slot": F.isnull("block"), "rank": rank})
    prefix_window = Window.partitionBy("part", "prefix").orderBy("time", "is_slot")
    min_balance = F.least(
        F.min("balance").over(prefix_window.rowsBetween(*_PRECEDING_FRAME)), F.lit(0)
    )
    for bit in reversed(range(max_blocks.bit_length())):
        delta = F.expr(f"if(is_slot, -1, 1 - getbit(rank, {bit}))")
        events = (
            events.withColumn("prefix", F.shiftright("rank", bit + 1))
            .withColumn(
                "balance",
                F.sum(delta).over(prefix_window.rowsBetween(*_CUMULATIVE_FRAME)),
            )
            .withColumn(
                "rank",
                F.col("rank") + (F.col("balance") < min_balance).cast("int") * 2**bit,
            )
        )
    slot = F.max(F.when(F.col("is_slot"), F.col("time"))).over(
        Window.partitionBy("part", "rank")
    )
    return events.select("part", "block", slot.alias("slot")).filter(
        "block IS NOT NULL"
    )
