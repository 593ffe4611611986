"""Diagnostics, trimming and calibration for survey weights.

Adjustments are computed from group aggregates and joined back to the records as one factor per
group, so no single task has to hold all records for a year or state.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wavebook.functions.questionnaire import (
    FRAME_CHANGE_YEAR,
    sampling_frame_weight,
    reported_sex,
    state_code,
)
from wavebook.operators.estimates import with_weight
from wavebook.operators.scaling import (
    broadcast_if_small,
    null_safe_join,
    running_totals,
)
from wavebook.workspace import checkpoint

STATE_YEAR = ["survey_year", "state_code"]


def weighted_records(interviews: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return the distinct records that have a usable weight, with their year and state."""
    weighted_df = with_weight(interviews)
    return weighted_df.select(
        "record_id", "survey_year", state_code(), "weight", *extra_columns
    ).distinct()


def weight_diagnostics(interviews: DataFrame) -> DataFrame:
    """Report weight counts, range, Kish's effective size and design effect per year and state."""
    effective_n_sql = "try_divide(pow(sum(weight), 2), sum(weight * weight))"
    return (
        interviews.withColumn("weight", sampling_frame_weight())
        .groupBy("survey_year", state_code())
        .agg(
            F.expr("count(weight) AS n_usable"),
            F.expr("count(*) - count(weight) AS n_unusable"),
            F.expr("sum(weight) AS weight_sum"),
            F.expr("min(weight) AS weight_min"),
            F.expr("max(weight) AS weight_max"),
            F.expr(f"{effective_n_sql} AS effective_n"),
            F.expr(f"try_divide(count(weight), {effective_n_sql}) AS design_effect"),
        )
    )


def trim_weights(records: DataFrame, cap_ratio: float = 3.0) -> DataFrame:
    """Add ``trimmed_weight``, capped at ``cap_ratio`` times the group mean, preserving the total.

    Iterative capping and rescaling converges to one factor per group, which has a closed form: the
    maximum factor that restores the total, over all cutoffs for capping the largest weights.
    """
    if cap_ratio < 1:
        raise ValueError("A cap below the mean weight cannot keep the total")
    records = checkpoint(records)
    weight_counts = records.groupBy(*STATE_YEAR, "weight").agg(F.expr("count(*) AS n"))
    cumulative_totals = running_totals(
        weight_counts,
        STATE_YEAR,
        ["weight"],
        records=F.col("n"),
        mass=F.expr("weight * n"),
    )
    rescale_factor_sql = (
        "(total_mass - cap * (total_records - running_records)) / running_mass"
    )
    factors = (
        cumulative_totals.withColumn(
            "cap", cap_ratio * F.expr("total_mass / total_records")
        )
        .groupBy(*STATE_YEAR)
        .agg(
            F.expr(f"if(any(weight > cap), max({rescale_factor_sql}), 1) AS factor"),
            F.expr("max(cap) AS cap"),
        )
    )
    joined_df = null_safe_join(records, broadcast_if_small(factors), STATE_YEAR)
    return joined_df.selectExpr(
        *records.columns, "least(cap, factor * weight) AS trimmed_weight"
    )


def default_margins() -> dict[str, Column]:
    """Map each margin of the population targets to its survey variable, in raking order."""
    return {"age": F.col("_ageg5yr"), "sex": reported_sex(), "school": F.col("school")}


def rake_weights(
    interviews: DataFrame,
    targets: DataFrame,
    margins: Mapping[str, Column] | None = None,
    n_iterations: int = 10,
) -> DataFrame:
    """Calibrate weights to population counts by iterative proportional fitting.

    Only years from ``FRAME_CHANGE_YEAR`` onward are included. Records with the same category in
    every margin share a factor, so the fitting runs on aggregated cells. The number of cells per
    state and year is bounded by the targets, regardless of the record count.
    Records without a positive target for every margin are dropped; duplicate targets are summed.
    """
    margins = margins or default_margins()
    eligible_interviews = interviews.filter(F.col("survey_year") >= FRAME_CHANGE_YEAR)
    margin_columns = (column.alias(name) for name, column in margins.items())
    records = checkpoint(weighted_records(eligible_interviews, *margin_columns))
    cell_key = [*STATE_YEAR, *margins]

    target_counts = (
        targets.filter("adults > 0")
        .groupBy(*STATE_YEAR, "margin", "category")
        .agg(F.expr("sum(double(adults)) AS adults"))
    )
    cells = records.groupBy(*cell_key).agg(F.sum("weight").alias("initial"))
    for name in margins:
        margin_targets = target_counts.filter(F.col("margin") == name)
        margin_targets = margin_targets.selectExpr(
            *STATE_YEAR, f"category AS {name}", f"adults AS {name}_target"
        )
        cells = cells.join(margin_targets, [*STATE_YEAR, name])

    margin_names = list(margins)

    def rake_group(group: pa.Table) -> pa.Table:
        initial = raked = group["initial"].to_numpy()
        category_ids = {
            name: np.unique(group[name], return_inverse=True)[1]
            for name in margin_names
        }
        target_totals = {
            name: group[f"{name}_target"].to_numpy() for name in margin_names
        }
        for name in margin_names * n_iterations:
            raked = (
                raked
                / np.bincount(category_ids[name], raked)[category_ids[name]]
                * target_totals[name]
            )
        return group.select(cell_key).append_column("factor", pa.array(raked / initial))

    schema = StructType([cells.schema[name] for name in cell_key]).add(
        "factor", "double"
    )
    factors = broadcast_if_small(
        cells.groupBy(*STATE_YEAR).applyInArrow(rake_group, schema)
    )
    return records.join(factors, cell_key).selectExpr(
        "record_id", *STATE_YEAR, "weight * factor AS raked_weight"
    )
