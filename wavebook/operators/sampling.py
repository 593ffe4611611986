"""Stratified sampling with an exact sample size per stratum."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavebook.operators.scaling import broadcast_if_small, null_safe_join
from wavebook.workspace import checkpoint

SLICE_BITS = 12


def stratified_sample(
    records: DataFrame,
    strata: Sequence[str],
    one_in_n: int = 10,
    seed: int = 0,
    slice_bits: int = SLICE_BITS,
) -> DataFrame:
    """Sample 1 / ``one_in_n`` of each stratum's records, rounded up, and scale up their weights.

    Selects the records with the lowest seeded hashes of their IDs. Counts per hash range bucket
    (``slice``) locate the bucket in which each stratum reaches its quota. Lower buckets are selected
    in full and only the boundary bucket is ranked, which avoids sorting entire strata.
    """
    hashed = records.withColumn("lot", F.xxhash64(F.lit(seed), "record_id"))
    hashed = checkpoint(
        hashed.withColumn("slice", F.shiftright("lot", 64 - slice_bits))
    )
    stratum_window = Window.partitionBy(*strata)
    quotas = (
        hashed.groupBy(*strata, "slice")
        .agg(F.expr("count(*) AS n"))
        .withColumn("n_stratum", F.sum("n").over(stratum_window))
        .withColumn(
            "n_below", F.sum("n").over(stratum_window.orderBy("slice")) - F.col("n")
        )
        .withColumn("n_drawn", F.expr(f"(n_stratum + {one_in_n - 1}) div {one_in_n}"))
        .filter("n_below < n_drawn AND n_drawn <= n_below + n")
        .selectExpr(*strata, "n_stratum", "n_drawn", "n_below", "slice AS last_slice")
    )
    joined = null_safe_join(hashed, broadcast_if_small(quotas), strata)
    ranked = joined.filter("slice = last_slice").withColumn(
        "place", F.row_number().over(stratum_window.orderBy("lot", "record_id"))
    )
    sampled = joined.filter("slice < last_slice").union(
        ranked.filter("n_below + place <= n_drawn").drop("place")
    )
    sample_weight = "weight * n_stratum / n_drawn AS sample_weight"
    return sampled.selectExpr(
        "record_id", *strata, "n_stratum", "n_drawn", sample_weight
    )
