"""Design-based standard errors of yearly prevalence for stratified cluster samples."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavebook.functions.numbers import snap_to_zero
from wavebook.operators.estimates import GroupColumns, weighted_sums
from wavebook.operators.scaling import (
    broadcast_if_small,
    null_safe_join,
    repartition_across_cores,
    running_totals,
)
from wavebook.workspace import checkpoint

Z_SCORE_95 = 1.96
CLUSTERS_PER_BLOCK = 2048

_STRATUM_KEY = ["survey_year", "_ststr"]


def _aggregate_clusters(df: DataFrame, outcome: Column) -> DataFrame:
    valid_df = df.dropna(subset=["_ststr", "_psu"])
    return weighted_sums(valid_df, outcome, [*_STRATUM_KEY, "_psu"]).drop(
        "n_answers", "squared_weights"
    )


def linearized_errors(df: DataFrame, outcome: Column) -> DataFrame:
    """Estimate yearly prevalence with its Taylor-linearized standard error and 95% CI.

    Strata with a single cluster do not contribute to the variance.
    """
    cluster_totals = _aggregate_clusters(df, outcome)
    year_totals = cluster_totals.groupBy("survey_year").agg(
        F.expr("sum(weight_sum) AS year_weight"),
        F.expr("sum(weighted_total) / sum(weight_sum) AS prevalence"),
    )
    score_sql = "(weighted_total - prevalence * weight_sum) / year_weight"
    # Safe to broadcast: survey_year is a 16-bit integer, which bounds the row count.
    stratum_stats = (
        cluster_totals.join(F.broadcast(year_totals), "survey_year")
        .groupBy(*_STRATUM_KEY, "prevalence")
        .agg(
            F.expr("count(*) AS m"),
            F.expr(f"if(count(*) > 1, var_samp({score_sql}), 0) AS spread"),
        )
    )
    year_stats = stratum_stats.groupBy("survey_year", "prevalence").agg(
        F.expr("count(*) AS n_strata"),
        F.expr("sum(m) AS n_clusters"),
        F.expr("sqrt(sum(m * spread)) AS std_error"),
    )
    output_exprs = {
        "prevalence": "prevalence",
        "std_error": "std_error",
        "ci_low": f"greatest(prevalence - {Z_SCORE_95} * std_error, 0)",
        "ci_high": f"least(prevalence + {Z_SCORE_95} * std_error, 1)",
    }
    return year_stats.select(
        "survey_year",
        "n_strata",
        "n_clusters",
        *(
            snap_to_zero(F.expr(expr)).alias(name)
            for name, expr in output_exprs.items()
        ),
    )


def domain_errors(df: DataFrame, outcome: Column, group_by: GroupColumns) -> DataFrame:
    """Estimate yearly prevalence, standard error and design effect per ``group_by`` domain.

    Clusters with no members in a domain are included with a score of 0, because the domain's
    sample size is itself random. Filtering the rows first would ignore that source of variance.
    """
    valid_df = df.dropna(subset=["_ststr", "_psu"])
    cell_totals = checkpoint(
        weighted_sums(valid_df, outcome, [*group_by, *_STRATUM_KEY, "_psu"])
    )
    domain_key = ["survey_year", *cell_totals.columns[: len(group_by)]]
    domain_totals = cell_totals.groupBy(*domain_key).agg(
        F.expr("sum(weight_sum) AS domain_weight"),
        F.expr("sum(weighted_total) / sum(weight_sum) AS prevalence"),
    )
    cluster_counts = cell_totals.groupBy(*_STRATUM_KEY).agg(
        F.expr("count(DISTINCT _psu) AS m")
    )

    score_sql = "(weighted_total - prevalence * weight_sum) / domain_weight"
    stratum_stats = (
        null_safe_join(cell_totals, broadcast_if_small(domain_totals), domain_key)
        .groupBy(*domain_key, "prevalence", "_ststr")
        .agg(
            F.expr("sum(n_answers) AS n_answers"),
            F.expr("count(*) AS k"),
            F.expr(f"avg({score_sql}) AS centre"),
            F.expr(f"var_pop({score_sql}) AS spread"),
        )
    )
    # Sum of squared deviations over the k observed scores and m - k implicit zeros.
    sum_squares_sql = "k * spread + k * pow(centre, 2) * (m - k) / m"
    variance = F.expr(f"sum(if(m > 1, m / (m - 1) * ({sum_squares_sql}), 0))")
    srs_variance = F.expr("prevalence * (1 - prevalence) / sum(n_answers)")
    return (
        stratum_stats.join(cluster_counts, _STRATUM_KEY)
        .groupBy(*domain_key, "prevalence")
        .agg(
            F.expr("sum(n_answers) AS n_answers"),
            snap_to_zero(F.sqrt(variance)).alias("std_error"),
            F.try_divide(variance, srs_variance).alias("design_effect"),
        )
        .select(*domain_key, "n_answers", "prevalence", "std_error", "design_effect")
    )


def bootstrap_errors(
    df: DataFrame,
    outcome: Column,
    n_replicates: int = 200,
    seed: int = 0,
    block_size: int = CLUSTERS_PER_BLOCK,
) -> DataFrame:
    """Estimate yearly prevalence and its standard error using the Rao-Wu rescaled bootstrap.

    Each replicate samples m - 1 of a stratum's m clusters with replacement. Strata are split into
    blocks that are resampled in separate tasks; the blocks' draws still total exactly m - 1.
    """
    ranked_clusters = running_totals(
        _aggregate_clusters(df, outcome), _STRATUM_KEY, ["_psu"], clusters=F.lit(1)
    )
    clusters_with_block = ranked_clusters.withColumn(
        "block", F.expr(f"(running_clusters - 1) div {block_size}")
    )
    blocks = (
        repartition_across_cores(clusters_with_block, *_STRATUM_KEY, "block")
        .groupBy(*_STRATUM_KEY, "total_clusters", "block")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(_psu, weighted_total, weight_sum))) AS own"
            )
        )
        .selectExpr(
            "survey_year",
            f"shiftrightunsigned(xxhash64({seed}, survey_year, _ststr), 1) AS stratum_seed",
            "total_clusters",
            "block",
            "own.weighted_total AS cases",
            "own.weight_sum AS weights",
        )
    )

    def resample_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals_by_year = defaultdict(lambda: np.zeros((1 + n_replicates, 2)))
        for block in (row for batch in batches for row in batch.itertuples()):
            factors = replicate_factors(
                block.stratum_seed,
                block.total_clusters,
                block.block,
                block_size,
                n_replicates,
            )
            cluster_totals = np.column_stack([block.cases, block.weights])
            totals_by_year[block.survey_year] += np.vstack(
                [cluster_totals.sum(axis=0), factors @ cluster_totals]
            )
        for year, replicate_totals in totals_by_year.items():
            replicates = pd.DataFrame(replicate_totals, columns=["cases", "weights"])
            yield replicates.assign(survey_year=year, replicate=replicates.index)

    # Replicate 0 is the original sample.
    schema = "cases double, weights double, survey_year smallint, replicate int"
    return (
        blocks.mapInPandas(resample_partition, schema)
        .groupBy("survey_year", "replicate")
        .agg(F.expr("sum(cases) / sum(weights) AS share"))
        .groupBy("survey_year")
        .agg(
            F.expr("max(share) FILTER (WHERE replicate = 0) AS prevalence"),
            F.expr("max(replicate) AS n_replicates"),
            F.expr("stddev_samp(share) FILTER (WHERE replicate > 0) AS std_error"),
        )
    )


def replicate_factors(
    stratum_seed: int,
    n_clusters: int,
    block_index: int,
    block_size: int,
    n_replicates: int,
) -> np.ndarray:
    """Return the weight multipliers for one block's clusters, with one row per replicate.

    The stratum is bisected down to the block, with its draws split binomially at each step.
    Each split has a deterministic seed, so all blocks compute the same splits without coordination.
    """
    if n_clusters == 1:
        return np.ones((n_replicates, 1))
    draws = np.full(n_replicates, n_clusters - 1)
    start, stop = 0, n_clusters
    while stop - start > block_size:
        middle = start + max((stop - start) // block_size // 2, 1) * block_size
        rng = np.random.default_rng([stratum_seed, start, stop])
        left_draws = rng.binomial(draws, (middle - start) / (stop - start))
        if block_index * block_size < middle:
            stop, draws = middle, left_draws
        else:
            start, draws = middle, draws - left_draws
    rng = np.random.default_rng([stratum_seed, start, stop])
    draw_counts = rng.multinomial(draws, np.full(stop - start, 1 / (stop - start)))
    return draw_counts * (n_clusters / (n_clusters - 1))
