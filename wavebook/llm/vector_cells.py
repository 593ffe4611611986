"""Scalable assignment of vectors to overlapping cells using hierarchical spherical k-means.

Vectors of the same dimension start in one cell. Each cell is split using centroids that a single
task fits to a sample of it, and oversized subcells are split recursively. All cells at the same
level are split in one pass.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wavebook.llm import spherical_kmeans as kmeans
from wavebook.operators import scaling
from wavebook.workspace import checkpoint

SAMPLE_ROWS = 16_384

_SAMPLE_ROWS_PER_CELL = 16
_DEFAULT_MIN_CELLS = 16
# Target cells this many times smaller than the limit, since overlap near boundaries adds vectors.
_OVERLAP_HEADROOM = 6
_HELD_OUT_ONE_IN = 4
# Maximum fraction of candidate pairs left after a split. No split of near-duplicates achieves it.
_MAX_REMAINING_PAIR_FRACTION = 0.75
_MODEL_SCHEMA = pa.schema(
    {"cell": "int64", "n_rows": "int64", "border": "double", "centroids": "binary"}
)


@dataclass(frozen=True)
class CellPlan:
    """Partitioning targets: ``cell_rows`` vectors per cell and pair ``recall`` at ``min_cosine``.

    Each split is fitted to at most about ``sample_rows`` vectors. The first level may use half of
    the allowed recall loss, the second a quarter, and so on. At a recall of 1, no pairs are lost.
    """

    min_cosine: float
    recall: float
    cell_rows: int
    sample_rows: int = SAMPLE_ROWS


def assign_cells(vectors: DataFrame, plan: CellPlan) -> DataFrame:
    """Return one row per vector and assigned ``cell``, with the cell's size in ``n_rows``.

    Input rows have an ``embedding`` and a ``key``, a hash that identifies the vector and provides a
    random ordering. Two vectors may share several cells. ``earlier`` lists, level by level, the
    lower-numbered cells that the vector was also assigned to, so a pair's lists are disjoint in at
    most one shared cell.
    """
    initial_columns = {
        "cell": F.size("embedding").cast("long"),
        "earlier": F.array().cast("array<long>"),
    }
    assignments = vectors.withColumns(initial_columns | {"depth": F.lit(0)})
    for depth in count():
        cell_counts = assignments.groupBy("cell").agg(
            F.expr("count(*) n_rows"), F.expr("max(depth) level")
        )
        cell_sizes = scaling.broadcast_if_small(cell_counts)
        cells_to_split = cell_sizes.where(
            f"level = {depth} AND (level = 0 OR n_rows > {plan.cell_rows})"
        )
        if cells_to_split.isEmpty():
            break
        sample_bucket = F.pmod(F.xxhash64("key", "cell"), F.col("n_rows"))
        sample = assignments.join(cells_to_split, "cell").where(
            sample_bucket < plan.sample_rows
        )
        by_cell = sample.select("cell", "n_rows", "key", "embedding").groupBy("cell")
        models = checkpoint(
            by_cell.applyInArrow(
                _make_fit_function(plan, depth), from_arrow_schema(_MODEL_SCHEMA)
            )
        )
        if models.isEmpty():
            break
        assignments = _explode_subcells(
            _with_subcells(assignments, models, plan.cell_rows)
        )
    return assignments.join(cell_sizes, "cell").drop("depth", "level")


def _make_fit_function(plan: CellPlan, depth: int) -> Callable[[pa.Table], pa.Table]:
    recall = 1 - (1 - plan.recall) / 2 ** (depth + 1)

    def fit_cell(rows: pa.Table) -> pa.Table:
        """Fit a cell's centroids and margin, or return no row if a split prunes too few pairs."""
        if len(rows) < _SAMPLE_ROWS_PER_CELL:
            return _MODEL_SCHEMA.empty_table()
        sample = kmeans.l2_normalize(
            kmeans.as_matrix(rows.sort_by("key")["embedding"].combine_chunks())
        )
        held_out, training = np.split(sample, [len(sample) // _HELD_OUT_ONE_IN])
        target_cells = math.ceil(
            _OVERLAP_HEADROOM * rows["n_rows"][0].as_py() / plan.cell_rows
        )
        n_cells = min(
            max(target_cells, _DEFAULT_MIN_CELLS),
            len(sample) // _SAMPLE_ROWS_PER_CELL + 1,
        )
        centroids = kmeans.fit_centroids(training, n_cells, plan.min_cosine)
        margin = kmeans.calibrate_margin(held_out, centroids, plan.min_cosine, recall)

        membership_masks = (
            distances <= margin
            for distances in kmeans.iter_boundary_distances(sample, centroids)
        )
        cell_fractions = sum(mask.sum(axis=0) for mask in membership_masks) / len(
            sample
        )
        if cell_fractions @ cell_fractions > _MAX_REMAINING_PAIR_FRACTION:
            return _MODEL_SCHEMA.empty_table()
        columns = [
            rows["cell"][:1],
            rows["n_rows"][:1],
            [margin],
            [centroids.tobytes()],
        ]
        return pa.table(columns, schema=_MODEL_SCHEMA)

    return fit_cell


def _assign_subcells(
    vectors: pa.ListArray, margin: float, centroids: bytes
) -> pa.ListArray:
    """Return the sorted indices of the subcells that each vector is in or within ``margin`` of."""
    unit_vectors = kmeans.l2_normalize(kmeans.as_matrix(vectors))
    centroid_matrix = np.frombuffer(centroids).reshape(-1, unit_vectors.shape[1])
    distances = kmeans.iter_boundary_distances(unit_vectors, centroid_matrix)
    row_indices, subcells = np.nonzero(
        np.vstack([chunk <= margin for chunk in distances])
    )
    offsets = np.searchsorted(row_indices, np.arange(len(unit_vectors) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), subcells)


def _with_subcells(
    assignments: DataFrame, models: DataFrame, block_rows: int
) -> DataFrame:
    """Add a ``parts`` column with each vector's subcells, or null if its cell is not split.

    Centroids are broadcast if they fit within the size limit. Otherwise, each cell is
    hash-partitioned into blocks, which are cogrouped with that cell's model.
    """
    if (
        models.agg(F.sum(F.length("centroids"))).first()[0]
        <= scaling.MAX_BROADCAST_BYTES
    ):
        models_by_cell = {
            row.cell: (row.border, row.centroids) for row in models.collect()
        }
        broadcast_models = assignments.sparkSession.sparkContext.broadcast(
            models_by_cell
        )
        return assignments.withColumn(
            "parts", _make_broadcast_subcell_udf(broadcast_models)("cell", "embedding")
        )

    def assign_block(block: pa.Table, model: pa.Table) -> pa.Table:
        vectors, [model_row] = block["embedding"].combine_chunks(), model.to_pylist()
        subcells = (
            _assign_subcells(vectors, model_row["border"], model_row["centroids"])
            if len(block)
            else []
        )
        return block.append_column("parts", pa.array(subcells, pa.list_(pa.int64())))

    block_counts = models.selectExpr("cell", f"ceil(n_rows / {block_rows}) AS n_blocks")
    with_counts = assignments.join(
        scaling.broadcast_if_small(block_counts), "cell", "left"
    )
    blocks = with_counts.withColumn(
        "block", F.expr("pmod(xxhash64(key), n_blocks)")
    ).drop("n_blocks")
    replicated_models = models.selectExpr(
        "*", f"explode(sequence(0, ceil(n_rows / {block_rows}) - 1)) block"
    )
    unsplit = blocks.where("block IS NULL").withColumn(
        "parts", F.lit(None).cast("array<long>")
    )
    by_block = blocks.where("block IS NOT NULL").groupBy("cell", "block")
    cogrouped = by_block.cogroup(replicated_models.groupBy("cell", "block"))
    return checkpoint(
        cogrouped.applyInArrow(assign_block, unsplit.schema)
        .union(unsplit)
        .drop("block")
    )


def _make_broadcast_subcell_udf(models: Broadcast) -> Callable[..., Column]:
    def assign_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for cells, vectors in batches:
            order = np.argsort(cells.to_numpy(), kind="stable")
            cell_ids, starts = np.unique(cells.to_numpy()[order], return_index=True)
            subcell_arrays = [
                (
                    _assign_subcells(vectors.take(row_indices), *models.value[cell])
                    if cell in models.value
                    else pa.nulls(len(row_indices), pa.list_(pa.int64()))
                )
                for cell, row_indices in zip(cell_ids, np.split(order, starts[1:]))
            ]
            yield pa.concat_arrays(subcell_arrays).take(np.argsort(order))

    return F.arrow_udf(assign_batches, "array<long>")


def _explode_subcells(assignments: DataFrame) -> DataFrame:
    """Explode ``parts`` into one row per subcell. Vectors without subcells keep their cell."""
    with_subcell_ids = assignments.withColumn(
        "parts", F.expr("transform(parts, part -> xxhash64(cell, part))")
    )
    updated_columns = {
        "cell": F.expr("nvl(part, cell)"),
        "earlier": F.expr("nvl(earlier || slice(parts, 1, n_before), earlier)"),
        "depth": F.expr("depth + int(part IS NOT NULL)"),
    }
    exploded = with_subcell_ids.select(
        "*", F.posexplode_outer("parts").alias("n_before", "part")
    )
    return exploded.withColumns(updated_columns).drop("parts", "n_before", "part")
