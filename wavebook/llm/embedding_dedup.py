"""Near-duplicate detection for embeddings, comparing vectors within spherical k-means cells."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavebook.llm.columns import join_lookup_table
from wavebook.llm.counting_bloom import split_duplicate_candidates
from wavebook.llm.forests import merge_components
from wavebook.llm.spherical_kmeans import as_matrix, iter_row_chunks
from wavebook.llm.vector_cells import SAMPLE_ROWS, CellPlan, assign_cells
from wavebook.operators.lineage import connected_components
from wavebook.workspace import checkpoint

MIN_COSINE = 0.9
TARGET_RECALL = 0.97
BLOCK_ROWS = 4096
RECALL_QUERIES = 1000

_LINKS_SCHEMA = "key binary, node long, root long, n_links long"


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = TARGET_RECALL,
    block_rows: int = BLOCK_ROWS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two ``embedding`` values are linked if they share a cell and their cosine similarity, in double
    precision, is at least ``min_cosine``. ``component_id`` is the smallest id in the connected
    component, and that vector is kept. Vectors near a cell boundary are also assigned to the
    neighboring cells. The margin is calibrated on the data so that a fraction ``recall`` of the
    pairs at the threshold share a cell, with higher recall for more similar pairs. With
    ``recall=1`` a geometric bound is used instead, which finds every link at a higher cost.
    Centroids and margins are fitted on about ``sample_rows`` vectors per split.

    Exact duplicates are counted rather than compared. Cells are split until they fit within
    ``block_rows`` rows. A dense cell that cannot be split is partitioned into blocks. Each pair of
    blocks is one unit of work, which emits link counts and a spanning forest instead of all pairs.

    A vector has no links if it is null, is all zeros, has a null or non-finite element, or has a
    null id. Rows with a null id get a null component and are kept. Only vectors of the same
    dimension are linked. Repeated rows count as exact duplicates, and rows with the same id belong
    to the same component.
    """
    if (
        not (0 < min_cosine <= 1 and 0 < recall <= 1)
        or min(block_rows, sample_rows) < 1
    ):
        raise ValueError(
            "Expected a cosine and a recall above 0 and up to 1, and positive sizes"
        )
    hash_parts = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), "embedding")), 16, "0") for seed in (1, 2)
    )
    key = F.when(_is_valid_vector(), F.unhex(F.concat(*hash_parts))).alias("key")
    hashed = checkpoint(vectors.select("vec_id", "embedding", key))

    unique_rows, candidates = split_duplicate_candidates(
        hashed.filter("key IS NOT NULL"), F.col("key")
    )
    candidate_groups = candidates.groupBy("key", "embedding")
    deduplicated = checkpoint(
        candidate_groups.agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
        )
    )
    distinct_vectors = unique_rows.selectExpr("*", "1L AS copies").unionByName(
        deduplicated
    )
    cell_assignments = assign_cells(
        distinct_vectors, CellPlan(min_cosine, recall, block_rows, sample_rows)
    )
    links = checkpoint(_find_links(cell_assignments, min_cosine, block_rows))

    join_keys = {"key": F.col("key")}
    canonical_ids = deduplicated.selectExpr("key", "vec_id AS root")
    duplicate_edges = join_lookup_table(
        candidates.drop("embedding"), canonical_ids, join_keys
    ).select("vec_id", "root")
    edges = links.select("node", "root").union(duplicate_edges)
    roots = connected_components(edges.filter("node > root"))

    partial_degrees = links.select("key", "n_links").union(
        deduplicated.selectExpr("key", "copies - 1")
    )
    degrees = partial_degrees.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    with_degrees = join_lookup_table(hashed.drop("embedding"), degrees, join_keys)
    return with_degrees.join(
        roots, F.col("vec_id") == F.col("node"), "left"
    ).selectExpr(
        "vec_id",
        "nvl(n_links, 0) n_links",
        "nvl(root, vec_id) component_id",
        "root IS NULL kept",
    )


def measure_recall(
    vectors: DataFrame,
    results: DataFrame,
    min_cosine: float = MIN_COSINE,
    n_queries: int = RECALL_QUERIES,
) -> float | None:
    """Estimate the link recall of ``find_embedding_duplicates`` results. Ids must be unique.

    Samples ``n_queries`` vectors by id hash and compares them with all other vectors by brute
    force. Returns None if the sampled vectors have no true links.
    """
    valid_vectors = vectors.filter(_is_valid_vector()).select("vec_id", "embedding")
    sample = checkpoint(
        valid_vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_queries)
    )
    queries = _group_by_dimension(sample.toArrow()["embedding"].combine_chunks())
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(queries)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, matrix in _group_by_dimension(batch["embedding"]).items():
                query_matrix = broadcast_queries.value.get(dim, matrix[:0])
                for chunk in iter_row_chunks(len(matrix), len(query_matrix)):
                    n_links = np.count_nonzero(
                        _cosine_similarities(matrix[chunk], query_matrix) >= min_cosine
                    )
                    yield pa.record_batch({"n_links": [n_links]})

    def sum_links(counts: DataFrame) -> int:
        return counts.agg(F.sum("n_links")).first()[0] or 0

    n_true = sum_links(valid_vectors.mapInArrow(count_links, "n_links long")) - sum(
        map(len, queries.values())
    )
    n_found = sum_links(results.join(F.broadcast(sample.select("vec_id")), "vec_id"))
    return n_found / n_true if n_true > 0 else None


def _is_valid_vector() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    return (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _group_by_dimension(vectors: pa.ListArray) -> dict[int, np.ndarray]:
    dims = pc.list_value_length(vectors).to_numpy()
    return {dim: as_matrix(vectors.filter(dims == dim)) for dim in np.unique(dims)}


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    norms = (np.sqrt(np.einsum("ij,ij->i", matrix, matrix)) for matrix in (left, right))
    return left @ right.T / np.outer(*norms)


def _find_links(
    cell_assignments: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Compute partial link counts and spanning forests for the distinct vectors in each cell."""
    tiles = (
        cell_assignments.withColumn("n_blocks", F.ceil(F.col("n_rows") / block_rows))
        .withColumn("block", F.expr("pmod(xxhash64(key), n_blocks)"))
        .withColumn("other", F.expr("explode(sequence(0, n_blocks - 1))"))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("n_rows", "n_blocks", "other")
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(
            tile.sort_by("vec_id").combine_chunks().to_batches()[0], min_cosine
        )

    return tiles.groupBy("cell", "low", "high").applyInArrow(compare, _LINKS_SCHEMA)


def _compare_tile(tile: pa.RecordBatch, min_cosine: float) -> pa.Table:
    """Compare a cell's vectors pairwise, within one block or between two blocks.

    A pair that shares multiple cells is counted only in the first one.
    """
    ids, copy_counts, blocks = (
        np.asarray(tile[name], np.int64) for name in ("vec_id", "copies", "block")
    )
    low_block = tile["low"][0].as_py()
    high_block = tile["high"][0].as_py()
    low_indices = np.flatnonzero(blocks == low_block)
    high_indices = np.flatnonzero(blocks == high_block)
    matrix = as_matrix(tile["embedding"])
    earlier_cell_bitsets = _encode_bitsets(tile["earlier"])
    high_matrix = matrix[high_indices]

    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for chunk in iter_row_chunks(len(low_indices), len(high_indices)):
        start = chunk.start if low_block == high_block else 0
        rows, columns = np.nonzero(
            _cosine_similarities(matrix[low_indices[chunk]], high_matrix[start:])
            >= min_cosine
        )
        left = low_indices[chunk][rows]
        right = high_indices[start:][columns]
        is_new_pair = (left < right) | (low_block != high_block)
        for word in earlier_cell_bitsets:
            is_new_pair &= word[left] & word[right] == 0
        left = left[is_new_pair]
        right = right[is_new_pair]
        np.add.at(n_links, left, copy_counts[right])
        np.add.at(n_links, right, copy_counts[left])
        roots = merge_components(roots, left, right)
    links = pa.table(
        {"key": tile["key"], "node": ids, "root": ids[roots], "n_links": n_links}
    )
    return links.filter(n_links > 0)


def _encode_bitsets(lists: pa.ListArray) -> np.ndarray:
    """Encode each list as a column of 64-bit words, with one bit per distinct value in any list."""
    values, bit_indices = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    words = np.zeros((-(-len(values) // 64), len(lists)), np.int64)
    np.bitwise_or.at(
        words,
        (bit_indices // 64, pc.list_parent_indices(lists).to_numpy()),
        1 << bit_indices % 64,
    )
    return words
