"""Near-duplicate document detection using SimHash and covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016): fingerprints
within the Hamming radius agree on all bits of at least one mask, so no matching pair is missed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavebook.llm.forests import merge_components
from wavebook.llm.text_batches import TextBatch, apply_text_udf
from wavebook.operators.lineage import connected_components
from wavebook.operators.scaling import broadcast_if_small
from wavebook.session import local_frame
from wavebook.workspace import checkpoint

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
MAX_BUCKET_ROWS = 1024

_BITS = 64
_HASH_SEED = 42
_MAX_HAMMING_DISTANCE = 6
_BUCKET_KEY = ["mask", "bucket"]


def simhash_fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash fingerprint of ``text`` as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased, and repeated shingles count each time. A text shorter than ``shingle_words`` words
    forms a single shingle, and a text with no words has fingerprint zero.
    """

    def fingerprint_text(text: bytes) -> bytes:
        words = text.lower().split()
        ngrams = zip(
            *(words[start:] for start in range(min(shingle_words, len(words))))
        )
        shingles = map(b" ".join, ngrams)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def fingerprint_batch(batch: TextBatch) -> pa.Array:
        texts = batch.texts.cast(pa.large_binary()).to_pylist()
        return pa.array(np.frombuffer(b"".join(map(fingerprint_text, texts)), np.int64))

    return apply_text_udf(fingerprint_batch, "long")


def build_covering_masks(max_distance: int, fixed_bits: int = 0) -> list[int]:
    """Build a covering family of bit masks, as signed longs.

    For any ``max_distance`` bits outside ``fixed_bits``, at least one mask excludes all of them.

    Each free bit is assigned a non-zero binary vector of length ``max_distance + 1``. The mask for
    vector v contains the bits whose vector has an odd dot product with v. Since ``max_distance``
    vectors cannot span the space, some v is orthogonal to all of them. Every mask contains about
    half of the free bits and all of the fixed bits.
    """
    n_masks = 2 ** (max_distance + 1) - 1
    free_bits = [bit for bit in range(_BITS) if not fixed_bits >> bit & 1]
    vectors = {bit: index % n_masks + 1 for index, bit in enumerate(free_bits)}
    masks = {
        fixed_bits
        | sum(
            1 << bit for bit, vector in vectors.items() if (vector & v).bit_count() % 2
        )
        for v in range(1, n_masks + 1)
    }
    return sorted((mask + 2**63) % 2**64 - 2**63 for mask in masks)


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and the near-duplicate ``component_id`` of each input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Texts are read once and never
    shuffled, and fingerprints are deduplicated before comparison. ``max_bucket_rows`` affects only
    partitioning, not the result.

    Null and empty texts have fingerprint zero and are matched like any other text. Rows that share
    an id are treated as one document. Rows with a null id never match and get a null component.
    """
    if not 0 <= max_distance <= _MAX_HAMMING_DISTANCE or shingle_words < 1:
        raise ValueError(
            f"Expected a distance of 0 to {_MAX_HAMMING_DISTANCE} and a positive shingle"
        )
    fingerprints = checkpoint(
        docs.select("doc_id", simhash_fingerprint(shingle_words).alias("fingerprint"))
    )
    valid_docs = fingerprints.dropna()
    unique_fingerprints = checkpoint(
        valid_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("root"))
    )

    near_edges = (
        _assign_buckets(unique_fingerprints, max_distance, max_bucket_rows)
        .repartition(*_BUCKET_KEY)
        .sortWithinPartitions(*_BUCKET_KEY)
        .select(*_BUCKET_KEY, "fingerprint", "root")
        .mapInArrow(partial(_link_buckets, max_distance), "node long, root long")
    )
    exact_edges = valid_docs.join(unique_fingerprints, "fingerprint").selectExpr(
        "doc_id AS node", "root"
    )
    roots = connected_components(near_edges.union(exact_edges.filter("node > root")))
    return fingerprints.join(roots, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "fingerprint", F.coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Drop near-duplicates, keeping rows with their component's smallest id or a null id unchanged.

    Rows with the same text and id (including null) are also deduplicated, keeping the row whose
    other columns sort first as JSON. Texts are compared only between rows that share an id.
    """
    by_id = simhash_components(docs, shingle_words, max_distance).groupBy("doc_id")
    should_drop = F.expr("any(doc_id > component_id) IS TRUE AS goes")
    id_stats = by_id.agg(should_drop, F.count("*").alias("n"))
    flagged_ids = checkpoint(
        id_stats.filter("goes OR n > 1").selectExpr("doc_id AS id", "goes")
    )

    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    same_id = F.col("doc_id").eqNullSafe(F.col("id"))
    deduplicated_docs = (
        packed.join(
            broadcast_if_small(flagged_ids.filter("NOT goes")), same_id, "left_semi"
        )
        .groupBy("doc_id", F.sha2("text", 256))
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    unique_docs = packed.join(broadcast_if_small(flagged_ids), same_id, "left_anti")
    return unique_docs.select("row.*").union(deduplicated_docs.select("row.*"))


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Assign each distinct fingerprint to one bucket per mask, and split oversized buckets.

    Fingerprints in a bucket differ only in the roughly 32 bits outside its mask, so a second
    covering family over those bits splits it without losing a match. That leaves about 16 free
    bits, which bounds the distinct fingerprints per bucket however many near-duplicates there are.
    """

    def apply_masks(df: DataFrame, masks: Column) -> DataFrame:
        exploded = df.select("fingerprint", "root", F.explode(masks).alias("mask"))
        return exploded.withColumn("bucket", F.expr("fingerprint & mask"))

    masks = build_covering_masks(max_distance)
    refined_masks = [(mask, build_covering_masks(max_distance, mask)) for mask in masks]
    mask_lookup = local_frame(
        fingerprints.sparkSession, refined_masks, "mask long, finer array<long>"
    )

    bucketed = apply_masks(fingerprints, F.lit(masks).cast("array<long>"))
    oversized = (
        bucketed.groupBy(*_BUCKET_KEY).count().filter(F.col("count") > max_bucket_rows)
    )
    to_split = broadcast_if_small(oversized.join(F.broadcast(mask_lookup), "mask"))
    return apply_masks(
        bucketed.join(to_split, _BUCKET_KEY, "left"),
        F.coalesce("finer", F.array("mask")),
    )


def _link_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within each bucket and yield at most one edge per row.

    The input must be sorted by bucket key.
    """
    carryover = np.empty((4, 0), np.int64)
    for batch in batches:
        rows = np.hstack([carryover, [column.to_numpy() for column in batch.columns]])
        masks, buckets, fingerprints, ids = rows
        group_ids = np.cumsum(
            np.r_[True, (masks[1:] != masks[:-1]) | (buckets[1:] != buckets[:-1])]
        )
        n_following = (
            np.searchsorted(group_ids, group_ids, "right")
            - np.arange(len(group_ids))
            - 1
        )
        nodes, node_indices = np.unique(ids, return_inverse=True)

        roots = np.arange(len(nodes))
        left = np.arange(len(group_ids))
        for offset in count(1):
            left = left[n_following[left] >= offset]
            if not len(left):
                break
            differing_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(
                np.uint64
            )
            matches = left[np.bitwise_count(differing_bits) <= max_distance]
            roots = merge_components(
                roots, node_indices[matches], node_indices[matches + offset]
            )

        is_non_root = nodes[roots] < nodes
        yield pa.record_batch(
            {"node": nodes[is_non_root], "root": nodes[roots][is_non_root]}
        )
        carryover = rows[:, group_ids == group_ids[-1]]
