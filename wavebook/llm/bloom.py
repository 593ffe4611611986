"""Memory-efficient detection of candidate duplicate 64-bit hashes using two Bloom filters.

The filters are sharded by hash. One task builds both filters for a shard, so the large filter of
all seen hashes scales with the shard count and stays on the executors. Tasks shuffle hashes rather
than per-task filters, whose total size would grow with the data size times the number of tasks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_WORDS = 1 << 21
MAX_FILTER_BYTES = 128 << 20

# A hash's low bits select a word, and four groups of six high bits select bits within that word.
_BIT_SHIFTS = (40, 46, 52, 58)
_SHARD_SHIFT = 21
_MAX_FILL_RATIO = 0.25


def build_duplicate_filter(
    hashes_df: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> Broadcast:
    """Build and broadcast a Bloom filter of all duplicate values in the ``hash`` column.

    There is one shard per shuffle partition, each sized for about ten million distinct hashes. The
    result is folded to fit its contents and capped at ``max_bytes``, with a minimum of one word per
    shard. A saturated filter gives more false positives but never false negatives.
    """
    spark = hashes_df.sparkSession
    n_shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shard_id = (F.shiftrightunsigned("hash", _SHARD_SHIFT) % n_shards).cast("int")
    build_shard = partial(_build_filter_shard, n_shards, max_bytes // n_shards)
    partitioned_df = hashes_df.repartitionById(n_shards, shard_id)
    filters_by_shard = dict(
        partitioned_df.mapInArrow(build_shard, "shard long, words binary").collect()
    )

    shards = [
        np.frombuffer(filters_by_shard.get(i, bytes(8)), np.uint64)
        for i in range(n_shards)
    ]
    offsets = np.cumsum([0, *map(len, shards)]).astype(np.uint64)
    return spark.sparkContext.broadcast((np.concatenate(shards), offsets))


def might_contain(duplicate_filter: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Test each unsigned hash for membership in a filter from :func:`build_duplicate_filter`."""
    words, offsets = duplicate_filter.value
    shard_ids = _get_shard_ids(hashes, len(offsets) - 1)
    word_indices = offsets[shard_ids] + hashes % (
        offsets[shard_ids + 1] - offsets[shard_ids]
    )
    masks = _get_bit_masks(hashes)
    return words[word_indices] & masks == masks


def cap_occurrences_at_two(hashes: np.ndarray) -> np.ndarray:
    """Keep at most two copies of each hash; further copies add no information and cause skew."""
    values, counts = np.unique(hashes, return_counts=True)
    return np.repeat(values, np.minimum(counts, 2))


def _get_shard_ids(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    return (hashes >> _SHARD_SHIFT) % n_shards


def _get_bit_masks(hashes: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(
        [np.uint64(1) << (hashes >> shift & 63) for shift in _BIT_SHIFTS]
    )


def _build_filter_shard(
    n_shards: int, max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    seen_filter, duplicate_filter = np.zeros((2, SHARD_WORDS), np.uint64)
    shard_id = None
    for batch in batches:
        hashes, counts = np.unique(
            batch["hash"].to_numpy().view(np.uint64), return_counts=True
        )
        word_indices = hashes % SHARD_WORDS
        masks = _get_bit_masks(hashes)
        maybe_duplicate = (counts > 1) | (seen_filter[word_indices] & masks == masks)
        np.bitwise_or.at(
            duplicate_filter, word_indices[maybe_duplicate], masks[maybe_duplicate]
        )
        np.bitwise_or.at(seen_filter, word_indices, masks)
        shard_id = int(_get_shard_ids(hashes[0], n_shards))
    if shard_id is not None:
        yield pa.record_batch(
            {
                "shard": [shard_id],
                "words": [_fold_filter(duplicate_filter, max_bytes).tobytes()],
            }
        )


def _fold_filter(words: np.ndarray, max_bytes: int) -> np.ndarray:
    """Shrink a filter by ORing its halves while it exceeds ``max_bytes`` or would stay sparse."""
    while len(words) > 1:
        folded = np.bitwise_or(*np.split(words, 2))
        if (
            words.nbytes <= max_bytes
            and np.bitwise_count(folded).mean() > 64 * _MAX_FILL_RATIO
        ):
            break
        words = folded
    return words
