"""Line-level deduplication of cross-document boilerplate, such as menus, licenses and signatures."""

from collections import defaultdict
from collections.abc import Collection, Iterator
from functools import partial
from itertools import compress
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavebook.llm import bloom
from wavebook.llm.columns import join_lookup_table, unique_column_name, sanitized_text
from wavebook.operators.scaling import broadcast_if_small, hint_shuffle_join
from wavebook.workspace import checkpoint

MIN_KEY_CHARS = 20
MIN_DOCUMENTS = 3

_KEEP_AGGREGATES = {"first": F.min, "last": F.max}
_CANDIDATES_SCHEMA = "doc_id long, version long, key binary, places array<long>"
_DOCUMENTS_PER_BATCH = 256


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = MIN_KEY_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    keep: Literal["first", "last"] = "first",
    max_filter_bytes: int = bloom.MAX_FILTER_BYTES,
) -> DataFrame:
    """Remove shared lines from ``text``, and add ``n_lines`` (before removal) and ``n_dropped``.

    A line's key is the line with ASCII whitespace trimmed and ASCII letters lowercased. If a key
    has at least ``min_chars`` code points and appears in at least ``min_documents`` documents, all
    matching lines are removed, except from the matching document with the smallest
    (``keep="first"``) or largest ``doc_id``.

    A first pass populates two Bloom filters with key hashes. Only the candidate lines they flag
    are shuffled, and these are verified by full key, so ``max_filter_bytes`` never affects the
    result.

    Null or empty text counts as one empty line and is left unchanged. A document with every line
    removed is kept with empty text. Rows with the same id count as one document; rows with a null
    id are not deduplicated.
    """
    if min_documents < 2 or min_chars < 1 or keep not in _KEEP_AGGREGATES:
        raise ValueError(
            "Expected two or more documents, a positive length, and first or last"
        )
    # Line numbers are specific to a text, so use a text hash to distinguish rows with the same id.
    doc_keys = {"doc_id": F.col("doc_id").cast("long"), "version": F.xxhash64("text")}
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        *(value.alias(name) for name, value in doc_keys.items()),
        sanitized_text().alias("text")
    )

    hashes = texts.select("text").mapInArrow(
        partial(_hash_keys, min_chars), "hash long"
    )
    duplicate_filter = bloom.build_duplicate_filter(hashes, max_filter_bytes)
    candidates = checkpoint(
        texts.mapInArrow(
            partial(_find_candidate_lines, min_chars, duplicate_filter),
            _CANDIDATES_SCHEMA,
        )
    )

    key_stats = candidates.groupBy("key").agg(
        F.count_distinct("doc_id").alias("n_documents"),
        _KEEP_AGGREGATES[keep]("doc_id").alias("keeper"),
    )
    # Checkpoint to separate the aggregation from the join, so AQE can split skewed line keys.
    repeated_keys = checkpoint(key_stats.filter(F.col("n_documents") >= min_documents))
    temp_col = unique_column_name(docs, "_dropped")
    lines_to_drop = (
        candidates.join(hint_shuffle_join(repeated_keys), "key")
        .filter("doc_id != keeper")
        .groupBy(*doc_keys)
        .agg(F.array_distinct(F.flatten(F.collect_set("places"))).alias(temp_col))
    )

    drop_indices = F.col(temp_col)
    affected_text = F.when(drop_indices.isNotNull(), sanitized_text())
    cleaned_text = F.arrow_udf(_remove_lines, "string")(affected_text, drop_indices)
    columns = {
        "text": F.coalesce(cleaned_text, F.col("text")),
        "n_lines": F.size(F.split(sanitized_text(), "\n")).cast("long"),
        "n_dropped": F.coalesce(F.array_size(drop_indices), F.lit(0)).cast("long"),
    }
    return (
        join_lookup_table(docs, broadcast_if_small(lines_to_drop), doc_keys)
        .withColumns(columns)
        .drop(temp_col)
    )


def _extract_line_keys(text: pa.StringScalar, min_chars: int) -> dict[bytes, list[int]]:
    """Map each line key of at least ``min_chars`` code points to the indices of its lines."""
    indices_by_key = defaultdict(list)
    for index, line in enumerate(text.as_buffer().to_pybytes().lower().split(b"\n")):
        key = line.strip()
        # A UTF-8 code point takes at most four bytes, so only short keys need decoding.
        if len(key) >= 4 * min_chars or len(key.decode()) >= min_chars:
            indices_by_key[key].append(index)
    return indices_by_key


def _compute_hashes(keys: Collection[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def _hash_keys(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = np.concatenate(
            [
                _compute_hashes(_extract_line_keys(text, min_chars))
                for text in batch["text"]
            ]
        )
        yield pa.record_batch(
            {"hash": bloom.cap_occurrences_at_two(hashes).view(np.int64)}
        )


def _find_candidate_lines(
    min_chars: int, twice: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _DOCUMENTS_PER_BATCH):
            chunk = batch.slice(start, _DOCUMENTS_PER_BATCH)
            lines = [
                (row_index, key, line_indices)
                for row_index, text in enumerate(chunk["text"])
                for key, line_indices in _extract_line_keys(text, min_chars).items()
            ]
            is_candidate = bloom.might_contain(
                twice, _compute_hashes([key for _, key, _ in lines])
            )
            if is_candidate.any():
                row_indices, keys, line_indices = map(
                    pa.array, zip(*compress(lines, is_candidate))
                )
                doc_keys = chunk.select(["doc_id", "version"]).take(row_indices)
                yield doc_keys.append_column("key", keys).append_column(
                    "places", line_indices
                )


def _remove_lines(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    def drop_lines(text: str | None, line_indices: list[int] | None) -> str | None:
        if line_indices is None:
            return None
        drop_indices = set(line_indices)
        return "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in drop_indices
        )

    for texts, lines_to_drop in batches:
        for start in range(0, len(texts), _DOCUMENTS_PER_BATCH):
            chunk = slice(start, start + _DOCUMENTS_PER_BATCH)
            yield pa.array(
                map(drop_lines, texts[chunk].tolist(), lines_to_drop[chunk].tolist()),
                pa.string(),
            )
