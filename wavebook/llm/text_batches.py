"""Batches of whole texts as flat arrays of characters, words and lines, for use in Spark tasks."""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from wavebook.llm.columns import sanitized_text

MAX_BATCH_ROWS = 4096
BATCH_BYTES = 256 << 10

# Texts larger than a batch are processed in sections of this many bytes or words.
SECTION_SIZE = 256 << 10

LONG_TEXT_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


class Units(NamedTuple):
    """The tokens (characters, words or lines) of a batch, in order, as parallel arrays.

    ``ids`` holds token ids, shared by equal tokens. ``owners`` holds each token's text index.
    """

    ids: np.ndarray
    owners: np.ndarray

    def cut(self, start: int, stop: int | None = None) -> "Units":
        """Return the units in the slice ``[start:stop]``."""
        return Units(self.ids[start:stop], self.owners[start:stop])

    def sections(self) -> Iterator["Units"]:
        """Yield consecutive slices of at most ``SECTION_SIZE`` units."""
        return (
            self.cut(i, i + SECTION_SIZE) for i in range(0, len(self.ids), SECTION_SIZE)
        )


class TextBatch:
    """A batch of non-null texts. Words are delimited by ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        self.texts = texts

    def __len__(self) -> int:
        return len(self.texts)

    def count(self, text_ids: np.ndarray) -> np.ndarray:
        """Count the occurrences of each text index in ``text_ids``, which must be ascending."""
        return np.diff(
            np.searchsorted(text_ids, np.arange(len(self) + 1, dtype=text_ids.dtype))
        )

    def characters(self) -> Iterator[Units]:
        """Yield the code points, one section at a time."""
        for section in self._sections(rb"[\x80-\xbf]*"):
            code_points = np.frombuffer(
                "".join(section.to_pylist()).encode("utf-32-le"), np.uint32
            )
            yield Units(code_points, self._owners(pc.utf8_length(section).to_numpy()))

    @property
    def words(self) -> Units:
        """The words, encoded as indices into ``vocabulary``."""
        return self._numbered_words[0]

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words of the batch."""
        return self._numbered_words[1]

    def lines(self) -> Units:
        """Return the non-blank lines, dictionary-encoded."""
        return self._numbered(
            pc.split_pattern(part, "\n") for part in self._sections(rb".*")
        )[0]

    @cached_property
    def _numbered_words(self) -> tuple[Units, pa.Array]:
        return self._numbered(map(pc.ascii_split_whitespace, self._sections(rb"\S*")))

    def _sections(self, no_split_pattern: bytes) -> Iterator[pa.Array]:
        """Yield the texts clipped to consecutive byte ranges of the underlying buffer.

        Each range is extended so that it never ends inside a match of ``no_split_pattern``.
        """
        texts = self.texts.cast(pa.large_string())
        _, offset_buffer, data = texts.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][
            : len(texts) + 1
        ]
        start, end = offsets[0], offsets[-1]
        while start < end:
            stop = (
                re.compile(no_split_pattern)
                .match(data, min(start + SECTION_SIZE, end), end)
                .end()
            )
            clipped_offsets = pa.py_buffer(np.clip(offsets, start, stop))
            yield pa.LargeStringArray.from_buffers(len(texts), clipped_offsets, data)
            start = stop

    def _numbered(self, sections: Iterable[pa.ListArray]) -> tuple[Units, pa.Array]:
        encoded, counts = [], np.zeros(len(self), np.int64)
        for token_lists in sections:
            tokens = token_lists.flatten()
            is_nonblank = pc.not_equal(pc.ascii_trim_whitespace(tokens), "")
            encoded.append(tokens.filter(is_nonblank).dictionary_encode())
            counts += self.count(
                pc.list_parent_indices(token_lists).filter(is_nonblank).to_numpy()
            )
        if not counts.any():
            return Units(np.zeros(0, np.int32), self._owners(counts)), self.texts[:0]
        encoded = pa.chunked_array(encoded).unify_dictionaries().chunks
        ids = np.concatenate([chunk.indices for chunk in encoded])
        return Units(ids, self._owners(counts)), encoded[-1].dictionary

    def _owners(self, counts: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.arange(len(self), dtype=np.min_scalar_type(len(self))), counts
        )


def iter_with_overlap(
    sections: Iterable[Units], overlap: int
) -> Iterator[tuple[Units, int]]:
    """Yield each section prefixed with up to ``overlap`` preceding units, and the prefix length."""
    prefix = None
    for section in sections:
        extended = (
            section
            if prefix is None
            else Units(*map(np.concatenate, zip(prefix, section)))
        )
        yield extended, len(extended.ids) - len(section.ids)
        prefix = extended.cut(-overlap)


def tune_for_long_texts(spark: SparkSession) -> None:
    """Limit the Arrow batches that Spark sends to Python workers to a few megabytes.

    Each batch is buffered off-heap in the JVM and again in the worker. The setting does not affect
    results, and a user-configured value is preserved.
    """
    for name, value in LONG_TEXT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def split_by_size(values: pa.Array, sizes: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of total size at most ``limit``; larger values are yielded alone."""
    offsets = np.concatenate([[0], np.cumsum(sizes.fill_null(0).to_numpy())])
    start = 0
    while start < len(values):
        n_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1 - start
        )
        length = min(max(n_within_limit, 1), MAX_BATCH_ROWS)
        yield values.slice(start, length)
        start += length


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[TextBatch]:
    """Yield texts in order, in batches of at most ``batch_bytes`` or a single oversized text."""
    return map(TextBatch, split_by_size(texts, pc.binary_length(texts), batch_bytes))


def apply_text_udf(
    batch_fn: Callable[[TextBatch], pa.Array],
    return_type: DataType | str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``batch_fn`` to whole ``text`` values as an Arrow UDF, treating nulls as empty strings.

    Working memory scales with ``batch_bytes``, or is a small multiple of the longest text,
    regardless of Spark's batch size.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(batch_fn, iter_text_batches(texts, batch_bytes))
        # The Python worker is reused across tasks and would otherwise hold peak memory while idle.
        pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so the optimizer does not re-evaluate the UDF to filter on its result.
    return F.arrow_udf(run, return_type).asNondeterministic()(sanitized_text())


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a single struct array."""
    return pa.record_batch(fields).to_struct_array()
