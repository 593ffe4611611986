"""BPE merging. The lowest-ranked adjacent pair is merged first, with ties broken left to right."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

MAX_SHORT_WORD_BYTES = 64


class Merges(NamedTuple):
    """BPE merge table: token id pairs in rank order and the merged token id for each."""

    pairs: pd.Index
    results: np.ndarray

    @staticmethod
    def key(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
        return left << 32 | right

    @property
    def no_rank(self) -> int:
        """Sentinel rank for unmergeable pairs, greater than any valid rank."""
        return len(self.results)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self.pairs.get_indexer(self.key(left.astype(np.int64), right).ravel())
        return (
            np.where(indices < 0, self.no_rank, indices)
            .astype(np.int32)
            .reshape(left.shape)
        )


def merge_words(words: pa.ListArray, merges: Merges) -> pa.ListArray:
    """Apply BPE merges to each word, given as a non-empty list of single-byte token ids."""
    offsets = words.offsets.to_numpy()
    byte_ids = words.values.to_numpy()
    starts, lengths = offsets[:-1], np.diff(offsets)
    # Write each word's tokens at its original byte offset; unused slots stay -1.
    tokens = np.full(len(byte_ids), -1, np.int32)
    n_tokens = np.zeros(len(words), np.int32)

    for rows, merged_ids in _merge_short_words(byte_ids, starts, lengths, merges):
        tokens[starts[rows, None] + np.arange(merged_ids.shape[1])] = merged_ids
        n_tokens[rows] = merged_ids.shape[1]
    for row in np.flatnonzero(lengths > MAX_SHORT_WORD_BYTES):
        merged_ids = _merge_long_word(
            byte_ids[offsets[row] : offsets[row + 1]].tolist(), merges
        )
        tokens[starts[row] : starts[row] + len(merged_ids)] = merged_ids
        n_tokens[row] = len(merged_ids)
    token_offsets = np.concatenate([[0], np.cumsum(n_tokens)]).astype(np.int32)
    return pa.ListArray.from_arrays(token_offsets, tokens[tokens >= 0])


def _merge_short_words(
    byte_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, merges: Merges
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and token ids of short words as they become fully merged.

    Each word has a row of tokens and a contiguous row of adjacent-pair ranks. Each iteration merges
    the lowest-ranked pair in every row and recomputes the two neighbouring ranks. This shortens
    the rows by one token, so words of the next shorter length can be appended while all rows keep
    the same width.
    """
    max_width = int(lengths[lengths <= MAX_SHORT_WORD_BYTES].max(initial=1))
    rows = np.empty(0, np.intp)
    tokens = np.empty((0, max_width), np.int32)
    ranks = np.empty((0, max_width - 1), np.int32)
    for width in range(max_width, 0, -1):
        new_rows = np.flatnonzero(lengths == width)
        unmerged = byte_ids[starts[new_rows, None] + np.arange(width)]
        rows = np.concatenate([rows, new_rows])
        tokens = np.vstack([tokens, unmerged])
        ranks = np.vstack([ranks, merges.ranks(unmerged[:, :-1], unmerged[:, 1:])])

        done = ranks.min(axis=1, initial=merges.no_rank) == merges.no_rank
        yield rows[done], tokens[done]
        if width > 1:
            rows = rows[~done]
            tokens, ranks = _merge_best_pair(tokens[~done], ranks[~done], merges)


def _merge_best_pair(
    tokens: np.ndarray, ranks: np.ndarray, merges: Merges
) -> tuple[np.ndarray, np.ndarray]:
    n_words, n_pairs = ranks.shape
    rows = np.arange(n_words)
    best_pair = ranks.argmin(axis=1)
    tokens[rows, best_pair] = merges.results[ranks[rows, best_pair]]
    tokens = np.where(
        np.arange(n_pairs) <= best_pair[:, None], tokens[:, :-1], tokens[:, 1:]
    )
    ranks = np.where(
        np.arange(n_pairs - 1) < best_pair[:, None], ranks[:, :-1], ranks[:, 1:]
    )
    for neighbour in (best_pair - 1, best_pair):
        in_bounds = (neighbour >= 0) & (neighbour < n_pairs - 1)
        row, pair = rows[in_bounds], neighbour[in_bounds]
        ranks[row, pair] = merges.ranks(tokens[row, pair], tokens[row, pair + 1])
    return tokens, ranks


def _merge_long_word(tokens: list[int | None], merges: Merges) -> list[int]:
    """Apply BPE merges using a heap, since repeated scans would be quadratic in word length."""
    end = len(tokens)
    prev_index = list(range(-1, end))
    next_index = list(range(1, end + 1))

    def get_pair_rank(left: int) -> int:
        if left < 0 or tokens[left] is None or next_index[left] == end:
            return merges.no_rank
        key = merges.key(tokens[left], tokens[next_index[left]])
        return merges.pairs.get_loc(key) if key in merges.pairs else merges.no_rank

    heap = [(get_pair_rank(left), left) for left in range(end)]
    heapq.heapify(heap)
    while heap[0][0] != merges.no_rank:
        rank, left = heapq.heappop(heap)
        if rank == get_pair_rank(left):
            right = next_index[left]
            tokens[left], tokens[right] = int(merges.results[rank]), None
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for neighbour in (prev_index[left], left):
                heapq.heappush(heap, (get_pair_rank(neighbour), neighbour))
    return [token for token in tokens if token is not None]
