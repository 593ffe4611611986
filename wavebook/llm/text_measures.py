"""Exact text quality metrics that distinguish prose from low-quality content."""

import string
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wavebook.llm.text_batches import TextBatch, Units, iter_with_overlap

REPEAT_WINDOW = 8

# The odd number nearest to 2^64 divided by the golden ratio, as in multiplicative hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Symbols that are common in markup and spam but rare in prose, and sentence terminators.
SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".?。？।؟"

_SPACE, _SYMBOL, _END, _EXCLAMATION, _CAPITAL, _LETTER, _DIGIT, _OTHER = _KINDS = range(
    8
)


def _classify_char(character: str) -> int:
    char_classes = {
        string.whitespace: _SPACE,
        SYMBOLS: _SYMBOL,
        SENTENCE_ENDS: _END,
        "!": _EXCLAMATION,
    }
    for chars, char_class in char_classes.items():
        if character in chars:
            return char_class
    category = unicodedata.category(character)
    if category == "Lu":
        return _CAPITAL
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _OTHER)


# Code points beyond the Basic Multilingual Plane map to the last entry, which is not a letter.
_CHAR_CLASS_LOOKUP = np.array(
    [_classify_char(chr(code_point)) for code_point in range(1 << 16)], np.uint8
)


class TextMetrics(NamedTuple):
    """Metrics for a batch. Each field holds one count per text."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    n_lines: np.ndarray
    n_distinct_words: np.ndarray
    n_stutters: np.ndarray
    n_letters: np.ndarray
    n_capitals: np.ndarray
    n_sentence_ends: np.ndarray
    n_exclamations: np.ndarray
    n_punctuation: np.ndarray


def measure(batch: TextBatch) -> TextMetrics:
    """Compute metrics over each full text. ``n_stutters`` counts consecutive duplicate words."""
    class_counts = np.zeros((len(_KINDS), len(batch)), np.int64)
    for code_points, text_ids in batch.characters():
        bins = (
            _CHAR_CLASS_LOOKUP.take(code_points, mode="clip") * np.intp(len(batch))
            + text_ids
        )
        class_counts += np.bincount(bins, minlength=class_counts.size).reshape(
            class_counts.shape
        )
    lines, words = batch.lines(), batch.words
    repeats_previous = (words.ids[1:] == words.ids[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    n_lines = batch.count(lines.owners)
    return TextMetrics(
        n_words=batch.count(words.owners),
        word_chars=class_counts.sum(axis=0) - class_counts[_SPACE],
        n_symbols=class_counts[_SYMBOL],
        n_dup_lines=n_lines - batch.count(_text_ids_of_distinct_units(lines)),
        n_repeat_words=batch.count(words.owners[_in_repeated_window(words)]),
        n_lines=n_lines,
        n_distinct_words=batch.count(_text_ids_of_distinct_units(words)),
        n_stutters=batch.count(words.owners[1:][repeats_previous]),
        n_letters=class_counts[_LETTER] + class_counts[_CAPITAL],
        n_capitals=class_counts[_CAPITAL],
        n_sentence_ends=class_counts[_END],
        n_exclamations=class_counts[_EXCLAMATION],
        n_punctuation=class_counts[[_SYMBOL, _END, _EXCLAMATION, _OTHER]].sum(axis=0),
    )


def _text_ids_of_distinct_units(units: Units) -> np.ndarray:
    """Return each text's index, repeated once per distinct unit in that text."""
    pairs = units.owners.astype(np.int64)
    pairs <<= 32
    pairs |= units.ids
    pairs.sort()
    return np.concatenate([units.owners[:1], units.owners[1:][pairs[1:] != pairs[:-1]]])


def _in_repeated_window(words: Units) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in the same text.

    To handle hash collisions, each window with a repeated hash is compared word by word with the
    first window that has that hash.
    """
    candidate_hashes = _find_repeated_hashes(words)
    is_repeated = np.zeros(len(words.ids), bool)
    if not len(candidate_hashes):
        return is_repeated
    windows = np.lib.stride_tricks.sliding_window_view(words.ids, REPEAT_WINDOW)
    first_seen = np.full(len(candidate_hashes), len(words.ids), np.int32)
    collisions = defaultdict(list)
    for starts, hashes in _iter_window_hashes(words):
        hash_indices = np.searchsorted(candidate_hashes, hashes)
        is_candidate = candidate_hashes.take(hash_indices, mode="clip") == hashes
        starts = starts[is_candidate]
        hash_indices = hash_indices[is_candidate]
        np.minimum.at(first_seen, hash_indices, starts)
        first_starts = first_seen[hash_indices]
        is_match = (windows[starts] == windows[first_starts]).all(axis=1)
        is_match &= words.owners[starts] == words.owners[first_starts]
        is_duplicate = is_match & (starts != first_starts)
        is_repeated[starts[is_duplicate]] = is_repeated[first_starts[is_duplicate]] = (
            True
        )
        for start in starts[~is_match]:
            collisions[words.owners[start], windows[start].tobytes()].append(start)
    for starts in collisions.values():
        is_repeated[starts] = len(starts) > 1

    is_covered = is_repeated.copy()
    for offset in range(1, REPEAT_WINDOW):
        is_covered[offset:] |= is_repeated[:-offset]
    return is_covered


def _find_repeated_hashes(words: Units) -> np.ndarray:
    """Return the hashes shared by two or more windows, in ascending order."""
    hashes = np.empty(len(words.ids), np.uint64)
    n_windows = 0
    for _, section_hashes in _iter_window_hashes(words):
        hashes[n_windows : n_windows + len(section_hashes)] = section_hashes
        n_windows += len(section_hashes)
    hashes = hashes[:n_windows]
    hashes.sort()
    is_second_occurrence = hashes[1:] == hashes[:-1]
    is_second_occurrence[1:] &= hashes[2:] != hashes[:-2]
    return hashes[1:][is_second_occurrence]


def _iter_window_hashes(words: Units) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start offsets and hashes of the sliding windows that lie within a single text.

    Each hash combines the text index with the window's word ids.
    """
    overlap, n_seen = REPEAT_WINDOW - 1, 0
    for (word_ids, text_ids), prefix_length in iter_with_overlap(
        words.sections(), overlap
    ):
        hashes = text_ids[:-overlap].astype(np.uint64)
        for offset in range(REPEAT_WINDOW):
            hashes *= _MULTIPLIER
            hashes += word_ids[offset : offset + len(hashes)].view(np.uint32)
        starts = np.flatnonzero(text_ids[:-overlap] == text_ids[overlap:])
        yield (starts + n_seen - prefix_length).astype(np.int32), hashes[starts]
        n_seen += len(word_ids) - prefix_length
