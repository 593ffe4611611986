"""Distinguish fragments left by line deduplication from documents that only lost boilerplate.

When three documents are duplicates or near duplicates, each long line they share is kept in only
one of them. The others retain just their short or modified lines and no longer match any document,
so a later near-duplicate pass would miss them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavebook.llm.line_dedup import MIN_KEY_CHARS
from wavebook.llm.quality_rules import MIN_WORDS

MIN_RETAINED_FRACTION = 0.5


def is_remnant(
    original_text: Column,
    deduplicated_text: Column,
    min_retained_fraction: float = MIN_RETAINED_FRACTION,
    min_words: int = MIN_WORDS,
    min_line_chars: int = MIN_KEY_CHARS,
) -> Column:
    """Return whether line deduplication reduced a text to a fragment.

    True if the text lost lines and retains less than ``min_retained_fraction`` of its bytes, fewer
    than ``min_words`` words, or only lines too short to be deduplicated. False for unchanged or
    null texts.
    """
    bytes_before = F.octet_length(original_text)
    bytes_after = F.octet_length(deduplicated_text)
    has_min_words = deduplicated_text.rlike(rf"\A(?:\s*+\S++){{{min_words}}}+")
    has_long_line = deduplicated_text.rlike(
        rf"(?=\S)[^\n]{{{min_line_chars - 1}}}+[^\S\n]*+\S"
    )
    has_enough_content = (
        (bytes_after >= min_retained_fraction * bytes_before)
        & has_min_words
        & has_long_line
    )
    return ((bytes_after < bytes_before) & ~has_enough_content).eqNullSafe(True)
