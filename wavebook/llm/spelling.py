"""Group rare spelling variants under their most frequent form.

Pairs at edit distance 1 are found using asymmetric signatures (Qin et al., "Efficient Exact Edit
Similarity Query Processing with the Asymmetric Signature Scheme", 2011). The shorter word of a pair
is split into two disjoint chunks, and the other into all its positional q-grams. A single edit
changes at most one chunk and shifts the other by at most one position, so an equi-join finds every
pair. The candidates are then verified.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavebook.llm.columns import ascii_lower, join_lookup_table, sanitized_text
from wavebook.workspace import checkpoint, drop_size_estimates

# Java regex character class for ASCII letters and the upper block of Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 5
MIN_COUNT = 3
DOMINANCE_RATIO = 2
MAX_BUCKET_ROWS = 256

_PIECE_CHARS = 1 << 16
_SHORT_WORD_CHARS = 64


def extract_word_occurrences(docs: DataFrame, letters: str = LETTERS) -> DataFrame:
    """Tokenize texts into one (``doc_id``, ``word``) row per maximal run of letters.

    ASCII letters are lowercased. Null and empty texts produce no rows, and duplicate input rows are
    not removed. Long texts are first split at word boundaries to avoid materializing all their
    words at once.
    """
    segment_pattern = F.lit(rf"(?s).{{1,{_PIECE_CHARS}}}+{letters}*+")
    segments = F.explode(
        F.regexp_extract_all(sanitized_text(), segment_pattern, 0)
    ).alias("piece")
    words = F.regexp_extract_all(ascii_lower(F.col("piece")), F.lit(f"{letters}++"), 0)
    return docs.select("doc_id", segments).select(
        "doc_id", F.explode(words).alias("word")
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance_ratio: int = DOMINANCE_RATIO,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Map each word to its canonical spelling.

    Returns one row per ``word`` with at least ``min_length`` code points and ``min_count``
    occurrences. ``n`` is its frequency and ``n_near`` is its number of neighbours: words that
    differ by one inserted, deleted or substituted code point. ``form`` and ``form_n`` are the most
    frequent neighbour and its frequency, or both null unless that frequency is at least
    ``dominance_ratio`` times ``n``. ``root`` is the end of the ``form`` chain, or the word itself.

    Frequency ties are broken by code point order. Null words and all other columns are ignored.
    ``max_bucket_rows`` affects only partitioning, not the result.
    """
    if min_length < 1 or dominance_ratio < 2:
        raise ValueError("Expected a positive length and a dominance of two or more")
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    words = checkpoint(
        counts.filter((F.length("word") >= min_length) & (F.col("n") >= min_count))
    )

    both_directions = (
        "stack(2, word, other, other_n, other, word, n) AS (word, form, form_n)"
    )
    neighbours = (
        find_one_edit_pairs(words, max_bucket_rows)
        .selectExpr(both_directions)
        .groupBy("word")
    )
    most_frequent = F.expr("min(struct(-form_n, form, form_n)) AS best")
    word_stats = words.join(
        neighbours.agg(F.count("*").alias("n_near"), most_frequent), "word", "left"
    )
    dominant_form = F.when(
        F.col("best.form_n") >= dominance_ratio * F.col("n"), F.col("best")
    )
    forms = checkpoint(
        word_stats.withColumn("best", dominant_form).selectExpr(
            "word", "best.form", "n", "nvl(n_near, 0) AS n_near", "best.form_n"
        )
    )
    return forms.join(_resolve_roots(forms), "word", "left").selectExpr(
        "word", "form", "nvl(root, word) AS root", "n", "n_near", "form_n"
    )


def find_one_edit_pairs(
    words: DataFrame, max_bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return each word pair at edit distance 1 once, as ``word``, ``n``, ``other``, ``other_n``.

    Words in oversized buckets are not compared directly. Removing the shared chunk preserves an
    edit distance of 1, so the remainders are chunked again until the bucket is small enough or one
    code point is left. The number of candidates therefore scales with the vocabulary and alphabet
    sizes rather than quadratically.
    """
    # Each word emits chunks, plus q-grams to match words of equal length and one character shorter.
    roles = "stack(3, true, 0, false, 0, false, 1) AS (is_chunk, surplus)"
    pending = words.selectExpr("word", "n", "word AS rest", "0L AS bucket", roles)
    final_buckets = []
    while not final_buckets or not pending.isEmpty():
        signatures = _explode_signatures(pending)
        candidate_buckets = (
            signatures.groupBy("bucket")
            .agg(
                F.expr("count(*) n_rows"),
                F.expr("max(if(is_chunk, length(rest), NULL)) n_left"),
            )
            .filter("n_left IS NOT NULL AND n_rows > 2")
            .selectExpr(
                "bucket", f"n_left > 1 AND n_rows > {max_bucket_rows} AS is_crowded"
            )
        )
        flagged = join_lookup_table(
            signatures, candidate_buckets, {"bucket": F.col("bucket")}
        )
        flagged = checkpoint(flagged.filter("is_crowded IS NOT NULL"))
        final_buckets.append(flagged.filter("NOT is_crowded"))
        pending = flagged.filter("is_crowded")

    buckets = reduce(DataFrame.union, final_buckets)
    chunks = buckets.filter("is_chunk").select("bucket", "word", "n")
    qgrams = buckets.filter("NOT is_chunk").selectExpr(
        "bucket", "surplus", "word other", "n other_n"
    )
    return (
        chunks.join(qgrams, "bucket")
        .filter(f"(surplus = 1 OR word < other) AND {_one_edit_apart_sql()}")
        .select("word", "n", "other", "other_n")
        .distinct()
    )


def _one_edit_apart_sql() -> str:
    """Build a SQL predicate that checks whether ``word`` and ``other`` are at edit distance 1.

    Assumes ``other`` differs from ``word`` and is at least as long. Spark's ``levenshtein`` takes
    quadratic time even with a threshold, so for long words this finds the common prefix by binary
    search and compares the suffixes after the first mismatch.
    """
    step = "shiftleft(1, bit)"
    binary_search = f"""aggregate(
        sequence(int(log2(length(word))), 0, -1), 0,
        (same, bit) -> if(
            substr(word, same + 1, {step}) = substr(other, same + 1, {step}), same + {step}, same
        ),
        same -> substr(word, same + 2 - surplus) = substr(other, same + 2)
    )"""
    return f"if(length(word) <= {_SHORT_WORD_CHARS}, levenshtein(word, other, 1) = 1, {binary_search})"


def _explode_signatures(entries: DataFrame) -> DataFrame:
    """Emit one bucketed row per chunk or q-gram of ``rest``, removing that substring from ``rest``.

    A q-gram matches a chunk that starts at the same position or, if the q-gram's word is longer,
    one position earlier. Every chunk therefore shares its bucket with one q-gram of its own word,
    so a bucket needs at least three rows to contain a candidate pair.
    """
    halves = "stack(2, 0, half, half, size - half) AS (start, width)"
    positions = "if(is_chunk, array(start), sequence(0, size + surplus - width))"
    return (
        entries.selectExpr(
            "*", "length(rest) - surplus AS size", "int(size DIV 2) AS half"
        )
        .selectExpr("*", halves)
        .selectExpr("*", f"explode({positions}) AS place")
        .filter("place - start BETWEEN 0 AND surplus")
        .selectExpr(
            "word",
            "n",
            "left(rest, place) || substr(rest, place + width + 1) AS rest",
            "xxhash64(bucket, size, start, width, substr(rest, place + 1, width)) AS bucket",
            "is_chunk",
            "surplus",
        )
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form, using pointer jumping.

    Few iterations are needed: frequencies at least double at each hop of a chain, and each
    iteration doubles the number of hops covered.
    """
    pointers = forms.filter("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS moved"
    )
    while not pointers.filter("moved").isEmpty():
        next_hops = pointers.selectExpr("word AS via", "root AS beyond")
        updated = join_lookup_table(
            pointers, next_hops, {"via": F.col("root")}
        ).selectExpr("word", "nvl(beyond, root) AS root", "beyond IS NOT NULL AS moved")
        pointers = drop_size_estimates(checkpoint(updated))
    return pointers.drop("moved")
