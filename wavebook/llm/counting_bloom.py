"""A Bloom filter of duplicate hashes, built and probed using only built-in Spark functions.

The first pass adds every hash to a counting Bloom filter. Each block packs fifteen 4-bit counters
into a long, so Spark can aggregate it with a sum. The counting filter stays on the executors.
Counters that reach two become the set bits of a standard Bloom filter, which is folded to a size
that fits its contents and broadcast, in pages of words, for the second pass.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavebook.llm.columns import join_lookup_table, unique_column_name
from wavebook.workspace import checkpoint

# 48 MB, enough for 25 million duplicated values.
MAX_FILTER_WORDS = 6 << 20

# Each broadcast row has about 100 bytes of overhead, so pack many words into one row.
_PAGE_WORDS = 64
_PROBES = 3
_COUNTERS_PER_PROBE = 5
_COUNTER_BITS = 4
_BLOCKS_PER_ROW = 4
# Selects the least significant bit of every counter.
_COUNTER_LOW_BITS_MASK = sum(
    1 << _COUNTER_BITS * counter for counter in range(_PROBES * _COUNTERS_PER_PROBE)
)


def split_duplicate_candidates(
    df: DataFrame, key: Column, max_words: int = MAX_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` is definitely unique and duplicate candidates.

    Neither output is shuffled. At most ``max_words`` longs are broadcast, each enough for four
    duplicated values. A saturated filter yields more false positives but never false negatives.
    """
    if max_words < 1:
        raise ValueError("Expected a filter of at least one word")
    hash_col = unique_column_name(df, "_hash")
    words_col = unique_column_name(df, "_twice")
    hashed = df.withColumn(hash_col, F.xxhash64(key))
    block = F.pmod(F.col(hash_col), F.lit(_BLOCKS_PER_ROW * df.count() + 1))
    increments = _counter_increments(F.col(hash_col))
    duplicate_blocks = checkpoint(
        _find_duplicate_counters(
            hashed.select(block.alias("block"), increments.alias("ones"))
        )
    )

    # Each counter is reduced to one bit, so a word can hold _COUNTER_BITS interleaved blocks.
    n_words = min(duplicate_blocks.count() // _COUNTER_BITS + 1, max_words)

    def get_word_index(block: Column) -> Column:
        return _integer_divide(block, _COUNTER_BITS) % n_words

    def shift_into_word(bits: Column, block: Column) -> Column:
        return _shift_left(bits, block % _COUNTER_BITS)

    words = duplicate_blocks.groupBy(get_word_index(F.col("block")).alias("word")).agg(
        F.bit_or(shift_into_word(F.col("bits"), F.col("block"))).alias("bits")
    )
    pages = F.broadcast(_group_into_pages(words).toDF("page", words_col))
    probed = join_lookup_table(
        hashed, pages, {"page": _integer_divide(get_word_index(block), _PAGE_WORDS)}
    )
    filter_word = F.get(words_col, (get_word_index(block) % _PAGE_WORDS).cast("int"))
    probe_mask = shift_into_word(increments, block)
    is_candidate = filter_word.bitwiseAND(probe_mask).eqNullSafe(probe_mask)
    return probed.filter(~is_candidate).drop(hash_col, words_col), probed.filter(
        is_candidate
    ).drop(hash_col, words_col)


def _group_into_pages(words: DataFrame) -> DataFrame:
    """Return one row per non-empty page, with a dense array of its words."""
    pages = words.groupBy(
        _integer_divide(F.col("word"), _PAGE_WORDS).alias("page")
    ).agg(
        F.expr(
            f"map_from_entries(array_agg(struct(int(word % {_PAGE_WORDS}), bits))) AS filled"
        )
    )
    dense_words_expr = (
        f"transform(sequence(0, {_PAGE_WORDS - 1}), place -> nvl(filled[place], 0))"
    )
    return pages.selectExpr("page", dense_words_expr)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _shift_left(bits: Column, shift: Column) -> Column:
    return F.call_function("shiftleft", bits.cast("long"), shift.cast("int"))


def _counter_increments(hash_value: Column) -> Column:
    """Return a block in which each counter selected by the hash is set to one."""

    def get_probe_increment(probe: int) -> Column:
        offset = F.pmod(
            F.xxhash64(hash_value, F.lit(probe)), F.lit(_COUNTERS_PER_PROBE)
        )
        return _shift_left(
            F.lit(1), (probe * _COUNTERS_PER_PROBE + offset) * _COUNTER_BITS
        )

    return reduce(
        lambda left, right: left.bitwiseOR(right),
        map(get_probe_increment, range(_PROBES)),
    )


def _find_duplicate_counters(increments: DataFrame) -> DataFrame:
    """Return each ``block`` with a ``bits`` mask of its counters that exceed one.

    Blocks with too few set bits to match every probe are dropped. If a block has so many entries
    that a counter may have overflowed, every counter that was incremented is flagged.
    """
    blocks = increments.groupBy("block").agg(
        F.count("*").alias("n"),
        F.bit_or("ones").alias("used"),
        F.try_sum("ones").alias("counts"),
    )
    above_one_expr = " | ".join(
        f"shiftright(counts, {bit})" for bit in range(1, _COUNTER_BITS)
    )
    bits_expr = f"if(n < {1 << _COUNTER_BITS}, ({above_one_expr}) & {_COUNTER_LOW_BITS_MASK}, used)"
    return blocks.selectExpr("block", f"{bits_expr} AS bits").filter(
        f"bit_count(bits) >= {_PROBES}"
    )
