"""Tests for weighted interleaving of sources."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.support import assert_extra_columns_preserved, add_extra_columns
from wavebook.llm import mixing
from wavebook.llm.mixing import mix_sources, schedule_mixture
from wavebook.session import local_frame


def create_corpus_df(spark, sizes, extra_rows=()):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [*enumerate(sources), *extra_rows]
    return local_frame(spark, rows, "doc_id long, source string").repartition(3)


def collect_kept_rows(schedule):
    return sorted(
        (row for row in schedule.collect() if row.kept), key=lambda row: row.position
    )


def normalize_weights(weights):
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items()
    }
    return {
        source: weight / sum(exact_weights.values())
        for source, weight in exact_weights.items()
    }


def reference_schedule(weights, n_blocks):
    """Return each slot's source in earliest-deadline-first order until a source is exhausted."""
    rates = normalize_weights(weights)
    order = []
    scheduled = Counter()
    windows = {
        source: (math.ceil(1 / rate), source, 0) for source, rate in rates.items()
    }
    while True:
        _, source, _ = min(
            window for window in windows.values() if window[2] <= len(order)
        )
        if scheduled[source] == n_blocks[source]:
            return order
        order.append(source)
        scheduled[source] += 1
        block, rate = scheduled[source], rates[source]
        windows[source] = (
            math.ceil((block + 1) / rate),
            source,
            math.floor(block / rate),
        )


@pytest.mark.parametrize("block_rows", [1, 3])
def test_every_prefix_is_within_one_block_of_target_weights(spark, block_rows):
    # Sorting by deadline alone would put the highest-weight source several blocks over its target.
    weights = {"hot": 9, "a": 1, "b": 1, "c": 1, "d": 1, "e": 1, "f": 1, "g": 2}
    sizes = dict.fromkeys(weights, 40) | {"hot": 400}
    rows = collect_kept_rows(
        schedule_mixture(create_corpus_df(spark, sizes), weights, block_rows)
    )
    assert [row.position for row in rows] == list(range(len(rows)))
    assert all(row.release <= row.slot < row.deadline for row in rows)

    order = [row.source for row in rows[::block_rows]]
    assert order == reference_schedule(
        weights, {s: size // block_rows for s, size in sizes.items()}
    )
    for length in range(len(order) + 1):
        scheduled = Counter(order[:length])
        assert all(
            abs(scheduled[s] - Fraction(length * w, 17)) < 1 for s, w in weights.items()
        )


SKEWED_SIZES = dict(
    zip("abcdefg", [80_001, 35_003, 17_011, 9_973, 4_999, 2_003, 1_010])
)


@pytest.mark.parametrize(
    ("weights", "sizes"),
    [
        ({"a": 0.99999, "b": 0.00001}, {"a": 100_000, "b": 100}),
        ({"a": 0.7, "b": 0.3, "c": 1e-6}, {"a": 7000, "b": 4000, "c": 100}),
        (None, SKEWED_SIZES),
    ],
    ids=["two", "three", "default"],
)
def test_schedule_matches_reference_for_skewed_weights(spark, weights, sizes):
    docs = local_frame(spark, [*sizes.items()], "source string, n int").selectExpr(
        "explode(sequence(1, n)) AS doc_id", "source"
    )
    schedule = schedule_mixture(docs, weights).toPandas()
    rates = normalize_weights(
        weights or {source: math.sqrt(size) for source, size in sizes.items()}
    )
    assert dict(zip(schedule.source, schedule.target_weight)) == pytest.approx(
        rates, rel=1e-12
    )

    order = list(schedule[schedule.kept].sort_values("position").source)
    scheduled = Counter()
    assert order == reference_schedule(rates, sizes)
    # A source's deficit peaks just before it is scheduled, and its surplus peaks just after.
    for slot, source in enumerate(order):
        assert slot * rates[source] - 1 < scheduled[source] < (slot + 1) * rates[source]
        scheduled[source] += 1
    assert all(
        abs(scheduled[source] - len(order) * rate) < 1 for source, rate in rates.items()
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_schedule_matches_reference_when_windows_span_many_ranges(
    spark, monkeypatch, seed
):
    monkeypatch.setattr(mixing, "RANGE_SLOTS", 0)
    rng = random.Random(seed)
    weights = {
        f"s{n:02}": rng.choice([1, 2, 3, 7, 40, 300, 301]) for n in range(6 * seed)
    }
    sizes = {source: 3 * weight for source, weight in weights.items()}
    rows = collect_kept_rows(
        schedule_mixture(create_corpus_df(spark, sizes), weights, max_shortfall=0)
    )
    assert [row.source for row in rows] == reference_schedule(weights, sizes)


def test_source_with_negligible_weight_is_not_scheduled(spark):
    rows = collect_kept_rows(
        schedule_mixture(
            create_corpus_df(spark, {"a": 5, "b": 5}), {"a": 1 / 3, "b": 1e-300}
        )
    )
    assert [row.source for row in rows] == ["a"] * 5


def test_default_weights_use_sqrt_of_size_and_tiny_source_does_not_truncate_mixture(
    spark,
):
    schedule = schedule_mixture(
        create_corpus_df(spark, {"hot": 3600, "small": 1521, None: 1})
    )
    rows = collect_kept_rows(schedule)
    weights = {row.source: row.target_weight for row in rows}
    assert weights == {"hot": 0.6, "small": 0.39, None: 0.01}
    counts = Counter(row.source for row in rows)
    assert (counts["small"], counts[None]) == (1521, 1) and abs(
        counts["hot"] - 2340
    ) <= 1


def test_mix_sources_preserves_columns_and_follows_schedule(spark, either_join):
    docs = create_corpus_df(
        spark, {"a": 3, None: 2, "unlisted": 2}, [(0, "a"), (None, "a")]
    )
    docs = add_extra_columns(docs, "position", "kept", "share")
    schedule = schedule_mixture(docs, {"a": 0.2, None: 0.1, "absent": 0.7})
    assert schedule.count() == 8
    expected = [row.doc_id for row in collect_kept_rows(schedule)]
    assert set(expected) == {0, 1, 2, 3, 4, None}
    expected.insert(expected.index(0), 0)

    mixed = mix_sources(docs, schedule)
    assert mixed.columns == docs.columns
    assert [row.doc_id for row in mixed.collect()] == expected
    assert_extra_columns_preserved(mixed, "position", "kept", "share")


def test_size_based_weights_hold_for_long_and_short_documents(spark):
    rows = [(n, "books", 20 + n % 120) for n in range(300)]
    rows += [(n, "posts", [None, -4, 0, 2, 9][n % 5]) for n in range(300, 3300)]
    docs = local_frame(
        spark, [*rows, (0, "books", 3)], "doc_id long, source string, size long"
    )
    sizes = {doc_id: max(size or 0, 1) for doc_id, _, size in rows}
    weights = {"books": 0.25, "posts": 0.75}
    block_size = 100
    mixed = collect_kept_rows(
        schedule_mixture(docs, weights, block_size, size=F.col("size"))
    )
    assert (
        len({row.position for row in mixed})
        == len({row.doc_id for row in mixed})
        == len(mixed)
    )
    assert sum(row.source == "posts" for row in mixed) == 3000

    for source, weight in weights.items():
        source_rows = [
            (row.slot, sizes[row.doc_id]) for row in mixed if row.source == source
        ]
        max_size = max(size for _, size in source_rows)
        for n_slots in range(mixed[-1].slot + 2):
            deviation = (
                sum(size for slot, size in source_rows if slot < n_slots)
                - weight * n_slots * block_size
            )
            assert -block_size < deviation < block_size + max_size


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="not negative"):
        schedule_mixture(create_corpus_df(spark, {"a": 1}), {"a": -1})


def test_thousands_of_low_weight_sources_stay_within_one_block_of_target(
    spark, either_join
):
    sizes = {"hot": 9000, None: 400} | {f"site {n}": 2 + n % 3 for n in range(6000)}
    rows = schedule_mixture(create_corpus_df(spark, sizes)).collect()
    kept_rows = [row for row in rows if row.kept]
    assert len(rows) == sum(sizes.values()) and len(
        {row.slot for row in kept_rows}
    ) == len(kept_rows)
    assert all(
        row.slot is None and row.position is None for row in rows if not row.kept
    )
    for row in kept_rows:
        assert row.release <= row.slot < row.deadline
        assert row.slot * row.target_weight < row.block + 1
        assert row.block < (row.slot + 1) * row.target_weight

    weights = {row.source: row.target_weight for row in rows}
    total = sum(map(math.sqrt, sizes.values()))
    assert sum(weights.values()) == pytest.approx(1)
    assert weights == pytest.approx(
        {s: math.sqrt(n) / total for s, n in sizes.items()}, rel=1e-9
    )
    positions = sorted(row.position for row in rows if row.kept)
    assert positions[:12_000] == list(range(12_000))
