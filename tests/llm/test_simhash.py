"""Tests for SimHash fingerprints and their connected components."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_prose,
    reference_connected_components,
    add_extra_columns,
)
from tests.support import assert_rows
from wavebook.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    simhash_components,
)
from wavebook.session import local_frame


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_masks_cover_all_pairs_at_hamming_distance(distance):
    masks = build_covering_masks(distance)
    for bits in combinations(range(64), distance):
        diff_mask = sum(1 << bit for bit in bits)
        assert any(not mask & diff_mask for mask in masks)


def test_refined_masks_cover_unmasked_bits_and_bound_bucket_size():
    for mask in build_covering_masks(3):
        refined_masks = build_covering_masks(3, mask)
        assert all(
            (~refined % 2**64).bit_count() <= 16 and refined & mask == mask
            for refined in refined_masks
        )
        for bits in combinations(
            [1 << bit for bit in range(64) if not mask >> bit & 1], 3
        ):
            assert any(not refined & sum(bits) for refined in refined_masks)


@pytest.mark.parametrize("max_bucket_rows", [1024, 2])
def test_components_match_brute_force_reference(spark, tiny_batches, max_bucket_rows):
    rng = random.Random(5)

    def generate_near_duplicate(seed):
        words = generate_prose(seed, 200).split()
        words[rng.randrange(len(words))] = "changed"
        return " ".join(words)

    texts = (
        [generate_near_duplicate(n % 3) for n in range(120)]
        + [generate_prose(7)] * 60
        + [generate_prose(8, 20_000)]
    )
    texts += [*EDGE_CASE_TEXTS, "two words"]
    rng.shuffle(texts)
    fingerprints = [reference_fingerprint(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    assert any(
        (fingerprints[n] ^ fingerprints[root]).bit_count() > 3
        for n, root in roots.items()
    )

    docs = create_documents_df(spark, [*enumerate(texts), (9, texts[9]), (None, "")])
    expected = [
        (n, (fingerprints[n] + 2**63) % 2**64 - 2**63, roots[n]) for n in [*roots, 9]
    ]
    result = simhash_components(docs, max_bucket_rows=max_bucket_rows)
    assert_rows(result, [*expected, (None, 0, None)])


def test_keeps_one_document_per_component_and_preserves_columns(spark, either_join):
    rows = [
        (5, generate_prose(1)),
        (2, generate_prose(1).replace(" ", "\n")),
        (7, generate_prose(2)),
        (None, generate_prose(2)),
    ]
    docs = add_extra_columns(
        create_documents_df(spark, rows), "fingerprint", "component_id", "root"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(deduplicated.select("doc_id"), [(2,), (7,), (None,)])
    assert_extra_columns_preserved(deduplicated, "fingerprint", "component_id", "root")


def test_removes_duplicate_rows(spark, either_join):
    rows = [
        (1, generate_prose(1), "b"),
        (1, generate_prose(1), "a"),
        (1, generate_prose(2), "c"),
        (3, generate_prose(3), "d"),
    ]
    rows += [
        (4, generate_prose(3), "e"),
        (5, None, None),
        (None, generate_prose(6), "f"),
    ] * 300
    docs = local_frame(
        spark, rows, "doc_id long, text string, source string"
    ).repartition(3)
    assert_rows(drop_near_duplicates(docs), [*rows[1:4], *rows[5:7]])
