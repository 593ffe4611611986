"""Small synthetic corpora and reference implementations shared across tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavebook.session import local_frame

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé".split()
_COMMON_WORDS = "the of and to in a is that".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two WORDS",
    "\n\nÉcole ÉCOLE İ K 😀 \x00\x1c\x85  end\r\n",
    "same line\nsame line\n \n \nsame line ",
]


def generate_prose(seed: int, n_words: int = 80) -> str:
    """Generate synthetic sentences that differ for every seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    sentences = (
        " ".join(generate_word() for _ in range(10)).capitalize()
        for _ in range(n_words // 10)
    )
    return " ".join(f"{sentence}." for sentence in sentences)


def generate_corrupted_text(seed: int) -> str:
    """Generate prose corrupted with symbols, uppercasing or repetition, depending on the seed."""
    words = generate_prose(seed).split()
    corrupted_variants = [
        [f"{word}$$$" for word in words],
        [f"{word.upper()}!!" for word in words],
        [word for word in words[:20] for _ in range(6)],
    ]
    return " ".join(corrupted_variants[seed % 3])


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return local_frame(spark, list(rows), "doc_id long, text string").repartition(3)


def add_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns plus some with edge-case names; each holds its own name as a literal."""
    edge_case_names = ["row", "_fields", "_found", "a.b", "count"]
    return df.select(
        "*", *(F.lit(name).alias(name) for name in [*edge_case_names, *names])
    )


def assert_extra_columns_preserved(result: DataFrame, *names: str) -> None:
    rows = result.collect()
    assert rows and len(set(result.columns)) == len(result.columns)
    assert all(
        row[name] == name for row in rows for name in ["row", "_found", "a.b", *names]
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
