"""Small synthetic test corpora and reference implementations for checking results."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession

from depmine.sources.tables import create_literal_table

SYLLABLES = [
    "ba",
    "ce",
    "di",
    "fo",
    "gu",
    "ha",
    "ke",
    "li",
    "mo",
    "nu",
    "pé",
    "ri",
    "so",
    "tü",
    "va",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00 \x00\x00",
    "É é a\xa0b",
    "日本語のテキスト",
    "\U0001f600 " * 40,
    "a" * 300,
]


def prose(random: Random, n_words: int) -> str:
    """Generate sentences of random pseudo-words, with a few sentences per line."""
    words = [
        "".join(random.choices(SYLLABLES, k=random.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "".join(sentence + random.choice("  \n") for sentence in sentences).strip()


def apply_random_edits(random: Random, text: str, n_edits: int) -> str:
    """Apply `n_edits` random word insertions, deletions or substitutions to the text."""
    words = text.split()
    for _ in range(n_edits):
        position, (n_deleted, n_inserted) = random.randrange(len(words)), random.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[position : position + n_deleted] = [
            f"edit{random.randrange(10**6)}"
        ] * n_inserted
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a multi-partition DataFrame of (doc_id, text, place). `place` is the list index and the default id."""
    rows = zip(
        range(len(texts)) if ids is None else ids, texts, range(len(texts)), strict=True
    )
    return create_literal_table(
        spark, rows, "doc_id long, text string, place long"
    ).repartition(3)


def collect_ordered(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples for several columns, ordered by `place`."""
    table = df.select("place", *columns).toArrow().sort_by("place")
    values = [table[name].to_pylist() for name in columns]
    return values[0] if len(columns) == 1 else list(zip(*values))


def tokenize(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return (text or "").encode().lower().split()


def links_and_components(
    items: Sequence, are_linked: Callable
) -> list[tuple[int, int]]:
    """Return each item's link count and the lowest index in its connected component, by comparing all pairs."""
    n_links, components = [0] * len(items), list(range(len(items)))
    for a, b in combinations(range(len(items)), 2):
        if are_linked(items[a], items[b]):
            n_links[a] += 1
            n_links[b] += 1
            low, high = sorted([components[a], components[b]])
            components = [
                low if component == high else component for component in components
            ]
    return list(zip(n_links, components))
