"""Tests for the Jaccard join against a brute-force pairwise comparison, and for the PartEnum signature guarantee."""

from __future__ import annotations

from fractions import Fraction
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from depmine.llm import linking, partenum, tiles
from depmine.llm.jaccard_join import drop_near_duplicates, jaccard_join
from depmine.operators import graphs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    collect_ordered,
    links_and_components,
    prose,
    tokenize,
)


def shingles(text: str | None, n: int) -> set:
    words = tokenize(text)
    return (
        {tuple(words[start : start + n]) for start in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def brute_force_jaccard_join(
    texts: list, n: int, threshold_percent: int
) -> list[tuple]:
    def are_linked(a: set, b: set) -> bool:
        n_shared = len(a & b)
        return n_shared > 0 and 100 * n_shared >= threshold_percent * (
            len(a) + len(b) - n_shared
        )

    sets = [shingles(text, n) for text in texts]
    return [
        (len(shingle_set), *result)
        for shingle_set, result in zip(sets, links_and_components(sets, are_linked))
    ]


@settings(max_examples=600)
@given(
    st.integers(1, 1_200),
    st.sampled_from([30, 50, 80, 85, 99, 100]),
    st.floats(0, 1),
    st.integers(0, 63),
)
def test_signature_overlap_at_threshold_exceeds_spare_signature_count(
    n_shared, percent, split_ratio, skew
):
    threshold = Fraction(percent, 100)
    n_different = n_shared * 100 // percent - n_shared
    features = np.random.default_rng(n_shared).integers(
        0, 2**64, n_shared + n_different, np.uint64
    )
    # Worst case: shared features are skewed into a few partitions while differing features are spread evenly.
    features[:n_shared] >>= skew % 8
    differences = np.split(features[n_shared:], [int(split_ratio * n_different)])
    left, right = (
        np.append(features[:n_shared], difference) for difference in differences
    )
    overlap = np.intersect1d(
        partenum.signatures(left, threshold), partenum.signatures(right, threshold)
    )
    assert len(overlap) > max(
        partenum.count_spare_signatures(len(side), threshold) for side in (left, right)
    )


def test_unrelated_sets_rarely_share_signatures():
    rng = np.random.default_rng(0)
    sets = [rng.integers(0, 2**64, size, np.uint64) for size in [*range(1, 300)] * 3]
    signatures = np.concatenate(
        [partenum.signatures(features, Fraction(85, 100)) for features in sets]
    )
    assert len(np.unique(signatures)) > 0.999 * len(signatures)


@pytest.mark.parametrize(
    ("n", "percent", "as_if_large"), [(4, 85, False), (5, 80, True)]
)
def test_join_matches_brute_force(spark, monkeypatch, n, percent, as_if_large):
    if as_if_large:
        monkeypatch.setattr(linking, "BLOCK_NODES", 8)
        monkeypatch.setattr(tiles, "MATRIX_CELLS", 500)
        monkeypatch.setattr(graphs, "TASK_EDGES", 100)
    random = Random(n)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "One two",
        "oNE\ttwo ",
        "two one",
        "one two one two one",
        "one two " * 30,
    ]
    for n_words, n_variants in [(8, 5), (35, 30), (67, 30), (200, 60), (30_000, 2)]:
        original = prose(random, n_words)
        texts += [
            apply_random_edits(random, original, random.randrange(2 + n_words // 50))
            for _ in range(n_variants)
        ]
    chain = [prose(random, 90)]
    for _ in range(25):
        chain.append(apply_random_edits(random, chain[-1], 1))
    texts += chain + chain[:1] * 80
    random.shuffle(texts)
    result_df = jaccard_join(documents(spark, texts), n, percent / 100)
    assert collect_ordered(
        result_df, "n_shingles", "n_links", "component_id"
    ) == brute_force_jaccard_join(texts, n, percent)


def test_links_dense_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    def fail_on_tile_comparison(batches, similarity):
        if list(batches):
            raise MemoryError
        return iter([])

    monkeypatch.setattr(linking, "compare_tiles", fail_on_tile_comparison)
    page = prose(Random(0), 80)
    result_df = jaccard_join(
        documents(spark, [f"{page} visitor{i}" for i in range(5_000)])
    )
    assert collect_ordered(result_df, "n_links", "component_id") == [(4_999, 0)] * 5_000


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{letter}{n}" for n in range(size))
        for letter, size in zip("aabb", (20, 17, 100, 84))
    ]
    assert collect_ordered(
        jaccard_join(documents(spark, texts), 1, 0.85), "component_id"
    ) == [0, 0, 2, 3]


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    texts = ["a b", "a b", "A b", "c d", "c d", "C d", "", ""]
    ids = [None, 7, 7, None, None, None, 7, 8]
    docs = documents(spark, texts, ids).withColumns(
        dict.fromkeys(["digest", "size", "KEPT", "a.b"], lit("own"))
    )
    actual = collect_ordered(jaccard_join(docs), "n_links", "component_id", "size")
    assert actual == [(2, 7, "own")] * 3 + [(2, None, "own")] * 3 + [
        (0, 7, "own"),
        (0, 8, "own"),
    ]

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = sorted((row.text.lower(), row.doc_id) for row in deduplicated_df.collect())
    assert actual == [("", 7), ("", 8), ("a b", 7), ("c d", None)]
