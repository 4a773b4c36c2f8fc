"""Tests for embedding similarity links against a brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql.functions import lit

from depmine.llm import linking
from depmine.llm.embedding_dedup import link_embeddings
from depmine.sources.tables import create_literal_table
from tests.llm.corpus import collect_ordered, links_and_components

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, math.inf],
]


def embeddings(spark, labelled_vectors: list[tuple], ids: list | None = None):
    rows = [(ids[i] if ids else i, *row, i) for i, row in enumerate(labelled_vectors)]
    return create_literal_table(
        spark, rows, "vec_id long, embedding array<double>, label int, place long"
    ).repartition(3)


def are_linked(one: tuple, other: tuple) -> bool:
    (a, a_label), (b, b_label) = one, other
    if (
        a_label is None
        or a_label != b_label
        or a in INVALID_EMBEDDINGS
        or b in INVALID_EMBEDDINGS
        or len(a) != len(b)
    ):
        return False
    return (np.array(a) / math.hypot(*a)) @ (np.array(b) / math.hypot(*b)) >= 0.93


def test_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_NODES", 16)
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((30, 16))[
        np.append(rng.integers(30, size=120), [0] * 60)
    ]
    noise_scale = rng.choice([0.05, 0.27], (len(centres), 1))
    vectors = (centres + noise_scale * rng.standard_normal(centres.shape)).tolist()
    labelled_vectors = [
        (vector, [0, 0, 1, None][i % 4]) for i, vector in enumerate(vectors)
    ]
    labelled_vectors += labelled_vectors[:20] + [
        (vector, 0)
        for vector in [
            *INVALID_EMBEDDINGS * 2,
            [1e300, 1e300],
            [1e-300, 1e-300],
            [1.0] * 3,
        ]
    ]
    result_df = link_embeddings(
        embeddings(spark, labelled_vectors), 0.93, within="label", recall=1 - 1e-9
    )
    assert collect_ordered(
        result_df, "n_links", "component_id"
    ) == links_and_components(labelled_vectors, are_linked)


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(1)
    labelled_vectors = []
    for cosine in [0.930001] * 500 + [0.929999] * 100:
        axis, orthogonal = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        labelled_vectors += [
            (axis.tolist(), 0),
            ((cosine * axis + math.sqrt(1 - cosine**2) * orthogonal).tolist(), 0),
        ]
    n_links = collect_ordered(
        link_embeddings(embeddings(spark, labelled_vectors)), "n_links"
    )
    assert np.mean(n_links[:1_000]) >= 0.99 and not any(n_links[1_000:])


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    vectors = embeddings(
        spark, [([1.0, 2.0], 0)] * 4 + [(None, 0)], ids=[None, 5, 5, 6, None]
    )
    result_df = link_embeddings(
        vectors.withColumns({"scope": lit("own"), "n_links": lit("old")})
    )
    expected = [
        (3, 5, False),
        (3, 5, True),
        (3, 5, True),
        (3, 5, False),
        (0, None, True),
    ]
    assert collect_ordered(result_df, "n_links", "component_id", "kept", "scope") == [
        (*row, "own") for row in expected
    ]
