"""Tests for data mixing: quota apportionment, capped source targets and materialization of the plan."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import lit

from depmine.llm import mixing
from depmine.llm.jobs import alternating_weights
from depmine.llm.mixing import apportion, materialize_mix, plan_mix
from depmine.sources.tables import create_literal_table
from depmine.sources.workspace import materialise
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, tokenize
from tests.support import to_multiset

SCHEMA = "doc_id long, source string, text string"


def reference_capped_targets(sizes: dict, max_repeats: int = 3) -> dict:
    """Compute targets for weights cycling through 1, 2, 3, redistributing the excess until none exceeds its cap."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: index % 3 + 1 for index, name in enumerate(names)}
    targets = {}
    while True:
        rate = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        if not (
            capped := [
                name
                for name in weights
                if rate * weights[name] > max_repeats * sizes[name]
            ]
        ):
            return targets | {name: rate * weight for name, weight in weights.items()}
        for name in capped:
            targets[name] = max_repeats * sizes[name]
            del weights[name]


def test_apportion_matches_sequential_sainte_lague(spark):
    rng, rows, expected = Random(0), [], {}
    for group in range(60):
        votes = [
            rng.choice([0, 1, 3, 3, 9, rng.randrange(1_000)])
            for _ in range(rng.randint(1, 9))
        ]
        seats, quotas = rng.choice([0, 1, 2, 7, 500]), [0] * len(votes)
        for _ in range(seats if any(votes) else 0):
            quotas[
                max(
                    range(len(votes)),
                    key=lambda party: Fraction(votes[party], 2 * quotas[party] + 1),
                )
            ] += 1
        rows += [(group, party, count, seats) for party, count in enumerate(votes)]
        expected |= {(group, party): count for party, count in enumerate(quotas)}
    actual = apportion(
        create_literal_table(
            spark, rows, "team int, party int, votes long, seats long"
        ),
        "party",
        ["team"],
    )
    assert {(row.team, row.party): row.quota for row in actual.collect()} == expected


def test_mix_meets_targets_and_matches_planned_word_counts(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_DOCUMENTS", 16)
    rng = Random(0)
    sources = ["hot"] * 100 + ["a", "B", "é", None] * 35 + ["\U0001f600", "～"]
    rows = [
        (doc_id, source, prose(rng, rng.randrange(200)))
        for doc_id, source in enumerate(sources)
    ]
    rows += [(None, "a", text) for text in EDGE_CASE_TEXTS] + rows[:5]
    rows += [(-1, "empty", None), (-2, "B", prose(rng, 20_000))]
    docs = create_literal_table(spark, rows, SCHEMA).withColumns(
        {"shard": lit("own"), "size": lit("old")}
    )
    plan = materialise(plan_mix(docs, alternating_weights(docs), block_words=16))

    sizes, planned_counts = Counter(), Counter()
    for row in plan.collect():
        assert (
            row.size == len(tokenize(row.text))
            and 0 <= row.taken <= 3 * row.size
            and row.shard == "own"
        )
        sizes[row.source] += row.size
        planned_counts[row.source] += row.taken
    assert {row.source: row.target for row in plan.collect()} == pytest.approx(
        reference_capped_targets(sizes)
    )
    assert dict(planned_counts) == pytest.approx(
        reference_capped_targets(sizes), abs=2 * 16
    )

    originals = {row[:2]: b" ".join(tokenize(row[2])) for row in rows}
    actual_counts = Counter()
    for row in materialize_mix(plan).collect():
        assert row.doc_id is None or b" ".join(tokenize(row.text)) in originals[row[:2]]
        actual_counts[row.source] += len(tokenize(row.text))
    assert actual_counts == planned_counts

    rerun, reseeded = (
        plan_mix(docs.repartition(5), alternating_weights(docs), block_words=16, seed=n)
        for n in (0, 1)
    )
    assert (
        to_multiset(rerun.drop("passages"))
        == to_multiset(plan.drop("passages"))
        != to_multiset(reseeded.drop("passages"))
    )


def test_sources_without_positive_weight_are_excluded(spark):
    docs = create_literal_table(
        spark,
        [(doc_id, source, "w " * 100) for doc_id, source in enumerate("abcde")],
        SCHEMA,
    )
    weights = [
        ("a", 1.0),
        ("a", 2.0),
        ("b", 1.0),
        ("c", 0.0),
        ("d", math.nan),
        ("absent", 9.0),
    ]
    plan = plan_mix(
        docs,
        create_literal_table(spark, weights, "source string, weight double"),
        share=0.4,
        block_words=10,
    )
    assert [row.taken for row in sorted(plan.collect())] == [150, 50, 0, 0, 0]
