"""Tests that dependency checks with multiple valid results satisfy the required invariants."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import pytest

from depmine import Delta, Dependency, Exact, Soft, candidates, check
from depmine.checking import jobs
from depmine.checking.refinement import refine_rules
from depmine.checking.rules import check_rules
from depmine.sources.schemas import INSPECTION_CATEGORIES, SAMPLE_ATTRIBUTES
from depmine.sources.tables import load, create_literal_table
from tests import brute_force
from tests.support import canonical, read_table_rows

RULES_SCHEMA = "rule_id bigint, table_name string, kind string, lhs array<string>, rhs string, threshold double"


def failing(rows: list[dict]) -> set[Dependency]:
    return {
        candidate
        for candidate in candidates(SAMPLE_ATTRIBUTES, 3)
        if not brute_force.holds(rows, *candidate)
    }


def test_every_failing_candidate_has_a_counterexample_pair(
    spark, odd_data, either_size
):
    rows = {row["sample_id"]: row for row in read_table_rows(odd_data, "mixed_samples")}
    refuted = jobs.refuted_candidates(spark, odd_data).collect()
    assert sorted(
        Dependency.of(row.lhs.split(","), row.rhs) for row in refuted
    ) == sorted(failing(list(rows.values())))
    for lhs, rhs, id_a, id_b in refuted:
        assert id_a < id_b and not brute_force.holds(
            [rows[id_a], rows[id_b]], lhs.split(","), rhs
        )


@pytest.mark.parametrize("data", ["small_data", "odd_data", "empty_data"])
def test_witness_sample_preserves_dependencies_and_is_minimal(spark, request, data):
    data_dir = request.getfixturevalue(data)
    witnesses = jobs.witness_sample(spark, data_dir).toArrow().to_pylist()
    expected = failing(read_table_rows(data_dir, "mixed_samples"))
    assert failing(witnesses) == expected
    assert all(
        failing([row for row in witnesses if row is not excluded]) < expected
        for excluded in witnesses
    )


@pytest.mark.parametrize("data", ["odd_data", "empty_data"])
def test_dependency_tree_maximizes_mutual_information(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = read_table_rows(data_dir, "inspections")

    def entropy(*columns):
        counts = Counter(
            canonical([row[name] for name in columns]) for row in rows
        ).values()
        return sum(count / len(rows) * math.log2(len(rows) / count) for count in counts)

    def build_spanning_tree(edges):
        components = {name: {name} for name in INSPECTION_CATEGORIES}
        tree_edges = []
        for a, b in edges:
            if b not in components[a]:
                components |= dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
                tree_edges.append((a, b))
        return tree_edges

    weights = {
        (a, b): entropy(a) + entropy(b) - entropy(a, b)
        for a, b in combinations(sorted(INSPECTION_CATEGORIES), 2)
    }
    max_spanning_tree = build_spanning_tree(
        sorted(weights, key=weights.get, reverse=True)
    )
    actual = {
        (a, b): weight
        for a, b, weight in jobs.dependency_tree(spark, data_dir).collect()
    }
    assert len(actual) == len(build_spanning_tree(actual)) == 11
    assert actual == pytest.approx({edge: weights[edge] for edge in actual}, abs=1e-9)
    assert sum(actual.values()) == pytest.approx(
        sum(map(weights.get, max_spanning_tree)), abs=1e-9
    )


@pytest.mark.parametrize(
    ("nulls", "expected"),
    [
        ("value", (4, 2, 2, 2, False)),
        ("ignore", (3, 2, 1, 2, False)),
        ("complete", (1, 1, 0, 1, True)),
    ],
)
def test_single_check_under_each_null_policy(spark, nulls, expected):
    df = create_literal_table(
        spark, [(1, "x"), (1, None), (None, "y"), (None, "z")], "a int, b string"
    )
    assert check(df, ["a"], "b", Exact(nulls)).collect() == [expected]


def test_rules_with_extreme_thresholds(spark):
    df = create_literal_table(
        spark, [(1, 1.0), (1, 2.0), (2, 5.0), (3, None)], "a int, b double"
    )
    expected = {
        ("soft", 0.0): 0,
        ("soft", 0.5): 0,
        ("soft", 1.0): 1,
        ("soft", 1.5): 3,
        ("delta", -1.0): 2,
    }
    expected |= {
        ("delta", 0.0): 1,
        ("delta", 1.0): 0,
        ("delta", math.inf): 0,
        ("delta", math.nan): 0,
    }
    rules = [
        (rule_id, "t", kind, ["a"], "b", threshold)
        for rule_id, (kind, threshold) in enumerate(expected)
    ]
    results = sorted(
        check_rules(
            create_literal_table(spark, rules, RULES_SCHEMA), {"t": df}
        ).collect()
    )
    assert [row.n_violating for row in results] == list(expected.values())


def test_checks_every_rule_in_a_large_rule_set(spark):
    df = create_literal_table(spark, [(1, 1), (1, 2)], "a int, b int")
    rules = [
        (rule_id, "t", "soft", ["a"], "b", rule_id % 1_200 / 1_200)
        for rule_id in range(10_001)
    ]
    results = sorted(
        check_rules(
            create_literal_table(spark, rules, RULES_SCHEMA), {"t": df}
        ).collect()
    )
    assert [row.status for row in results] == [
        "holds" if rule[-1] <= 0.5 else "fails" for rule in rules
    ]


def test_refinements_match_brute_force(spark, odd_data):
    rows = read_table_rows(odd_data, "mixed_samples")
    criteria = {None: Exact(), 0.7: Soft(0.7), 0.05: Delta(0.05)}
    declared = [
        (threshold, *candidate)
        for threshold in criteria
        for candidate in candidates(["i1", "i2", "n1", "n2"], 1)
    ]
    rules = [
        (n, "t", criteria[threshold].kind, lhs, rhs, threshold)
        for n, (threshold, lhs, rhs) in enumerate(declared)
    ]
    rules += [
        (-1, "t", "soft", ["i1"], "s1", 2.0),
        (-2, "t", "exact", ["unknown"], "s1", None),
    ]
    expected = [(-1, [])]
    for rule_id, (threshold, lhs, rhs) in enumerate(declared):
        extensions = [(), *brute_force.subsets(set(SAMPLE_ATTRIBUTES) - {*lhs, rhs}, 3)]
        refinements = [
            set(added)
            for added in extensions
            if brute_force.holds(rows, [*lhs, *added], rhs, criteria[threshold])
        ]
        if set() not in refinements:
            minimal = [
                sorted(added)
                for added in refinements
                if not any(other < added for other in refinements)
            ]
            expected += [(rule_id, added) for added in minimal or [[]]]
    actual = refine_rules(
        create_literal_table(spark, rules, RULES_SCHEMA),
        {"t": load(spark, odd_data, "mixed_samples")},
    )
    assert sorted(actual.collect()) == sorted(expected) and any(
        added for _, added in expected
    )


@pytest.mark.parametrize("data", ["odd_data", "empty_data"])
def test_only_failing_rules_are_refined(spark, request, data):
    data_dir = request.getfixturevalue(data)
    failed_ids = {
        row.rule_id
        for row in jobs.declared_rules_check(spark, data_dir)
        .where("status = 'fails'")
        .collect()
    }
    assert {
        row.rule_id for row in jobs.declared_rules_refinement(spark, data_dir).collect()
    } == failed_ids
