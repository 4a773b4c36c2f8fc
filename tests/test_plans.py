"""Tests for candidate generation, the search frontier and pivot selection. Spark is not required."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from depmine import Dependency, candidates
from depmine.plans.frontier import Frontier, Refutation
from depmine.plans.pivots import assign_pivots, add_lookahead_candidates
from tests.brute_force import subsets
from tests.support import parse_dependencies

NAMES = "abcde"
name_sets = st.frozensets(st.sampled_from(NAMES), min_size=1)


def test_number_of_candidates():
    assert len(set(candidates(list("abcdefgh"), 3))) == 8 * (7 + 21 + 35)
    assert set(candidates(list("abc"), 2, ["c"], min_lhs=2)) == parse_dependencies(
        "a,b->c"
    )


@given(st.lists(name_sets, max_size=6), st.lists(name_sets, max_size=6))
def test_frontier_returns_minimal_lhs_sets_not_refuted_or_rejected(
    agree_sets, rejected
):
    frontier = Frontier([*NAMES, "z"], candidates(list(NAMES), 1, ["z"]))
    frontier.refute(Refutation(agree_set, "z", (0, 1)) for agree_set in agree_sets)
    frontier.rejected.update(Dependency.of(lhs, "z") for lhs in rejected)

    remaining = {
        frozenset(lhs)
        for lhs in subsets(NAMES, 3)
        if not any(set(lhs) <= agree_set for agree_set in agree_sets)
    }
    remaining -= set(rejected)
    minimal = {lhs for lhs in remaining if not any(other < lhs for other in remaining)}
    assert {frozenset(candidate.lhs) for candidate in frontier.narrowest(3)} == minimal


def test_candidates_share_pivot_when_possible():
    assignments = assign_pivots(
        sorted(parse_dependencies("a,t->z b,t->z c,t->y a->z")), suitable=list
    )
    assert {
        pivot: len(dependencies) for pivot, dependencies in assignments.items()
    } == {"t": 3, "a": 1}


def test_lookahead_uses_only_given_columns_and_adds_no_duplicates():
    assignments = {
        "a": sorted(parse_dependencies("a->b a->c")),
        "b": sorted(parse_dependencies("b->d a,b->c")),
    }
    extended = add_lookahead_candidates(assignments, {"a": "abc"}, max_lhs=2)
    assert set(extended["a"]) == parse_dependencies("a->b a->c a,c->b")
    assert extended["b"] == assignments["b"]
