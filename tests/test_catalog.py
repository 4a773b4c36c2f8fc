"""Tests for minimal covers, candidate keys and 3NF designs against their definitions, and for catalog merges."""

from __future__ import annotations

from collections import defaultdict

import pytest

from depmine import Dependency
from depmine.catalog import jobs
from depmine.catalog.closure import RuleChunks
from depmine.catalog.entries import Catalog, filter_valid_entries
from depmine.catalog.implication import (
    find_candidate_keys,
    closures,
    compute_minimal_cover,
)
from depmine.sources.tables import load, create_literal_table
from tests.brute_force import closure, keys, subsets
from tests.support import to_multiset, read_table_rows


@pytest.fixture(scope="module")
def rule_sets(odd_data) -> dict[int, set[Dependency]]:
    """Return each dataset's exact dependencies from the latest run that has any."""
    runs = defaultdict(set)
    for entry in read_table_rows(odd_data, "dependency_log"):
        lhs, rhs = entry["lhs"], entry["rhs"]
        if (
            entry["kind"] == "exact"
            and lhs
            and None not in [*lhs, rhs]
            and rhs not in lhs
        ):
            runs[entry["dataset_id"], entry["run_no"]].add(Dependency.of(lhs, rhs))
    return {dataset: rules for (dataset, _), rules in sorted(runs.items())}


def get_rule_columns(rules: set[Dependency]) -> set[str]:
    return {name for rule in rules for name in rule.columns}


def test_cover_is_equivalent_and_minimal(spark, odd_data, rule_sets, either_size):
    actual = jobs.canonical_cover(spark, odd_data).collect()
    assert sorted(row.dataset_id for row in actual) == sorted(rule_sets)
    for dataset, n_input_rules, rule_strings in actual:
        rules = rule_sets[dataset]
        cover = {
            Dependency.of(lhs.split(","), rhs)
            for lhs, rhs in (text.split(" -> ") for text in rule_strings)
        }
        assert n_input_rules == len(rules) and len(cover) == len(rule_strings)
        assert all(rhs in closure(lhs, cover) for lhs, rhs in rules)
        for lhs, rhs in cover:
            assert rhs in closure(lhs, rules) and rhs not in closure(
                lhs, cover - {(lhs, rhs)}
            )
            assert all(rhs not in closure(set(lhs) - {name}, cover) for name in lhs)


def test_candidate_keys_match_brute_force(spark, odd_data, rule_sets, either_size):
    expected = [
        (dataset, ",".join(sorted(key)), len(key))
        for dataset, rules in rule_sets.items()
        for key in keys(get_rule_columns(rules), rules)
    ]
    assert sorted(jobs.keys_from_dependencies(spark, odd_data).collect()) == sorted(
        expected
    )


def test_finds_keys_requiring_multiple_column_substitutions(spark):
    equivalences = [
        (1, [f"{lhs}{i}"], f"{rhs}{i}") for i in range(5) for lhs, rhs in ("ab", "ba")
    ]
    actual = to_multiset(
        find_candidate_keys(
            create_literal_table(
                spark, equivalences, "dataset_id bigint, lhs array<string>, rhs string"
            )
        )
    )
    assert len(actual) == actual.total() == 2**5


def test_large_irreducible_rule_set_is_split_into_chunks(spark, monkeypatch):
    monkeypatch.setattr("depmine.catalog.closure.CHUNK_RULES", 100)
    rules = [
        (1, [f"{lhs}{i}"], f"{rhs}{i}") for i in range(300) for lhs, rhs in ("ab", "bc")
    ]
    implied = [(1, ["a0"], "c0"), (1, ["a1", "b1"], "c1")]
    rules_df = create_literal_table(
        spark, rules + implied, "dataset_id bigint, lhs array<string>, rhs string"
    )
    assert max(len(row.rules) for row in RuleChunks(rules_df).rows.collect()) < 150
    assert sorted(compute_minimal_cover(rules_df).collect()) == sorted(rules)
    assert {
        len(row.closure)
        for row in closures(rules_df).collect()
        if row.lhs[0].startswith("a")
    } == {3}


def test_design_is_lossless_dependency_preserving_and_in_third_normal_form(
    spark, odd_data, rule_sets
):
    actual = jobs.third_normal_form_design(spark, odd_data).collect()
    assert sorted(row.dataset_id for row in actual) == sorted(rule_sets)
    for dataset, table_strings in actual:
        rules, tables, projected_rules = (
            rule_sets[dataset],
            [set(text.split(",")) for text in table_strings],
            set(),
        )
        assert set().union(*tables) == get_rule_columns(rules)
        assert any(closure(table, rules) == get_rule_columns(rules) for table in tables)
        for table in tables:
            assert sum(table <= other for other in tables) == 1
            prime_attributes = set().union(*keys(table, rules))
            for lhs in subsets(table):
                lhs_closure = closure(lhs, rules) & table
                assert (
                    lhs_closure == table or lhs_closure - set(lhs) <= prime_attributes
                )
                projected_rules |= {Dependency(lhs, rhs) for rhs in lhs_closure}
        assert all(rhs in closure(lhs, projected_rules) for lhs, rhs in rules)


@pytest.mark.parametrize(
    "job",
    [jobs.canonical_cover, jobs.keys_from_dependencies, jobs.third_normal_form_design],
)
def test_empty_log_returns_no_rows(spark, empty_data, job):
    assert job(spark, empty_data).collect() == []


def test_merge_is_order_independent_and_idempotent(spark, odd_data, tmp_path):
    entries = filter_valid_entries(load(spark, odd_data, "dependency_log"))
    batch_catalog, incremental_catalog = (
        Catalog(spark, str(tmp_path / name), n_shards=2) for name in ("once", "often")
    )
    batch_catalog.merge(entries)
    for run in (5, 1, 2, 1):
        incremental_catalog.merge(entries.where(f"run_no = {run}"))
    assert to_multiset(incremental_catalog.read()) == to_multiset(batch_catalog.read())
