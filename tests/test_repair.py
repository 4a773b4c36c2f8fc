"""Repairs must resolve violations, preserve unaffected data, and write the expected output tables."""

from __future__ import annotations

from collections import Counter
from functools import cache

import pytest

from depmine import Dependency
from depmine.repair import jobs
from depmine.repair.changes import repair_cells
from depmine.repair.normalization import Split, normalize, have_same_rows
from depmine.sources.tables import load, create_literal_table
from tests import brute_force
from tests.support import to_multiset, canonical, parse_dependencies, read_table_rows


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, odd_data, tmp_path):
    flagged_ids = {
        row.reading_id
        for row in jobs.quarantine_minority_rows(
            spark, odd_data, str(tmp_path)
        ).collect()
    }
    quarantined_df, accepted_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("quarantine", "accepted")
    )
    assert {row.reading_id for row in quarantined_df.collect()} == flagged_ids != set()
    assert to_multiset(quarantined_df.drop("violations")) + to_multiset(
        accepted_df
    ) == to_multiset(load(spark, odd_data, "readings"))


def test_majority_repair_logs_changes_and_is_idempotent(spark, odd_data, tmp_path):
    outcomes_df = jobs.majority_repair(spark, odd_data, str(tmp_path))
    assert (
        to_multiset(spark.read.parquet(str(tmp_path / "changes")))
        == to_multiset(outcomes_df.where("outcome != 'unchanged'"))
        != {}
    )
    spark.read.parquet(str(tmp_path / "repaired")).write.parquet(
        str(tmp_path / "inspections.parquet")
    )
    assert (
        jobs.majority_repair(spark, str(tmp_path))
        .where("outcome != 'unchanged'")
        .isEmpty()
    )


def test_minimum_change_repair_satisfies_rules_and_matches_change_log(
    spark, small_data, tmp_path
):
    change_log = jobs.minimum_change_repair(spark, small_data, str(tmp_path)).collect()
    before = {
        row["inspection_id"]: row for row in read_table_rows(small_data, "inspections")
    }
    after = spark.read.parquet(str(tmp_path / "repaired")).toArrow().to_pylist()
    assert sorted(row["inspection_id"] for row in after) == sorted(before)

    for rule in read_table_rows(small_data, "declared_rules"):
        if (
            (rule["table_name"], rule["kind"]) == ("inspections", "exact")
            and rule["lhs"]
            and rule["rhs"]
        ):
            assert brute_force.holds(after, rule["lhs"], rule["rhs"])
    changed_cells = [
        (row["inspection_id"], name)
        for row in after
        for name, old_value in before[row["inspection_id"]].items()
        if canonical(old_value) != canonical(row[name])
    ]
    assert sorted((row.inspection_id, row.column_name) for row in change_log) == sorted(
        changed_cells
    )


@pytest.mark.parametrize(
    "rules",
    ["a->b b->c", "a->c b->c", "a->b b->c c->a"],
    ids=["chain", "shared target", "cycle"],
)
def test_single_invalid_cell_is_repaired_with_one_change(spark, rules):
    rows = [(row_id, *[row_id % 3] * 3) for row_id in range(12)] + [(12, 0, 0, None)]
    df = create_literal_table(spark, rows, "id int, a int, b int, c int")
    _, changes_df = repair_cells(df, sorted(parse_dependencies(rules)), "id")
    assert changes_df.collect() == [(12, "c", None, "0")]


def test_reassigns_bridge_row_instead_of_merging_groups(spark):
    rows = [(row_id, *[row_id % 2] * 3) for row_id in range(200)] + [(200, 0, 1, 0)]
    df = create_literal_table(spark, rows, "id int, a int, b int, c int")
    _, changes_df = repair_cells(df, sorted(parse_dependencies("a->c b->c")), "id")
    assert changes_df.collect() == [(200, "b", "1", "0")]


def test_merges_groups_when_cheaper_than_reassigning_bridge_rows(spark):
    rows = [(0, 0, 0)] * 9 + [(0, 1, 0)] * 3 + [(1, 1, 1)] * 2
    df = create_literal_table(
        spark,
        [(row_id, *row) for row_id, row in enumerate(rows)],
        "id int, a int, b int, c int",
    )
    _, changes_df = repair_cells(df, sorted(parse_dependencies("a->c b->c")), "id")
    assert sorted(changes_df.collect()) == [(12, "c", "1", "0"), (13, "c", "1", "0")]


def test_no_value_is_replaced_by_null(spark):
    df = create_literal_table(
        spark,
        [(0, 1, None), (1, 1, None), (2, 1, "acme")],
        "id int, model int, maker string",
    )
    repaired_df, _ = repair_cells(df, [Dependency.of("model", "maker")], "id")
    assert {row.maker for row in repaired_df.collect()} == {"acme"}


def test_repair_converges_with_cyclic_rules_and_conflicting_rows(spark):
    rows = [(row_id, row_id // 2, (row_id + 1) // 2) for row_id in range(8)]
    rules = [Dependency.of("a", "b"), Dependency.of("b", "a")]
    repaired_df, _ = repair_cells(
        create_literal_table(spark, rows, "id int, a int, b int"), rules, "id"
    )
    assert all(
        brute_force.holds(repaired_df.toArrow().to_pylist(), *rule) for rule in rules
    )


def test_deletion_repair_keeps_maximal_matching_and_deletes_at_most_twice_the_minimum(
    spark, odd_data, either_size
):
    pair_counts = Counter(
        (row["sensor_id"], row["location_id"])
        for row in read_table_rows(odd_data, "readings")
    )
    weights = {pair: count for pair, count in pair_counts.items() if None not in pair}
    actual = jobs.minimum_deletion_repair(spark, odd_data).collect()
    assert {
        (sensor, location): count for sensor, location, count, _ in actual
    } == weights

    sensors, locations = zip(*[row[:2] for row in actual if row.kept])
    assert len(set(sensors)) == len(set(locations)) == len(sensors)
    assert all(
        sensor in sensors or location in locations for sensor, location in weights
    )

    @cache
    def max_matching_weight(edges: tuple) -> int:
        if not edges:
            return 0
        disjoint_edges = tuple(
            edge for edge in edges if edge[0] != edges[0][0] and edge[1] != edges[0][1]
        )
        return max(
            max_matching_weight(edges[1:]),
            weights[edges[0]] + max_matching_weight(disjoint_edges),
        )

    min_deletions = sum(weights.values()) - max_matching_weight(tuple(sorted(weights)))
    assert sum(row.n_rows for row in actual if not row.kept) <= 2 * min_deletions


@pytest.mark.parametrize("data", ["odd_data", "empty_data"])
def test_applies_only_splits_without_violations(spark, request, data, tmp_path):
    data_dir = request.getfixturevalue(data)
    rows = read_table_rows(data_dir, "inspections")
    results_df = jobs.normalize_by_dependencies(spark, data_dir, str(tmp_path))
    main_columns = spark.read.parquet(str(tmp_path / "main")).columns
    for (name, lhs, rhs_columns), result in zip(
        jobs.INSPECTION_SPLITS, results_df.collect(), strict=True
    ):
        groups = brute_force.value_counts(
            [row | {"all": [row[x] for x in rhs_columns]} for row in rows], lhs, "all"
        )
        n_violating = sum(len(counts) > 1 for counts in groups)
        cells_saved = (
            0
            if n_violating
            else len(rows) * len(rhs_columns) - len(groups) * len(lhs + rhs_columns)
        )
        assert result == (name, len(groups), n_violating, n_violating == 0, cells_saved)
        assert (
            (tmp_path / "lookups" / name).exists()
            == set(rhs_columns).isdisjoint(main_columns)
            == result.applied
        )


def test_cyclic_splits_keep_one_key_in_main_table(spark, tmp_path):
    df = spark.range(6).selectExpr("id", "nullif(id % 3, 0) AS a", "id % 3 + 1 AS b")
    normalize(
        df,
        [Split("forth", ("a",), ("b",)), Split("back", ("b",), ("a",))],
        str(tmp_path),
    )
    assert spark.read.parquet(str(tmp_path / "main")).columns == ["id", "a"]


def test_have_same_rows_counts_duplicates(spark):
    unique_df = spark.range(2)
    duplicated_df = spark.range(4).selectExpr("id % 2 AS id")
    assert have_same_rows(
        duplicated_df, unique_df.union(unique_df)
    ) and not have_same_rows(duplicated_df, unique_df)


@pytest.mark.parametrize(
    "job", [jobs.minimum_change_repair, jobs.minimum_deletion_repair]
)
def test_empty_input_produces_no_repairs(spark, empty_data, job):
    assert job(spark, empty_data).collect() == []
