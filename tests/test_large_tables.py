"""Tests for large-table code paths: shuffle count and width, and result parity with the default paths."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql.functions import expr, xxhash64

from depmine import Dependency, candidates, measure
from depmine.checking import refinement
from depmine.checking.measures import measure_ranges
from depmine.checking.rules import Rule, count_violations
from depmine.criteria import Exact
from depmine.discovery import testers, uploads
from depmine.discovery.custom import make_max_distinct_check
from depmine.discovery.incremental import update_dependencies
from depmine.discovery.scoped import detect_drift, compute_support, check_by_scope
from depmine.discovery.search import search
from depmine.learning import clues
from depmine.operators import buckets, partitions, passes, skew
from depmine.operators.joins import attach
from depmine.operators.passes import CheckPass
from depmine.operators.prepared import PreparedTable
from depmine.plans.frontier import Frontier
from depmine.profiling.estimates import estimate_row_shares
from depmine.sources.tables import create_literal_table
from depmine.sources.workspace import materialise
from tests.support import to_multiset, parse_dependencies

N_ROWS = 20_000


@pytest.fixture
def readings(spark):
    """Return synthetic readings where sensor 0 has 10% of the rows and a sensor's site and zone rarely change."""
    df = spark.range(0, N_ROWS, 1, 2).selectExpr(
        "id", "if(id % 10 = 0, 0, id % 101) AS sensor"
    )
    value_exprs = [f"pmod(xxhash64(id, '{name}'), 3000) AS {name}" for name in "xyz"]
    return df.selectExpr(
        "sensor",
        "sensor div 2 + int(id = 7) AS site",
        "nullif(sensor % 50, 3) AS zone",
        *value_exprs,
    )


@pytest.fixture
def enlarge(monkeypatch):
    """Provide a function that forces the large-table code paths and returns a list recording later bucket routes."""

    def simulate_large_table() -> list:
        routes = []

        def record_routes(df, work, *args):
            routes.extend(route for route, _ in work)
            return buckets.run_in_buckets(df, work, *args)

        monkeypatch.setattr(skew, "SAMPLE_FRACTION", 0.25)
        monkeypatch.setattr(skew, "HOT_BYTES", 45_000)
        monkeypatch.setattr(passes, "SMALL_TABLE_BYTES", 100_000)
        monkeypatch.setattr(partitions, "BYTES_PER_CORE", 0)
        monkeypatch.setattr(testers, "DIRECT_WORK", 0)
        monkeypatch.setattr(passes, "run_in_buckets", record_routes)
        return routes

    return simulate_large_table


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def count_bucketed_rows(check_pass: CheckPass) -> int:
    def count_bucket_rows(bucket, checks):
        yield {"candidate": 0, "scope": 0, "n": len(bucket.tags)}

    counts_df = check_pass.run(
        count_bucket_rows,
        lambda df, _: df.selectExpr("*", "0 AS candidate", "0L AS n").limit(1),
        "n bigint",
    )
    return sum(row.n for row in counts_df.collect())


def test_soft_rules_with_different_thresholds_are_refined_in_one_search(
    spark, monkeypatch
):
    calls = []
    original_tester_for = refinement.tester_for
    monkeypatch.setattr(
        refinement,
        "tester_for",
        lambda *args: calls.append(args) or original_tester_for(*args),
    )
    df = spark.range(8).selectExpr(
        "id", "0 AS a", "id div 4 AS half", "id > 4 AS flag", "int(id > 4) AS b"
    )
    rules_df = spark.range(2).selectExpr(
        "id AS rule_id",
        "'t' AS table_name",
        "'soft' AS kind",
        "array('a') AS lhs",
        "'b' AS rhs",
    )
    refinements_df = refinement.refine_rules(
        rules_df.selectExpr("*", "0.7D + rule_id / 5 AS threshold"), {"t": df}
    )
    assert set(to_multiset(refinements_df)) == {
        (0, ("half",)),
        (0, ("flag",)),
        (1, ("flag",)),
    }
    assert len(calls) == 1


def test_extensions_of_skewed_lhs_share_one_shuffle(readings, enlarge):
    dependencies = [
        Dependency.of(["sensor", name], "site") for name in ("x", "y", "z", "zone")
    ]
    expected = to_multiset(measure(readings, dependencies))
    enlarge()
    assert (
        count_bucketed_rows(
            CheckPass(PreparedTable(readings, readings.columns), dependencies)
        )
        < 1.5 * N_ROWS
    )
    assert to_multiset(measure(readings, dependencies)) == expected


def test_candidates_exceeding_max_distinct_skip_full_pass(readings, enlarge):
    routes = enlarge()
    valid_dependency = Dependency.of("sensor", "site")
    assert make_max_distinct_check(2)(
        readings, [valid_dependency, *candidates(["x", "y", "z"], 1)]
    ) == {valid_dependency}
    assert len([route for route in routes if route.share == 1]) == 1


def test_correlated_columns_are_measured_on_preaggregated_rows(readings, enlarge):
    dependencies = list(candidates(readings.columns, 1))
    correlated_columns = ["sensor", "site", "zone"]
    expected = to_multiset(measure(readings, dependencies))
    routes = enlarge()
    assert to_multiset(measure(readings, dependencies)) == expected
    assert sorted(len(route.columns) for route in routes) == [3, 3, 3, 4, 4, 4, 6, 6, 6]
    assert PreparedTable(readings, readings.columns).family == correlated_columns


def test_shuffle_partitions_are_capped_and_hot_rows_are_not_materialised(
    readings, enlarge, monkeypatch, capsys
):
    dependencies = list(candidates(["sensor", "site", "x", "y"], 1, ["x", "y"]))
    expected = to_multiset(measure(readings, dependencies))
    enlarge()
    assert to_multiset(measure(readings, dependencies)) == expected
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 400)
    plan = get_query_plan(measure(readings, dependencies), capsys)
    assert (
        re.findall(
            r"Exchange shufflepartitionidpassthrough.*, (\d+)\), REPARTITION", plan
        )
        == ["200"] * 4
    )
    assert "hashpartitioning(bucket" not in plan and "ExistingRDD" not in plan


def test_ranges_grouped_by_correlated_columns_use_preaggregated_min_max(
    readings, enlarge, monkeypatch
):
    dependencies = list(candidates(["sensor", "site", "zone"], 2, ["x", "y"]))
    row_counts = []
    readings = readings.withColumn(
        "y", expr("float(if(sensor = 5 OR y < 9, double('NaN'), y / 10))")
    )
    expected = to_multiset(measure_ranges(readings, dependencies))

    def record_row_count(df, *args):
        row_counts.append(df.count())
        return buckets.run_in_buckets(df, *args)

    enlarge()
    monkeypatch.setattr(passes, "run_in_buckets", record_row_count)
    assert to_multiset(measure_ranges(readings, dependencies)) == expected
    assert 0 < sum(row_counts) < N_ROWS / 50


def test_cross_partition_violations_are_found_without_full_pass(spark, enlarge):
    df = spark.range(0, N_ROWS, 1, 2).selectExpr("id", f"id % {N_ROWS // 2} AS place")
    routes = enlarge()
    frontier = Frontier(df.columns, [Dependency.of("place", "id")])
    assert search(testers.tester_for(df, df.columns, Exact()), frontier, 1) == []
    assert routes and all(route.share < 0.1 for route in routes)


def test_ranges_over_few_hot_groups_avoid_repartitioning(spark, enlarge, capsys):
    df = spark.range(0, N_ROWS, 1, 2).selectExpr(
        "id % 5 AS a", "nullif(id % 7, 0) AS b", "timestamp_seconds(id) AS at"
    )
    dependencies = list(candidates(["a", "b"], 2, ["at"]))
    expected = to_multiset(measure_ranges(df, dependencies))
    enlarge()
    ranges_df = measure_ranges(df, dependencies)
    assert "REPARTITION" not in get_query_plan(ranges_df, capsys)
    assert to_multiset(ranges_df) == expected


def test_hot_scope_does_not_amplify_shuffle_for_other_scopes(readings, enlarge):
    dependencies = list(candidates(["x", "y", "z"], 1))
    expected = to_multiset(compute_support(readings, "sensor", dependencies))
    enlarge()
    assert (
        count_bucketed_rows(
            CheckPass(
                PreparedTable(readings, ["x", "y", "z"], scope="sensor"), dependencies
            )
        )
        < 1.5 * N_ROWS
    )
    assert to_multiset(compute_support(readings, "sensor", dependencies)) == expected


def test_hot_scope_skips_full_pass_for_constants_and_refuted_candidates(
    readings, enlarge
):
    columns = ["site", "x", "y", "z"]
    dependencies = list(candidates(columns, 1))
    expected = to_multiset(compute_support(readings, "sensor", dependencies))
    routes = enlarge()
    assert to_multiset(compute_support(readings, "sensor", dependencies)) == expected
    hot_scope_df = PreparedTable(readings, columns, scope="sensor").rows.where(
        "scope = 0"
    )
    shuffled_counts = [
        hot_scope_df.where(route.selected).count()
        for route in routes
        if route.pivot != ("scope",)
    ]
    assert sum(shuffled_counts) < hot_scope_df.count()


def test_batch_with_many_violations_skips_full_pass_and_lookup(
    spark, enlarge, monkeypatch
):
    existing_df, batch_df = (
        spark.range(N_ROWS).selectExpr("id", f"id + {offset} AS value")
        for offset in (0, 1)
    )
    routes = enlarge()
    monkeypatch.setattr(
        passes, "Lookup", lambda *_: pytest.fail("the batch's values were stored")
    )
    assert (
        update_dependencies([Dependency.of("id", "value")], existing_df, batch_df) == []
    )
    assert routes and all(route.share < 0.1 for route in routes)


@pytest.mark.parametrize("kind", ["soft", "delta"])
def test_rules_with_common_lhs_column_share_one_shuffle(readings, enlarge, kind):
    dependencies = [
        Dependency.of("sensor", "x"),
        Dependency.of(["sensor", "x"], "y"),
        Dependency.of("sensor", "sensor"),
    ]
    thresholds = (-math.inf, -1.0, 0.0, 0.5, 1.0, 2900.0, math.inf)
    rules = [
        Rule("readings", kind, dependency, threshold)
        for dependency in dependencies
        for threshold in thresholds
    ]
    readings = readings.withColumn("y", expr("if(y < 500, NULL, y / 1000)"))
    expected = count_violations(readings, rules)
    routes = enlarge()
    assert count_violations(readings, rules) == expected
    assert len([route for route in routes if route.share == 1]) == 1


def test_uploads_are_materialised_as_text_and_parsed_during_validation(
    spark, monkeypatch
):
    materialised_dtypes = set()
    monkeypatch.setattr(
        uploads,
        "materialise",
        lambda df: materialised_dtypes.update(df.dtypes) or materialise(df),
    )
    # Synthetic CSV files with leading and trailing empty fields.
    upload_rows = [(1, "a,b\n,1\n,1.1\nx,5\nx,"), (2, "a,b\n"), (3, "a,b\nx,1\nx,2")]
    result_df = uploads.discover_deltas_in_uploads(
        create_literal_table(spark, upload_rows, "upload_id bigint, body string"),
        max_lhs=1,
    )
    assert to_multiset(result_df.select("upload_id", "lhs", "rhs", "kind")) == {
        (1, ("a",), "b", "number"): 1
    }
    assert {
        column for column in materialised_dtypes if column[0] in ("cells", "values")
    } == {("cells", "string")}


def test_all_hot_periods_use_one_capped_shuffle_per_pivot(
    readings, enlarge, monkeypatch, capsys
):
    df = readings.withColumn("period", expr("x % 3"))
    dependencies = list(candidates(["x", "y", "z"], 1))
    expected = to_multiset(check_by_scope(df, "period", dependencies))
    enlarge()
    monkeypatch.setattr(testers, "DIRECT_WORK", math.inf)
    assert to_multiset(check_by_scope(df, "period", dependencies)) == expected
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 400)
    plan = get_query_plan(check_by_scope(df, "period", dependencies), capsys)
    assert (
        re.findall(
            r"Exchange shufflepartitionidpassthrough.*, (\d+)\), REPARTITION", plan
        )
        == ["200"] * 3
    )


@pytest.mark.parametrize("n_hot", [0, 3000])
def test_hot_period_and_global_checks_share_one_shuffle(
    spark, enlarge, monkeypatch, n_hot
):
    # Synthetic data: each `lap` has one key in each of three periods, and every 20th key is noisy.
    df = spark.range(0, N_ROWS, 1, 2).selectExpr(
        f"if(id < {n_hot}, id % 3, id div 2) AS key",
        *(
            "nullif(key % 3, 0) AS period",
            "key div 3 AS lap",
            "-key AS twin",
            "key % 50 AS site",
            "site div 2 AS zone",
        ),
        *("if(key % 20 = 0, id, key) AS noisy", "if(id = 8000, -1, key) AS stray"),
    )
    dependencies = sorted(
        parse_dependencies(
            "key,lap->twin lap->key lap->stray site->zone noisy,site->zone twin->noisy"
        )
    )
    routes = enlarge()
    monkeypatch.setattr(testers, "SCREEN_ROWS", 0)
    assert to_multiset(detect_drift(df, "period", dependencies)) == {
        (("key", "lap"), "twin", 3, (), True): 1,
        (("lap",), "key", 3, (), False): 1,
        (("lap",), "stray", 2, (1,), False): 1,
        (("site",), "zone", 3, (), True): 1,
        (("noisy", "site"), "zone", 3, (), True): 1,
    }
    # The two narrow routes carry only sites and zones, which are pre-aggregated before the shuffle.
    assert sorted(len(route.columns) for route in routes if route.share == 1) == [
        2,
        3,
        5,
    ]


def test_pass_skips_scopes_with_all_candidates_resolved(readings):
    table = PreparedTable(
        readings.withColumn("period", expr("z % 3")), ["x", "y", "z"], scope="period"
    )
    hashes = dict(
        table.rows.selectExpr("scope", passes.SCOPE_HASH).distinct().collect()
    )
    resolved = {
        Dependency.of("x", "y"): {hashes[0], hashes[1]},
        Dependency.of("x", "z"): {hashes[1], hashes[2]},
    }
    assert (
        count_bucketed_rows(CheckPass(table, resolved, settled=resolved))
        == readings.where("z % 3 != 1").count()
    )


def test_majority_vote_over_small_groups_uses_one_shuffle(
    readings, enlarge, monkeypatch, capsys
):
    df = readings.withColumn("id", xxhash64("x", "y", "z"))
    plans = []
    signals = [
        clues.ErrorSignal(Dependency.of(["sensor", "x"], rhs), Exact()) for rhs in "yz"
    ]
    expected = to_multiset(clues.find_signal_violations(df, "id", signals))

    def record_plan(left_df, violations_df, join_keys):
        plans.append(get_query_plan(violations_df, capsys))
        return attach(left_df, violations_df, join_keys)

    enlarge()
    monkeypatch.setattr(clues, "attach", record_plan)
    assert (
        expected
        and to_multiset(clues.find_signal_violations(df, "id", signals)) == expected
    )
    assert [plan.count("Exchange") for plan in plans] == [1]


def test_probed_rows_are_shuffled_per_lhs_not_per_candidate(readings, capsys):
    subset_df = readings.where("z < 1000")
    dependencies = list(candidates(["sensor", "zone", "x"], 2))
    estimates_df = estimate_row_shares(subset_df, dependencies)
    assert not re.search(
        r"hashpartitioning\(candidate#\d+, group", get_query_plan(estimates_df, capsys)
    )
    estimated, exact = (
        {(*x.lhs, x.rhs): x.row_share for x in df.collect()}
        for df in (estimates_df, measure(subset_df, dependencies))
    )
    assert estimated == pytest.approx(exact) and estimated["sensor", "zone"] == 1
