"""Tests for operator correctness and skew handling when one key has a third of all rows."""

from __future__ import annotations

import math
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, sort_array, spark_partition_id

from depmine import Dependency, candidates, check, measure
from depmine.operators import buckets, joins, skew
from depmine.operators.graphs import connected_components, greedy_matching
from depmine.operators.grouping_sets import group_by_sets
from depmine.operators.passes import CheckPass
from depmine.operators.percentiles import nearest_rank_percentile
from depmine.operators.prepared import PreparedTable
from depmine.sources.tables import load, create_literal_table
from tests.support import to_multiset

N_ROWS = 90_000


@pytest.fixture
def skewed(spark):
    return spark.range(0, N_ROWS, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 5000) AS key", "id % 7 AS small"
    )


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_skew_estimate_lists_hot_values_up_to_limit(skewed, monkeypatch):
    monkeypatch.setattr(skew, "HOT_BYTES", 200_000)
    monkeypatch.setattr(skew, "MOST_LISTED", 3)
    estimate = skew.estimate_skew(skewed, skewed.columns)
    assert estimate.n_rows == pytest.approx(N_ROWS, rel=0.2)
    assert [len(column.hot_hashes) for column in estimate.columns.values()] == [0, 1, 3]
    assert [column.hot_share for column in estimate.columns.values()] == [
        0,
        pytest.approx(1 / 3, abs=0.1),
        1,
    ]


def count_rows_by_route(df, candidate: Dependency) -> list:
    def count_bucket_rows(bucket, checks):
        yield {"candidate": 0, "route": "bucket", "n": bucket.tags.sum()}

    def count_hot_rows(hot_df, dependencies):
        return hot_df.selectExpr("0 AS candidate", "'hot' AS route", "sum(tag) AS n")

    check_pass = CheckPass(PreparedTable(df, candidate.columns), [candidate])
    return check_pass.run(
        count_bucket_rows, count_hot_rows, "route string, n bigint"
    ).collect()


def test_hot_groups_bypass_buckets_without_losing_rows(skewed, monkeypatch):
    monkeypatch.setattr(skew, "HOT_BYTES", 200_000)
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 100_000)
    counts = count_rows_by_route(skewed, Dependency.of("key", "id"))
    assert sum(row.n for row in counts) == N_ROWS
    assert max(row.n for row in counts if row.route == "bucket") < N_ROWS / 20


def test_low_cardinality_columns_are_hashed_in_pairs(spark, monkeypatch):
    exprs = (
        "if(id % 3 = 0, NULL, id % 13) AS a",
        "if(id % 3 = 0, 0, id % 11) AS b",
        "id % 2 AS c",
        "id % 143 AS d",
    )
    df = spark.range(0, N_ROWS, 1, 4).selectExpr(*exprs)
    dependencies = list(candidates(df.columns, 3))
    expected = sorted(measure(df, dependencies).collect())

    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 0.25)
    monkeypatch.setattr(skew, "HOT_BYTES", 100_000)
    monkeypatch.setattr(skew, "MOST_LISTED", 3)
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 50_000)
    counts = count_rows_by_route(df, Dependency.of(["a", "b"], "c"))
    assert sum(row.n for row in counts) == N_ROWS
    assert [row.n for row in counts if row.route == "hot"] == [N_ROWS / 3]
    assert max(row.n for row in counts if row.route == "bucket") < N_ROWS / 20
    assert sorted(measure(df, dependencies).collect()) == expected


def test_candidates_share_one_column_pruned_scan(spark, small_data, capsys):
    readings_df = load(spark, small_data, "readings")
    for result_df in (
        measure(readings_df, candidates(["lat", "lon"], 1)),
        check(readings_df, ["lat"], "lon"),
    ):
        plan = get_query_plan(result_df, capsys)
        assert plan.count("FileScan") == 1
        assert "ReadSchema: struct<lat:double,lon:double>" in plan


def test_pass_runs_no_python_udf_before_shuffle(spark, small_data, capsys):
    plan = get_query_plan(
        measure(
            load(spark, small_data, "readings"), candidates(["lat", "lon", "ts"], 2)
        ),
        capsys,
    )
    assert plan.count("Arrow") == 1 and plan.index(
        "FlatMapGroupsInArrow"
    ) < plan.rindex("Exchange")


def test_large_lookup_avoids_broadcast_and_spreads_hot_key_across_partitions(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.createDataFrame(skewed.toArrow()).repartition(32, "id")
    lookup = joins.Lookup(df.groupBy("key").agg(F.count("*").alias("n")), ["key"])
    partition_sizes = [
        count
        for _, count in lookup.join(df).groupBy(spark_partition_id()).count().collect()
    ]
    assert not lookup.is_small()
    assert sum(partition_sizes) == N_ROWS and max(partition_sizes) < N_ROWS / 6


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookups_match_null_and_nan(spark, either_size, how):
    df = create_literal_table(
        spark, [[key] for key in [None, None, math.nan, 0.0, -0.0, 1.0]], "key double"
    )
    lookup_df = create_literal_table(
        spark,
        [(None, "null"), (math.nan, "nan"), (0.0, "zero")],
        "key double, name string",
    )
    expected_df = df.join(
        lookup_df.withColumnRenamed("key", "other"), expr("key <=> other"), how
    ).drop("other")
    assert to_multiset(joins.attach(df, lookup_df, ["key"], how)) == to_multiset(
        expected_df
    )


def test_grouping_sets_are_not_limited_to_64_columns(spark):
    df = spark.range(200).selectExpr(*[f"id % {i + 1} AS c{i}" for i in range(70)])
    counts_df = (
        group_by_sets(df, [[name] for name in df.columns])
        .count()
        .groupBy("side")
        .count()
    )
    assert dict(counts_df.collect()) == {i: i + 1 for i in range(70)}


def test_connected_components_of_chain_star_and_self_loop(
    spark, either_size, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1 << 20)
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(100, n) for n in range(101, 130)]
        + [(-1, -1)]
    )
    by_component = connected_components(
        create_literal_table(spark, edges, "a bigint, b bigint")
    ).groupBy("component")
    components = sorted(
        nodes
        for _, nodes in by_component.agg(sort_array(collect_list("node"))).collect()
    )
    assert components == [[-1], list(range(41)), list(range(100, 130))]


def test_greedy_matching_selects_disjoint_edges_by_descending_weight(
    spark, either_size
):
    rng = Random(0)
    pairs = rng.sample([(a, b) for a in range(8) for b in range(8)], 30)
    edges = [(a, b, 100 - rank) for rank, (a, b) in enumerate(pairs)]
    expected = []
    for a, b, weight in edges:
        if all(
            a != matched_edge[0] and b != matched_edge[1] for matched_edge in expected
        ):
            expected.append((a, b, weight))
    matching_df = greedy_matching(
        create_literal_table(spark, edges, "a bigint, b bigint, weight bigint")
    )
    assert sorted(matching_df.collect()) == sorted(expected)


@pytest.mark.parametrize("percent", [1, 50, 95, 100])
def test_nearest_rank_percentile(spark, percent):
    values = sorted(float(i * i % 37) for i in range(201))
    df = create_literal_table(spark, [[value] for value in [*values, None]], "x double")
    assert (
        nearest_rank_percentile(df, "x", percent)
        == values[math.ceil(201 * percent / 100) - 1]
    )
