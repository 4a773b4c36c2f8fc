"""Estimates must stay within their error bounds, and sampling must be deterministic."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from depmine import candidates, measure
from depmine.profiling import estimates, jobs
from depmine.profiling.sampling import first_rows_by_index, sample_groups
from depmine.sources.schemas import ATTRIBUTES, MEASURES
from depmine.sources.tables import load
from tests import brute_force
from tests.support import to_multiset, canonical, read_table_rows


@pytest.fixture(params=["small_data", "odd_data", "empty_data"])
def folder(request, monkeypatch):
    monkeypatch.setattr(estimates, "SKETCHES_PER_MERGE", 1)
    return request.getfixturevalue(request.param)


def test_approx_group_counts_are_within_error_bounds(spark, folder):
    rows = read_table_rows(folder, "readings")
    actual = jobs.approx_group_counts(spark, folder).collect()
    assert len(actual) == 162
    for column_set, _, estimate in actual:
        exact = len(
            {canonical([row[name] for name in column_set.split(",")]) for row in rows}
        )
        assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_frequent_values_are_within_error_bounds(spark, folder):
    rows = read_table_rows(folder, "readings_text")
    exact = Counter((name, row[name]) for row in rows for name in ATTRIBUTES)
    actual = {
        (name, value): count
        for name, value, count in jobs.approx_frequent_values(spark, folder).collect()
    }
    assert {
        item for item, count in exact.items() if count >= 0.01 * len(rows)
    } <= actual.keys()
    for item, count in actual.items():
        assert abs(count - exact[item]) <= 0.005 * len(rows) <= exact[item]


def test_approx_range_quantiles_are_within_error_bounds(spark, folder):
    valid_rows = [
        row
        for row in read_table_rows(folder, "readings")
        if row["sensor_id"] is not None and row["ts"]
    ]
    rows = [row | {"hour": row["ts"].replace(minute=0, second=0)} for row in valid_rows]
    ranges = {}
    for name in MEASURES:
        groups = brute_force.group_rhs_values(rows, ["sensor_id", "hour"], name)
        finite_groups = [
            [value for value in group if value is not None and math.isfinite(value)]
            for group in groups
        ]
        ranges[name] = sorted(
            max(group) - min(group) for group in finite_groups if len(group) > 1
        )

    actual = jobs.approx_range_quantiles(spark, folder).collect()
    assert len(actual) == 3 * sum(map(bool, ranges.values()))
    for name, percentile, n_groups, estimate in actual:
        low, high = (
            ranges[name][math.ceil(n_groups * (percentile + error) / 100) - 1]
            for error in (-0.5, 0.5)
        )
        assert n_groups == len(ranges[name]) and low <= estimate <= high


def test_approx_row_shares_are_exact_for_small_table(spark, odd_data):
    rows = read_table_rows(odd_data, "readings")
    actual = jobs.approx_row_shares(spark, odd_data).collect()
    assert len(actual) == 224
    for lhs, rhs, share in actual:
        assert share == sum(
            map(max, brute_force.value_counts(rows, lhs.split(","), rhs))
        ) / len(rows)


def test_approx_row_shares_are_within_error_bounds_when_rows_exceed_probes(
    spark, medium_data
):
    readings_df = load(spark, medium_data, "readings")
    metrics = measure(readings_df, candidates(ATTRIBUTES, 2)).collect()
    exact = {(",".join(row.lhs), row.rhs): row.row_share for row in metrics}
    estimated = {
        (lhs, rhs): share
        for lhs, rhs, share in jobs.approx_row_shares(spark, medium_data).collect()
    }
    assert readings_df.count() > 2 * estimates.PROBES and estimated == pytest.approx(
        exact, abs=0.02
    )
    assert {
        estimated[candidate] for candidate, share in exact.items() if share == 1
    } == {1}


@pytest.mark.parametrize(
    "index", ["id", "id * 389 % 1000"], ids=["in order", "shuffled"]
)
@pytest.mark.parametrize("n_rows", [1, 15, 50, 51])
def test_first_rows_are_independent_of_physical_order(
    spark, as_if_large, index, n_rows
):
    df = spark.range(0, 1_000, 1, 20).selectExpr(f"{index} AS index")
    assert [
        row[0] for row in first_rows_by_index(df, "index", n_rows).collect()
    ] == list(range(n_rows))


def test_sampled_groups_are_complete_and_independent_of_other_rows(spark):
    df = spark.range(6_000).selectExpr("nullif(id % 2000, 0) AS key")
    sampled = to_multiset(sample_groups(df, ["key"], 0.1, seed=3))
    assert set(sampled.values()) == {3} and len(sampled) == pytest.approx(200, abs=50)
    assert (
        to_multiset(sample_groups(df.distinct(), ["key"], 0.1, seed=3)).keys()
        == sampled.keys()
    )
    assert to_multiset(sample_groups(df, ["key"], 0.1, seed=4)).keys() != sampled.keys()
    assert [sample_groups(df, ["key"], fraction).count() for fraction in (0, 1)] == [
        0,
        6_000,
    ]


def test_sample_jobs_write_full_rows_and_register_view(spark, small_data, tmp_path):
    sample_df = jobs.group_preserving_sample(
        spark, small_data, str(tmp_path / "sample"), fraction=0.5
    )
    written = to_multiset(spark.read.parquet(str(tmp_path / "sample")))
    assert (
        written <= to_multiset(load(spark, small_data, "readings"))
        and written.total() == sample_df.count() > 0
    )
    assert to_multiset(
        jobs.head_sample(spark, small_data, view="trial")
    ) == to_multiset(spark.table("trial"))
