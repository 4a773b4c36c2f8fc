"""Test whole-table and per-scope dependency discovery against a worked example and a brute-force reference."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import stddev

from depmine import (
    Delta,
    Dependency,
    Exact,
    Soft,
    discover,
    discover_by,
    discover_keys,
    discover_where,
    discover_with,
)
from depmine.criteria import NULL_POLICIES
from depmine.sources.tables import read_csv, create_literal_table
from tests import brute_force
from tests.support import dependencies, parse_dependencies

# Twelve rows with two integer, two string and two floating-point columns, small enough to check by hand.
EXAMPLE_CSV = """I1,I2,S1,S2,N1,N2
0,0,a,a,1.1,1.1
0,0,a,a,1.1,1.1
0,0,a,a,1.2,1.2
1,1,b,b,2.1,2.1
1,1,b,b,2.2,2.2
1,2,b,a,2.2,2.3
2,2,c,c,3.2,3.2
2,2,c,c,3.2,3.2
2,2,c,c,3.2,3.2
2,2,c,c,3.2,3.2
2,2,c,c,3.1,3.1
2,1,c,a,3.1,3.1
"""
INTEGER_RHS_DEPENDENCIES = (
    "S1->I1 N1->I1 N2->I1 I2,S2->I1 I1,S2->I2 S1,S2->I2 N1,S2->I2 N2,S2->I2"
)
EXACT_DEPENDENCIES = f"""{INTEGER_RHS_DEPENDENCIES} I1->S1 N1->S1 N2->S1 I2,S2->S1 I1,I2->S2 I2,S1->S2 I2,N1->S2 I2,N2->S2
    N2->N1 I2,N1->N2 N1,S2->N2"""
STRICT_DELTA_DEPENDENCIES = f"{INTEGER_RHS_DEPENDENCIES} N2->N1 N1->N2"
DELTA_DEPENDENCIES = f"{STRICT_DELTA_DEPENDENCIES} I1->N1 S1->N1 I2,S2->N1 I1,I2->N2 I1,S2->N2 I2,S1->N2 I2,S2->N2 S1,S2->N2"

COLUMNS = ["key", "a.b", "`label`", "number", "time"]
SCHEMA = "part string, key bigint, `a.b` int, ```label``` string, number double, time timestamp_ntz"
MEASURABLE_COLUMNS = ["key", "a.b", "number", "time"]
CRITERIA = [
    *map(Exact, NULL_POLICIES),
    Soft(0.7),
    Soft(0.9, weighted=True),
    Delta(),
    Delta(strict=True),
]


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("example") / "example.csv"
    path.write_text(EXAMPLE_CSV, encoding="utf-8-sig", newline="\r\n")
    return read_csv(spark, str(path), infer=True)


def generate_noisy_rows(seed: int) -> list[dict]:
    """Generate rows where most columns approximately depend on a skewed key (one value covers about a third)."""
    rng, rows = Random(seed), []
    for _ in range(160):
        key = rng.choice([0] * 7 + list(range(14)))
        variant = rng.choice([0, 0, 0, 1, None])
        is_outlier = rng.random() < 0.05
        row = {
            "part": rng.choice(["x", "y", None]),
            "key": None if key == 5 else key,
            "a.b": variant,
            "`label`": None if is_outlier else ["a", "A", "", "a "][key % 4],
            "number": {1: math.nan, 2: rng.choice([0.0, -0.0])}.get(
                key, round(key + 0.1 * bool(variant), 1)
            ),
            "time": datetime(2018, 3, 11, 2, key)
            + timedelta(seconds=6 if is_outlier else 5 * (variant is None)),
        }
        rows.append(row)
    return rows


def to_dataframe(spark, rows: list[dict]):
    return create_literal_table(
        spark, [row.values() for row in rows], SCHEMA
    ).repartition(3)


@pytest.mark.parametrize(
    ("criterion", "expected"),
    [
        (Exact(), EXACT_DEPENDENCIES),
        (Soft(), EXACT_DEPENDENCIES),
        (Delta(), DELTA_DEPENDENCIES),
        (Delta(strict=True), STRICT_DELTA_DEPENDENCIES),
    ],
    ids=["exact", "soft", "delta", "strict delta"],
)
def test_worked_example(example, criterion, expected):
    assert dependencies(discover(example, criterion)) == parse_dependencies(expected)


def test_worked_example_without_pruning(example):
    actual = dependencies(discover(example, minimal=False))
    minimal = parse_dependencies(EXACT_DEPENDENCIES)
    assert len(actual) == 84
    assert minimal <= actual and all(
        dependency.follows_from(minimal) for dependency in actual
    )


def test_worked_example_with_weighted_soft_criterion(example):
    actual = dependencies(discover(example, Soft(weighted=True)))
    assert len(actual) == 22
    assert parse_dependencies("I1->S2 I2->S1 S1->S2 S2->S1 S2->I1 S1->I2") <= actual


@pytest.mark.parametrize("criterion", CRITERIA, ids=repr)
def test_discovery_matches_brute_force(spark, either_size, criterion):
    rows = generate_noisy_rows(1)
    targets = MEASURABLE_COLUMNS if isinstance(criterion, Delta) else None
    expected = brute_force.discover(rows, COLUMNS, criterion, targets, max_lhs=None)
    assert expected
    assert (
        dependencies(
            discover(
                to_dataframe(spark, rows), criterion, exclude=["part"], max_lhs=None
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "criterion", [Exact("complete"), Soft(0.9, weighted=True), Delta()], ids=repr
)
def test_discovery_per_scope_matches_brute_force(spark, either_size, criterion):
    rows = generate_noisy_rows(2)
    targets = MEASURABLE_COLUMNS if isinstance(criterion, Delta) else None
    expected = {
        (part, dependency)
        for part in ("x", "y", None)
        for dependency in brute_force.discover(
            [row for row in rows if row["part"] == part], COLUMNS, criterion, targets
        )
    }
    actual = discover_by(
        to_dataframe(spark, rows), "part", criterion, exclude=["part"]
    ).collect()
    assert {(part, Dependency.of(lhs, rhs)) for part, lhs, rhs in actual} == expected


def test_soft_dependency_can_fail_when_lhs_is_extended(spark):
    df = create_literal_table(
        spark, [(1, 1, 1)] * 4 + [(1, 2, 1), (1, 2, 2)], "a int, b int, c int"
    )
    actual = dependencies(discover(df, Soft(), minimal=False))
    assert (
        Dependency.of("a", "c") in actual
        and Dependency.of(["a", "b"], "c") not in actual
    )


def test_delta_boundary_is_consistent_for_hot_and_regular_keys(spark, either_size):
    df = create_literal_table(spark, [(1, -1e-30), (1, 0.1)] * 200, "k int, x double")
    assert dependencies(discover(df, Delta({"x": 0.1}))) == set()


def test_non_minimal_candidates_are_pruned_before_custom_check(example):
    checked = []

    def check(df, candidates):
        checked.extend(candidates)
        return [candidate for candidate in candidates if "S1" in candidate.lhs]

    assert dependencies(
        discover_with(example, check, targets=["N1"])
    ) == parse_dependencies("S1->N1")
    assert [lhs for lhs, _ in checked if "S1" in lhs] == [("S1",)] and len(
        checked
    ) == len(set(checked))


def test_all_column_types(spark):
    timestamp = datetime(2018, 11, 4, 4, 29, 58, tzinfo=UTC)
    day = date(2018, 1, 1)
    schema = "k tinyint, f float, d decimal(30,20), day date, at timestamp, raw binary, flag boolean, list array<int>"
    data = [
        (1, 2.1, Decimal("0"), day, timestamp, b"a", True, [1]),
        (
            1,
            2.2,
            Decimal("0.10000000000000000001"),
            day,
            timestamp + timedelta(seconds=5),
            b"a",
            None,
            [1],
        ),
        (
            2,
            2.5,
            None,
            day + timedelta(days=1),
            timestamp + timedelta(hours=1),
            b"",
            False,
            [1, None],
        ),
        (2, 2.5, Decimal("7"), None, None, None, False, None),
    ]
    df = create_literal_table(spark, data, schema)
    rows = [dict(zip(df.columns, row)) for row in data]
    assert dependencies(discover(df)) == brute_force.discover(rows, df.columns)
    assert dependencies(discover(df, Delta())) == brute_force.discover(
        rows, df.columns, Delta(), df.columns[:5]
    )


def test_discovery_with_custom_group_predicate(example):
    def is_constant(rhs):
        return F.min(rhs) == F.max(rhs)

    assert dependencies(discover_where(example, is_constant)) == parse_dependencies(
        EXACT_DEPENDENCIES
    )
    low_stddev_df = discover_where(
        example, lambda rhs: stddev(rhs) < 0.06, targets=["N1"], max_lhs=1
    )
    assert dependencies(low_stddev_df) == parse_dependencies("I1->N1 S1->N1 N2->N1")


def test_key_discovery_ignores_duplicate_rows(spark):
    df = create_literal_table(
        spark,
        [(1, 1, "x"), (1, 1, "x"), (1, 2, "x"), (2, 1, None)],
        "a int, b int, c string",
    )
    assert sorted(row.key for row in discover_keys(df).collect()) == [
        ["a", "b"],
        ["b", "c"],
    ]


def test_single_column_has_no_dependencies_and_is_a_key(spark):
    assert discover(spark.range(3)).isEmpty()
    assert [row.key for row in discover_keys(spark.range(3)).collect()] == [["id"]]


@pytest.mark.parametrize(
    "mistake",
    [
        lambda df: discover(df, exclude=["misspelt"]),
        lambda df: discover(df, max_lhs=0),
        lambda df: discover(df, Delta({"S1": 1})),
        lambda df: discover(df, Delta(0, strict=True)),
        lambda df: discover(df, Delta(-1)),
        lambda df: discover(df, Soft(80)),
        lambda df: discover(df, Exact("skip")),
    ],
)
def test_invalid_arguments_raise_value_error(example, mistake):
    with pytest.raises(ValueError):
        mistake(example)
