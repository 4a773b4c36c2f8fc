"""Tests for column expressions, using Python's decimal arithmetic as the reference."""

from __future__ import annotations

from datetime import datetime
from decimal import ROUND_HALF_EVEN, Decimal
from random import Random

import pytest
from pyspark.sql.functions import col

from depmine.functions.numbers import (
    decimal_range,
    format_fixed_point,
    range_exceeds,
    round_half_even,
)
from depmine.functions.text import PARSED_DECIMAL, parse, plain_number, text_class
from depmine.functions.times import hour_start
from depmine.sources.tables import create_literal_table
from tests.brute_force import exceeds_tolerance

# Synthetic, deliberately malformed inputs.
INVALID_NUMBERS = [
    "",
    " 5",
    "5\n",
    "5.",
    ".5",
    "1e3",
    "nan",
    "21,5",
    "12abc",
    "１２",
    "1+1",
    "1" * 19,
]
INVALID_TIMESTAMPS = [
    "2018-02-30T08:15:00",
    "2018-01-01T24:00:00",
    "2018-01-01 10:00:00",
    "2018-01-01T10:00:00Z",
    "2018-01-01",
]


def evaluate(spark, expression, values, data_type="string"):
    df = create_literal_table(spark, [[value] for value in values], f"x {data_type}")
    return df.select(expression(col("x"))).toArrow()[0].to_pylist()


def test_parses_only_valid_numbers_and_timestamps(spark):
    assert evaluate(spark, lambda x: parse(x, "double"), ["+5.10", "-007"]) == [5.1, -7]
    assert set(evaluate(spark, text_class, INVALID_NUMBERS + INVALID_TIMESTAMPS)) == {
        "other"
    }
    classes = evaluate(spark, text_class, ["-1", "1.0", "2020-02-29T23:59:59", None])
    assert classes == ["integer", "decimal", "time", None]


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    [hour] = evaluate(
        spark, lambda x: hour_start(parse(x, "timestamp_ntz")), ["2018-03-11T02:30:00"]
    )
    assert hour == datetime(2018, 3, 11, 2)


def test_normalized_strings_match_iff_numbers_are_equal(spark):
    texts = ["0", "-0.0", "1", "10", "+010.00", "1.5", "1.50", "0.1"]
    texts += ["0.0000000001", "0.00000000010", "0.000000000000000001"]
    normalized = evaluate(spark, plain_number, texts)
    assert (
        len(set(zip(normalized, map(Decimal, texts))))
        == len(set(normalized))
        == len(set(map(Decimal, texts)))
    )


def test_format_fixed_point(spark):
    texts = ["44.1225", "44.1235", "-0.0004", "1234567.0005", "-7", "-999.9995"]
    formatted = evaluate(
        spark, lambda x: format_fixed_point(x.cast(PARSED_DECIMAL), 3), texts
    )
    assert formatted == [
        "44.122",
        "44.124",
        "0.000",
        "1,234,567.000",
        "-7.000",
        "-1,000.000",
    ]


@pytest.mark.parametrize("decimals", [0, 3, 5])
def test_rounding_uses_shortest_decimal_representation(spark, decimals):
    rng = Random(0)
    values = [
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(12), decimals + 1)
        for _ in range(2_000)
    ]
    expected = [
        float(Decimal(repr(x)).quantize(Decimal(10) ** -decimals, ROUND_HALF_EVEN))
        for x in values
    ]
    assert (
        evaluate(spark, lambda x: round_half_even(x, decimals), values, "double")
        == expected
    )


def test_ranges_use_decimal_subtraction(spark):
    rng = Random(0)
    lower_bounds = [
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(9), rng.choice([1, 2, 7]))
        for _ in range(2_000)
    ]
    pairs = [
        [low, round(low + rng.choice([0, 0.1, 0.1000001, 0.0999999]), 7)]
        for low in lower_bounds
    ]
    diffs = [Decimal(repr(high)) - Decimal(repr(low)) for low, high in pairs]
    assert evaluate(
        spark, lambda x: decimal_range(x[0], x[1]), pairs, "array<double>"
    ) == list(map(float, diffs))
    actual = evaluate(
        spark, lambda x: range_exceeds(x[0], x[1], 0.1), pairs, "array<double>"
    )
    assert actual == [diff > Decimal("0.1") for diff in diffs]


@pytest.mark.parametrize("limit", [0.0, 0.1, 1e-30, 2e23])
def test_boundary_comparisons_are_exact_at_any_magnitude(spark, limit):
    magnitudes = [
        0.0,
        1e-300,
        1e-30,
        2e-30,
        1e-17,
        0.1,
        0.10000000000000002,
        1e17,
        1e23,
        2e23,
        3e23,
        1.7e308,
    ]
    pairs = [
        [low, high]
        for low in [*magnitudes, *(-value for value in magnitudes)]
        for high in magnitudes
        if low <= high
    ]
    actual = evaluate(
        spark, lambda x: range_exceeds(x[0], x[1], limit), pairs, "array<double>"
    )
    assert actual == [exceeds_tolerance(pair, limit, strict=False) for pair in pairs]
