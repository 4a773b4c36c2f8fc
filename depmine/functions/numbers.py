"""Arithmetic on doubles with decimal semantics, so that 2.2 - 2.1 is exactly 0.1.

Decimal arithmetic is slow, so each function uses a double-precision fast path wherever that provably gives the same
result, which covers nearly all rows.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bround,
    coalesce,
    concat_ws,
    exists,
    format_number,
    format_string,
    get,
    greatest,
    least,
    lit,
    rint,
    signum,
    split,
    transform,
    when,
)

# Reserves one digit of precision so that Spark can add or subtract two such values without rounding.
EXACT_DECIMAL = "decimal(37,20)"
EXACT_LIMIT = 1e17

# Conservative bound on the relative error of a double-precision subtraction.
DOUBLE_EPSILON = 1e-12

# Below this magnitude, a number with six decimal places has at most 15 digits, all of which a double preserves.
MODERATE_MAGNITUDE = 1e9
MILLION = 1e6


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def as_decimal(value: Column) -> Column:
    """Cast a double to its shortest round-trip decimal, or null if its magnitude is at least EXACT_LIMIT."""
    return value.try_cast(EXACT_DECIMAL)


def exact_literal(number: float) -> Column:
    """Create a decimal literal for the number as written, falling back to a double if it is out of range."""
    in_range = abs(number) < EXACT_LIMIT
    return lit(Decimal(repr(round(number, 20)))) if in_range else lit(float(number))


def decimal_range(low: Column, high: Column) -> Column:
    """Compute high - low for two doubles with decimal semantics and return the nearest double."""
    fast_path = (_to_millionths(high) - _to_millionths(low)) / MILLION
    return coalesce(
        fast_path, (as_decimal(high) - as_decimal(low)).cast("double"), high - low
    )


def range_exceeds(low: Column, high: Column, limit: float) -> Column:
    """Check whether high - low exceeds the limit, using decimal semantics."""
    diff = high - low
    near_limit = F.abs(diff - limit) <= (F.abs(low) + F.abs(high)) * DOUBLE_EPSILON
    fast_path = _to_millionths(high) - _to_millionths(low) > _to_millionths(
        lit(float(limit))
    )
    exact = coalesce(fast_path, _sum_is_positive(array(high, -low, lit(-float(limit)))))
    return coalesce(when(near_limit, exact), diff > limit)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round a double half-even based on its shortest decimal representation, normalizing negative zero."""
    scaled = value * 10**decimals
    nearest = rint(scaled)
    far_from_tie = (F.abs(scaled) < MODERATE_MAGNITUDE) & (
        F.abs(scaled - nearest) < 0.499
    )
    return (
        when(far_from_tie, nearest / 10**decimals).otherwise(bround(value, decimals))
        + 0.0
    )


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format a decimal with thousands separators, rounded half-even to at most six places. Zero has no sign."""
    # format_number is slow, so use it only for values that may need a thousands separator.
    rounded = bround(value, decimals)
    return when(F.abs(value) < 999, rounded.cast("string")).otherwise(
        format_number(rounded, decimals)
    )


def _to_millionths(value: Column) -> Column:
    """Convert to a whole number of millionths, or null unless that exactly matches the shortest decimal form."""
    scaled = rint(value * MILLION)
    return when(
        (F.abs(value) < MODERATE_MAGNITUDE) & (scaled / MILLION == value), scaled
    )


def _sum_is_positive(terms: Column) -> Column:
    """Check whether the decimal sum of three doubles of any magnitude is positive; null if any is not finite.

    The terms are rescaled so that the largest has one integer digit. A term that then underflows 35 decimal places
    affects the result only if the other two cancel, so only its sign matters.
    """

    def split_scientific(term: Column) -> Column:
        texts = [format_string(f"%.{decimals}e", term) for decimals in (14, 15, 16)]
        return split(
            coalesce(*[when(text.try_cast("double") == term, text) for text in texts]),
            "e",
        )

    def is_positive(parts: Column) -> Column:
        max_exponent = array_max(
            transform(
                parts, lambda x: when(x[0].try_cast("double") != 0, get_exponent(x))
            )
        )

        def rescale(part: Column) -> Column:
            shift = greatest(get_exponent(part) - max_exponent, lit(-35))
            return concat_ws("e", part[0], least(shift, lit(0))).try_cast(
                "decimal(36,35)"
            )

        return exists(
            array(transform(parts, rescale)), lambda x: signum(x[0] + x[1] + x[2]) > 0
        )

    def get_exponent(part: Column) -> Column:
        return get(part, 1).try_cast("int")

    # A single-element array binds the value to a lambda variable so that it is evaluated only once.
    return exists(array(transform(terms, split_scientific)), is_positive)
