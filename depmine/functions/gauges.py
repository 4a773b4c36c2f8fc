"""Range metrics that delta checks use to compute a column's range and compare it with the tolerance."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, try_subtract, when
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from depmine.functions.columns import named
from depmine.functions.numbers import (
    decimal_range,
    exact_literal,
    finite_or_null,
    range_exceeds,
)
from depmine.functions.text import PARSED_DECIMAL, parse
from depmine.functions.times import (
    EPOCH,
    to_utc_ntz,
    seconds_between,
    timestamp_ntz_literal,
)

MICROSECONDS_PER_SECOND = 1_000_000


@dataclass(frozen=True)
class RangeMetric:
    """Range metric for integers and decimals, and the base class for other types.

    If `strict`, the tolerance is an exclusive upper bound on the range; otherwise it is inclusive. `converted` is the
    expression to measure when the column's own type is not directly supported.
    """

    name: str
    tolerance: float
    strict: bool
    converted: Column | None = None

    # Conversion factor from the tolerance unit to the unit of the stored values.
    unit: ClassVar[int] = 1

    @property
    def value(self) -> Column:
        """The value to measure in each row, or null if the row is ignored."""
        return self.usable(
            named(self.name) if self.converted is None else self.converted
        )

    @property
    def limit(self) -> Decimal:
        """The tolerance, converted to the unit of the stored values."""
        return Decimal(repr(self.tolerance)) * self.unit

    def usable(self, value: Column) -> Column:
        """Return the value, or null if it should be excluded from the range."""
        return value

    def violates(self, low: Column, high: Column) -> Column:
        """Check whether a group with this min and max violates the tolerance. Return null if it has no values."""
        diff = try_subtract(high, low)
        limit = exact_literal(self.tolerance)
        return coalesce(
            diff >= limit if self.strict else diff > limit,
            _approximate_range(low, high) > self.tolerance,
        )

    def width(self, low: Column, high: Column) -> Column:
        """Return a group's range as a double, in the unit of the stored values."""
        return coalesce(
            try_subtract(high, low).cast("double"), _approximate_range(low, high)
        )

    def band(self) -> Column:
        """Return the bucket index of each row's value, using the tolerance as the bucket width."""
        return floor(self.value.cast("double") / self.tolerance)


class DoubleRangeMetric(RangeMetric):
    """Range metric for finite doubles, interpreted as decimals. A `strict` check uses floating-point subtraction."""

    def usable(self, value: Column) -> Column:
        return finite_or_null(value)

    def violates(self, low: Column, high: Column) -> Column:
        return (
            high - low >= self.tolerance
            if self.strict
            else range_exceeds(low, high, self.tolerance)
        )

    def width(self, low: Column, high: Column) -> Column:
        return when(low == high, 0.0).otherwise(decimal_range(low, high))


class TimeRangeMetric(RangeMetric):
    """Range metric for timestamps without a time zone. The tolerance is in minutes and is always exclusive."""

    unit = 60 * MICROSECONDS_PER_SECOND

    def violates(self, low: Column, high: Column) -> Column:
        return seconds_between(low, high) >= exact_literal(
            float(self.limit / MICROSECONDS_PER_SECOND)
        )

    def width(self, low: Column, high: Column) -> Column:
        return (seconds_between(low, high) * MICROSECONDS_PER_SECOND).cast("double")

    def band(self) -> Column:
        return floor(
            (self.value - timestamp_ntz_literal(EPOCH)).cast("bigint")
            / (60 * self.tolerance)
        )


def range_metric_for(
    field: StructField, tolerance: float, strict: bool = False, text_kind: str = "text"
) -> RangeMetric | None:
    """Return the range metric for a column, or None if it is neither numeric nor temporal.

    String columns are supported if `text_kind` is 'number' or 'time'. Values that fail to parse are ignored.
    """
    name = field.name
    match field.dataType:
        case StringType() if text_kind == "number":
            return RangeMetric(
                name, tolerance, strict, parse(named(name), PARSED_DECIMAL)
            )
        case StringType() if text_kind == "time":
            return TimeRangeMetric(
                name, tolerance, True, parse(named(name), "timestamp_ntz")
            )
        case IntegralType() | DecimalType():
            return RangeMetric(name, tolerance, strict)
        case DoubleType():
            return DoubleRangeMetric(name, tolerance, strict)
        case FloatType():
            return DoubleRangeMetric(
                name, tolerance, strict, named(name).cast("string").cast("double")
            )
        case TimestampNTZType():
            return TimeRangeMetric(name, tolerance, True)
        case TimestampType():
            return TimeRangeMetric(name, tolerance, True, to_utc_ntz(named(name)))
        case DateType():
            return TimeRangeMetric(
                name, tolerance, True, named(name).cast("timestamp_ntz")
            )
    return None


def _approximate_range(low: Column, high: Column) -> Column:
    """Compute the range using doubles, as a fallback when the difference overflows the column's type."""
    return high.cast("double") - low.cast("double")
