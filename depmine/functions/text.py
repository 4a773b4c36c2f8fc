"""Parse numbers and timestamps from strings. Input that does not fully match becomes null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import left, length, regexp_replace, when

# Accepted formats for integers, numbers and timestamps (yyyy-MM-ddTHH:mm:ss).
INTEGER_PATTERN = r"[-+]?[0-9]{1,18}"
NUMBER_PATTERN = r"[-+]?[0-9]{1,18}(\.[0-9]{1,18})?"
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"

# Represents any value matching NUMBER_PATTERN without rounding.
PARSED_DECIMAL = "decimal(36,18)"

PATTERNS = {
    "bigint": INTEGER_PATTERN,
    "double": NUMBER_PATTERN,
    PARSED_DECIMAL: NUMBER_PATTERN,
    "timestamp_ntz": TIMESTAMP_PATTERN,
}


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse(text: Column, data_type: str) -> Column:
    """Parse a string as one of the types in PATTERNS, returning null if it is invalid."""
    return when(matches(text, PATTERNS[data_type]), text.try_cast(data_type))


def is_parseable(text: Column, data_type: str) -> Column:
    """Check whether `parse` would succeed. Timestamps must also be valid calendar times. Never true for null."""
    return (
        parse(text, data_type).isNotNull()
        if PATTERNS[data_type] == TIMESTAMP_PATTERN
        else matches(text, PATTERNS[data_type])
    )


def text_class(text: Column) -> Column:
    """Classify the entire string as 'integer', 'decimal', 'time' or 'other'. Null input returns null."""
    return (
        when(
            is_parseable(text, "double"),
            when(text.contains("."), "decimal").otherwise("integer"),
        )
        .when(is_parseable(text, "timestamp_ntz"), "time")
        .when(text.isNotNull(), "other")
    )


def plain_number(text: Column) -> Column:
    """Normalize strings matching NUMBER_PATTERN so that equal values have the same representation."""
    return text.try_cast(PARSED_DECIMAL).cast("string")


def strip_bom(text: Column) -> Column:
    """Remove a single leading byte order mark."""
    return regexp_replace(text, "\\A\ufeff", "")


def strip_trailing_cr(text: Column) -> Column:
    """Remove a single trailing carriage return."""
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
