"""Small helpers for building expressions over columns with arbitrary names."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, get, lit
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

NESTED_TYPES = (ArrayType, MapType, StructType)


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier. The name may contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return expr(quoted(name))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(names: Iterable[str]) -> Column:
    """Check that all given columns are non-null. Unlike `dropna`, this does not treat NaN as missing."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names) or "true")


def nested_literal(value: object, data_type: str) -> Column:
    """Encode a nested constant as a single literal, so that its size does not affect planning or code generation."""
    return from_json(lit(json.dumps(value)), data_type)


def literal_at(values: Iterable, data_type: str, index: Column | str) -> Column:
    """Look up an element of a literal array by each row's zero-based index."""
    return get(nested_literal(list(values), f"array<{data_type}>"), index)


def in_hash_slice(key_columns: Sequence[str], fraction: float, seed: int = 0) -> Column:
    """Build a hash-sampling predicate for about `fraction` of the distinct keys, keeping all rows of a sampled key."""
    if fraction >= 1:
        return lit(True)
    # Hash each column separately first, so that the position of a null affects the combined hash.
    hashes_sql = ", ".join(f"xxhash64({quoted(name)})" for name in key_columns)
    return expr(
        f"xxhash64({int(seed)}L, {hashes_sql}) < {int(fraction * 2**64) - 2**63}L"
    )


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    size_exprs = [f"{8 * (len(schema) + 1)}L"]
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif isinstance(field.dataType, NESTED_TYPES):
            size_exprs.append(
                f"coalesce(4L * octet_length(cast({quoted(field.name)} AS string)), 0)"
            )
    return expr(" + ".join(size_exprs))
