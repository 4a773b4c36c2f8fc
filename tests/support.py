"""Test helpers for comparing results and running the library's DuckDB SQL on a data directory."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from depmine import Dependency
from depmine.catalog import closure, subsets
from depmine.checking import rules
from depmine.discovery import testers, uploads
from depmine.operators import (
    buckets,
    conflicts,
    graphs,
    joins,
    partitions,
    passes,
    skew,
)


def shrink_limits(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower every size threshold so that small inputs exercise the code paths for large and skewed tables."""
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 0.5)
    monkeypatch.setattr(skew, "HOT_BYTES", 2_000)
    monkeypatch.setattr(skew, "MOST_LISTED", 2)
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 2_000)
    monkeypatch.setattr(passes, "SMALL_TABLE_BYTES", -1)
    monkeypatch.setattr(conflicts, "SCREENED_HEAD", 20)
    monkeypatch.setattr(testers, "DIRECT_WORK", 0)
    monkeypatch.setattr(partitions, "BYTES_PER_CORE", 0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(graphs, "TASK_EDGES", 6)
    monkeypatch.setattr(subsets, "MOST_ENUMERATED", 2)
    monkeypatch.setattr(closure, "CHUNK_RULES", 12)
    monkeypatch.setattr(rules, "RULES_PER_BATCH", 20)
    monkeypatch.setattr(uploads, "CHUNK_CELLS", 500)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read the rows of a Parquet table in the data directory without Spark."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def canonical(value: object) -> object:
    """Normalize a value to a hashable form in which NaN equals NaN and -0.0 equals 0.0."""
    if isinstance(value, list | tuple):
        return tuple(map(canonical, value))
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value + 0.0
    return value


def to_multiset(table: pa.Table | DataFrame) -> Counter:
    """Count the occurrences of each normalized row."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return Counter(
        map(canonical, zip(*[column.to_pylist() for column in table.columns]))
    )


def diff_results(actual: pa.Table, expected: pa.Table) -> str:
    """Describe how two tables differ, ignoring row order and rounding error. Return an empty string if they match."""
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names} instead of {expected.column_names}"
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra, missing = (
        sorted(rows.elements(), key=_without_floats)
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    if len(extra) == len(missing) and all(
        all(map(_is_close, *pair)) for pair in zip(extra, missing)
    ):
        return ""
    return f"{len(extra)} rows too many, such as {extra[:3]}; {len(missing)} missing, such as {missing[:3]}"


def dependencies(df: DataFrame) -> set[Dependency]:
    """Collect the lhs and rhs columns as a set of dependencies, asserting that there are no duplicates."""
    pairs = df.select("lhs", "rhs").collect()
    rows = [
        Dependency.of(lhs.split(",") if isinstance(lhs, str) else lhs, rhs)
        for lhs, rhs in pairs
    ]
    assert len(rows) == len(set(rows))
    return set(rows)


def parse_dependencies(text: str) -> set[Dependency]:
    """Parse whitespace-separated dependencies such as 'a,b->c d->e'."""
    return {
        Dependency.of(lhs.split(","), rhs)
        for lhs, rhs in (token.split("->") for token in text.split())
    }


def read_report_lines(report_dir: Path) -> list[str]:
    """Read the lines of a text report from its part files, in order."""
    return [
        line
        for part in sorted(report_dir.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def _without_floats(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9)
    return one == other
