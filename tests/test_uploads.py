"""Test dependency discovery on batches of uploaded files against a brute-force reference."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from random import Random

import pytest

from depmine import Dependency, Exact, Soft
from depmine.discovery.uploads import discover_in_uploads
from depmine.sources.tables import create_literal_table
from tests import brute_force


def search(spark, files: list[list[dict]], criterion=Exact()) -> list[set[Dependency]]:
    lines = [
        [
            ",".join(rows[0]),
            *[",".join(cell or "" for cell in row.values()) for row in rows],
        ]
        for rows in files
    ]
    uploads_df = create_literal_table(
        spark, enumerate(map("\n".join, lines)), "upload_id bigint, body string"
    )
    dependencies_by_upload = defaultdict(set)
    for row in discover_in_uploads(uploads_df, criterion).toArrow().to_pylist():
        dependencies_by_upload[row["upload_id"]].add(
            Dependency.of(row["lhs"], row["rhs"])
        )
    return [dependencies_by_upload[upload_id] for upload_id in range(len(files))]


def generate_upload_rows(rng: Random) -> list[dict]:
    columns = "abcdef"[: rng.randint(2, 6)]
    return [
        {name: rng.choice([None, "x", "x", "x", "y"]) for name in columns}
        for _ in range(rng.randint(1, 12))
    ]


@pytest.mark.parametrize(
    "criterion",
    [Exact("ignore"), Exact("complete"), Soft(0.6), Soft(weighted=True)],
    ids=repr,
)
def test_discovers_minimal_dependencies_per_file(spark, as_if_large, criterion):
    files = [generate_upload_rows(Random(seed)) for seed in range(25)]
    assert search(spark, files, criterion) == [
        brute_force.discover(rows, list(rows[0]), criterion) for rows in files
    ]


def test_handles_wide_and_narrow_files_in_same_batch(spark):
    # Each column is an indicator for one of the three rows, giving three groups of identical columns.
    # A column is determined by any other in its group, or by a pair with one column from each of the other groups.
    groups = {f"c{i}": i % 3 for i in range(60)}
    wide_file = [
        {name: str(group == row_index) for name, group in groups.items()}
        for row_index in range(3)
    ]
    expected = {
        Dependency.of(x, rhs)
        for x in groups
        for rhs in groups
        if x != rhs and groups[x] == groups[rhs]
    }
    candidates = [(lhs, rhs) for lhs in combinations(groups, 2) for rhs in groups]
    expected |= {
        Dependency.of(lhs, rhs)
        for lhs, rhs in candidates
        if len({groups[x] for x in (*lhs, rhs)}) == 3
    }

    files = [generate_upload_rows(Random(seed)) for seed in range(5)]
    assert search(spark, [wide_file, *files]) == [
        expected,
        *[brute_force.discover(rows, list(rows[0])) for rows in files],
    ]
