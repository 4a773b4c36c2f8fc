"""Tests for discovery jobs: reports, resuming interrupted runs, and incremental updates."""

from __future__ import annotations

import pytest

from depmine import Dependency, Exact
from depmine.discovery import resumable
from depmine.discovery.incremental import DependencyStore
from depmine.discovery.reporting import (
    report_dependencies_by_month,
    report_table_dependencies,
    report_text_deltas,
)
from depmine.operators import passes
from depmine.sources.store import StoredTable
from depmine.sources.tables import create_literal_table, table_path
from tests import brute_force
from tests.odd_tables import write_monthly_files
from tests.support import (
    to_multiset,
    dependencies,
    parse_dependencies,
    read_report_lines,
)

SCHEMA = "a int, b int, c int, d int"
ROWS = [(a, b, a + b, a // 2) for a in range(4) for b in range(3)]


def test_untyped_csv_report_excludes_index_column(spark, tmp_path):
    # The last field is a synthetic payload that would exit the process if text were ever evaluated.
    (tmp_path / "export.csv").write_text(
        ",name,size\n0,a,2.1\n1,a,2.2\n2,b,5\n3,b,+5.0\n4,b,exit(1)\n"
    )
    source = str(tmp_path / "export.csv")
    assert report_text_deltas(spark, source, str(tmp_path / "delta")).collect() == [
        (["name"], "size", "number")
    ]
    report_table_dependencies(
        spark,
        source,
        str(tmp_path / "exact"),
        Exact("ignore"),
        types={"size": "double"},
    )
    assert read_report_lines(tmp_path / "delta") == [
        "1 dependency found",
        "name -> size",
    ]
    assert read_report_lines(tmp_path / "exact") == [
        "1 dependency found",
        "size -> name",
    ]


@pytest.mark.parametrize("months", [["02", "03"], None])
def test_writes_monthly_report_even_without_dependencies(
    spark, odd_data, tmp_path, months
):
    write_monthly_files(
        table_path(odd_data, "reading_lines"),
        tmp_path / "files",
        None if months else ["02", "03"],
    )
    discovered = report_dependencies_by_month(
        spark, str(tmp_path / "files"), months, str(tmp_path / "reports")
    ).collect()
    heading, *lines = read_report_lines(tmp_path / "reports" / "file_month=02")
    assert heading == f"[file_month 02] {len(discovered)} dependencies found"
    assert parse_dependencies(" ".join(lines).replace(" -> ", "->")) == {
        Dependency.of(*row[1:]) for row in discovered
    }
    assert "sensor_id,location_id,lat -> file_month" in lines
    assert read_report_lines(tmp_path / "reports" / "file_month=03") == [
        "[file_month 03] No dependencies found"
    ]


def test_resumes_interrupted_search_and_skips_completed_search(
    spark, tmp_path, monkeypatch
):
    df = create_literal_table(spark, ROWS, SCHEMA)
    checkpoint_dir = str(tmp_path / "stopped")
    original_append = StoredTable.append
    expected = to_multiset(
        resumable.discover_resumably(spark, df, str(tmp_path / "unbroken"))
    )

    def interrupt_at_size_two(table, rows, label):
        if label == "size-2":
            raise InterruptedError
        original_append(table, rows, label)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "append", interrupt_at_size_two)
        resumable.discover_resumably(spark, df, checkpoint_dir)
    assert (
        to_multiset(resumable.discover_resumably(spark, df, checkpoint_dir)) == expected
    )

    monkeypatch.delattr(resumable, "tester_for")
    assert (
        to_multiset(
            resumable.discover_resumably(spark, df.orderBy("c"), checkpoint_dir)
        )
        == expected
    )
    headings = [
        line
        for line in read_report_lines(tmp_path / "stopped" / "reports" / "0002")
        if line.startswith("[")
    ]
    assert [heading.split("]")[0] for heading in headings] == [
        "[kind delta",
        "[kind exact",
        "[kind soft",
    ]


def test_stored_results_are_not_reused_when_data_or_parameters_change(spark, tmp_path):
    def run_discovery(rows, delta):
        df = create_literal_table(spark, rows, "a int, b int")
        return dependencies(
            resumable.discover_resumably(
                spark, df, str(tmp_path), kinds=["delta"], delta=delta
            )
        )

    assert run_discovery([(1, 1), (1, 2)], delta=0.1) == parse_dependencies("b->a")
    assert run_discovery([(1, 1), (1, 2)], delta=1) == parse_dependencies("a->b b->a")
    assert run_discovery([(1, 1), (2, 1)], delta=0.1) == parse_dependencies("a->b")


def test_incremental_discovery_matches_full_recompute(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(passes, "SMALL_TABLE_BYTES", -1)
    existing_rows, store = list(ROWS), DependencyStore(spark, str(tmp_path))
    for batch in [(0, 7, 9, 1)], [(3, 2, 9, None), (8, 8, 8, 8)]:
        for _ in range(2):
            store.append(
                create_literal_table(spark, existing_rows, SCHEMA),
                create_literal_table(spark, batch, SCHEMA),
            )
        existing_rows += batch
        expected = brute_force.discover(
            [dict(zip("abcd", row)) for row in existing_rows], "abcd"
        )
        assert dependencies(store.current()) == expected
        assert "lost" in {row.status for row in store.changes().collect()}
