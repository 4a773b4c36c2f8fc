"""Test source readers and job outputs: stored tables, reports and the shared checkpoint directory."""

from __future__ import annotations

from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import expr, lit

from depmine.discovery.search import dependencies_to_df
from depmine.sources.folders import Folder
from depmine.sources.reports import write_report
from depmine.sources.store import StoredTable
from depmine.sources.tables import read_source, create_literal_table, write_table
from depmine.sources.workspace import (
    CHECKPOINT_DIR_KEY,
    UNKNOWN_BYTES,
    estimated_bytes,
    materialise,
    shared_folder,
)
from tests.support import parse_dependencies, read_report_lines


def ids(table: StoredTable) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_read_source_accepts_csv_dataframe_catalog_table_or_parquet(spark, tmp_path):
    csv_path = tmp_path / "export.csv"
    csv_path.write_text(",a,b\n0,1,x\n", encoding="utf-8-sig", newline="\r\n")
    assert read_source(spark, str(csv_path)).dtypes == [
        ("_c0", "string"),
        ("a", "string"),
        ("b", "string"),
    ]
    typed_df = read_source(spark, str(csv_path), infer=True)
    typed_df.write.saveAsTable("saved_export")
    write_table(typed_df, str(tmp_path / "export"))
    for source in (
        typed_df,
        "saved_export",
        "default.saved_export",
        str(tmp_path / "export"),
    ):
        assert read_source(spark, source).collect() == [(0, 1, "x")]


def test_read_source_accepts_csv_directory(spark, tmp_path):
    for name in ("named/1.csv", "named/2.csv", "unnamed/1", "unnamed/2"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("a,b\n1,x\n")
    assert read_source(spark, str(tmp_path / "named")).collect() == [("1", "x")] * 2
    assert (
        read_source(
            spark, str(tmp_path / "unnamed"), infer=True, file_format="csv"
        ).collect()
        == [(1, "x")] * 2
    )


def test_write_table_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "precious").write_text("kept")
    with pytest.raises(AnalysisException):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious").read_text() == "kept"


def test_append_skips_already_committed_label(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for i, label in enumerate(["one/1.0", "two", "one/1.0"]):
        table.append(spark.range(i, i + 1), label)
    assert ids(table) == [0, 1]


def test_replace_overwrites_only_listed_and_incoming_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ("rest", expr("string(id % 3)")))
    table.append(spark.range(6))
    table.replace(spark.range(9, 10), partitions=["1"])
    assert ids(table) == [2, 5, 9]
    assert table.read(["2"]).count() == 2


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id"),
            "second",
        )
    assert ids(table) == [0, 1]
    table.replace(table.read().selectExpr("id + 10 AS id"), "second")
    assert ids(table) == [10, 11]


@pytest.mark.parametrize("n_moves", range(1, 7))
def test_write_interrupted_between_moves_is_rolled_forward(
    spark, tmp_path, monkeypatch, n_moves
):
    table = StoredTable(spark, str(tmp_path), ("rest", expr("string(id % 3)")))
    original_move = Folder.move
    move_counter = count()
    table.append(spark.range(3))

    def move_or_fail(*args):
        if next(move_counter) == n_moves:
            raise InterruptedError
        original_move(*args)

    monkeypatch.setattr(Folder, "move", move_or_fail)
    with pytest.raises(InterruptedError):
        table.replace(spark.range(3, 5), "second")
    assert table.has("second") and ids(table) == [2, 3, 4]
    assert sorted(row.id for row in spark.read.parquet(str(tmp_path)).collect()) == [
        2,
        3,
        4,
    ]


def test_report_has_count_header_and_sorts_by_lhs_size(spark, tmp_path):
    dependencies_df = dependencies_to_df(spark, parse_dependencies("a,b->c z->a"))
    write_report(
        dependencies_df, str(tmp_path / "some"), column_order=["z", "b", "a", "c"]
    )
    write_report(dependencies_df.limit(0), str(tmp_path / "none"))
    assert read_report_lines(tmp_path / "some") == [
        "2 dependencies found",
        "z -> a",
        "b,a -> c",
    ]
    assert read_report_lines(tmp_path / "none") == ["No dependencies found"]


def test_report_includes_empty_sections(spark, tmp_path):
    dependencies_df = dependencies_to_df(spark, parse_dependencies("a->b")).withColumn(
        "kind", lit("exact")
    )
    write_report(
        dependencies_df,
        str(tmp_path / "report"),
        create_literal_table(spark, [["exact"], ["soft"]], "kind string"),
    )
    expected = [
        "[kind exact] 1 dependency found",
        "a -> b",
        "[kind soft] No dependencies found",
    ]
    assert read_report_lines(tmp_path / "report") == expected


def test_materialise_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    before = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = materialise(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - before and checkpointed_df.count() == 3


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(6):
        df = materialise(df.join(df, "id"))
    assert estimated_bytes(df) <= UNKNOWN_BYTES and sorted(df.collect()) == [
        (0,),
        (1,),
        (2,),
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
