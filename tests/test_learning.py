"""Tests for model scores, evaluated on labels and errors not seen during training."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from depmine import Delta, Dependency, Exact, Soft
from depmine.learning import jobs
from depmine.learning.cell_errors import score_cells
from depmine.learning.clues import ErrorSignal, find_signal_violations
from depmine.learning.ranking import score
from depmine.sources.tables import load, create_literal_table, table_path
from tests.support import read_table_rows

# Offset added to each column to inject a synthetic error.
INJECTED_VALUES = {
    "location_id": 77_777,
    "lat": 0.5,
    "lon": 0.5,
    "pressure": 9_000,
    "temperature": 40,
    "humidity": 70,
}


def area_under_roc(positives: list[float], negatives: list[float]) -> float:
    negatives = sorted(negatives)
    twice_u_statistic = sum(
        bisect_left(negatives, value) + bisect_right(negatives, value)
        for value in positives
    )
    return twice_u_statistic / (2 * len(positives) * len(negatives))


def write_with_source_schema(
    rows: list[dict], source_dir: str, name: str, output_dir
) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, pq.read_schema(table_path(source_dir, name))),
        output_dir / f"{name}.parquet",
    )


def test_ranking_is_comparable_to_baseline_and_ignores_held_out_labels(
    spark, medium_data, tmp_path
):
    entries = read_table_rows(medium_data, "dependency_log")
    scores = dict(
        jobs.learned_dependency_ranking(spark, medium_data, str(tmp_path))
        .drop("held_out")
        .collect()
    )
    held_out = [entry for entry in entries if entry["dataset_id"] % 5 == 0]
    scores_by_label = [
        [scores[row["entry_id"]] for row in held_out if row["accepted"] is label]
        for label in (True, False)
    ]
    [metrics] = spark.read.parquet(str(tmp_path / "quality")).collect()
    assert area_under_roc(*scores_by_label) == pytest.approx(metrics.model_auc)
    assert metrics.model_auc >= max(metrics.baseline_auc - 0.05, 0.7)

    rescored_df = score(
        load(spark, medium_data, "dependency_log"),
        LogisticRegressionModel.load(str(tmp_path / "model")),
    )
    assert dict(rescored_df.select("entry_id", "score").collect()) == scores

    for entry in held_out:
        entry["accepted"] = not entry["accepted"]
    write_with_source_schema(entries, medium_data, "dependency_log", tmp_path)
    assert (
        dict(
            jobs.learned_dependency_ranking(spark, str(tmp_path))
            .drop("held_out")
            .collect()
        )
        == scores
    )


@pytest.mark.parametrize("data", ["odd_data", "empty_data"])
def test_every_entry_and_cell_gets_a_score(spark, request, data):
    data_dir = request.getfixturevalue(data)
    entry_scores = (
        jobs.learned_dependency_ranking(spark, data_dir).select("score").collect()
    )
    cell_scores = (
        jobs.learned_cell_error_scores(spark, data_dir).drop("reading_id").collect()
    )
    assert [len(entry_scores), len(cell_scores)] == [
        len(read_table_rows(data_dir, name)) for name in ("dependency_log", "readings")
    ]
    assert all(0 <= value <= 1 for row in entry_scores + cell_scores for value in row)


def test_each_signal_type_flags_expected_rows(spark):
    groups = {
        1: [5.0, 5.0, 5.0, 5.0, 5.5],
        2: [5.0, 5.0, 9.0],
        3: [5.0, 6.0],
        None: [1.0, 1.0, 9.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = create_literal_table(
        spark,
        [(row_id, *row) for row_id, row in enumerate(rows)],
        "id int, key int, value double",
    )
    signals = [
        ErrorSignal(Dependency.of("key", "value"), criterion)
        for criterion in (Exact(), Soft(), Delta(1))
    ]
    assert sorted(find_signal_violations(df, "id", signals).collect()) == [
        (4, 0),
        (4, 1),
        (7, 0),
        (7, 2),
        (8, 0),
        (9, 0),
    ]


def test_score_cells_supports_many_signals_per_column(spark):
    df = spark.range(300).selectExpr(
        "id", "id % 3 AS key", "if(id = 7, 1000, id % 3) AS value"
    )
    signals = [
        ErrorSignal(Dependency.of("key", "value"), Delta(tolerance))
        for tolerance in range(1, 71)
    ]
    assert [
        row.id
        for row in score_cells(df, "id", signals).collect()
        if row.value_error > 0.5
    ] == [7]


def test_injected_errors_score_above_unmodified_cells(spark, medium_data, tmp_path):
    rows = read_table_rows(medium_data, "readings")
    rng = Random(0)
    corrupted_columns = {}
    complete_rows = [
        row
        for row in rows
        if all(value is not None and value == value for value in row.values())
    ]
    for row in rng.sample(complete_rows, 300):
        name = corrupted_columns[row["reading_id"]] = rng.choice(list(INJECTED_VALUES))
        row[name] += INJECTED_VALUES[name]
    write_with_source_schema(rows, medium_data, "readings", tmp_path)

    scored_rows = (
        jobs.learned_cell_error_scores(spark, str(tmp_path)).toArrow().to_pylist()
    )
    for name in INJECTED_VALUES:
        corrupted_scores = [
            row[f"{name}_error"]
            for row in scored_rows
            if corrupted_columns.get(row["reading_id"]) == name
        ]
        unmodified_scores = [
            row[f"{name}_error"]
            for row in scored_rows
            if corrupted_columns.get(row["reading_id"]) != name
        ]
        assert area_under_roc(corrupted_scores, unmodified_scores) > 0.9, name
