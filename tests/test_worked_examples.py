"""Test jobs on small inputs against hand-computed results."""

from __future__ import annotations

from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from depmine.catalog import jobs as catalog
from depmine.discovery import jobs as discovery
from depmine.learning import jobs as learning
from depmine.repair import jobs as repair
from depmine.sources.tables import table_path
from tests.odd_tables import HEADER
from tests.support import read_report_lines

START = datetime(2018, 9, 1)
VALID_LINE = "0,1,2,3,4,2018-01-01T00:00:00,5,6,7"


@pytest.fixture
def write(small_data, tmp_path):
    """Return a function that writes a table from values for the given columns, filling the rest with nulls."""

    def write_table(name: str, columns: str, rows: list[tuple]) -> None:
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        schema = pa.schema(
            field.with_nullable(True)
            for field in pq.read_schema(table_path(small_data, name))
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(str(tmp_path), name)
        )

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **options: sorted(
        map(tuple, job(spark, str(tmp_path), **options).collect())
    )


@pytest.fixture
def write_log(write):
    """Return a function that logs one dataset's exact dependencies from one string per run, e.g. 'ab>c d>e'."""

    def write_runs(*runs: str) -> None:
        entries = [
            (run_no, *entry.split(">"))
            for run_no, text in enumerate(runs, 1)
            for entry in text.split()
        ]
        rows = [
            (entry_id, 7, run_no, "exact", list(lhs), rhs)
            for entry_id, (run_no, lhs, rhs) in enumerate(entries)
        ]
        write("dependency_log", "entry_id dataset_id run_no kind lhs rhs", rows)

    return write_runs


def test_upload_discovery_with_exact_soft_and_delta_criteria(write, run):
    body = "k,v\na,1.5\na,1.50\na,+1.5\na,1.5\na,1.6\nb,9\nragged\n"
    write("uploads", "upload_id body", [(1, body), (2, "k,k\n1,2")])
    assert run(discovery.upload_exact_discovery) == [(1, "v", "k")]
    assert run(discovery.upload_soft_discovery) == [(1, "k", "v"), (1, "v", "k")]
    assert run(discovery.upload_delta_discovery) == [(1, "k", "v", "number")]
    assert run(discovery.upload_delta_discovery, delta=0.09) == []


def test_discovers_conditional_dependency_for_single_area(write, run):
    north = [("north", "x", 60), ("north", "y", 90), ("north", "z", 90)]
    south = [("south", "x", 90), ("south", "y", 90)]
    write("inspections", "area maker interval_s", north * 7 + south * 10)
    assert run(discovery.conditional_discovery) == [
        ("area", "north", "maker", "interval_s", 21)
    ]


def test_value_rules_require_min_support_and_count_nulls(write, run):
    write(
        "inspections",
        "device_model maker",
        [("m1", "acme")] * 8 + [("m1", None)] * 2 + [("m2", "acme")] * 9,
    )
    assert run(discovery.value_rules) == [
        ("device_model", "m1", "maker", "acme", 10, 0.8)
    ]


def test_drift_distinguishes_monthly_from_full_year_dependencies(write, run):
    rows = [
        ("01", 1, 10, 1.0),
        ("01", 1, 10, 1.0),
        ("02", 1, 11, 1.0),
        ("02", 1, 11, 2.0),
    ]
    write("readings", "file_month sensor_id location_id lat", rows)
    actual = {
        rhs: drift
        for lhs, rhs, *drift in run(discovery.dependency_drift)
        if lhs == "sensor_id"
    }
    assert [actual[rhs] for rhs in ("location_id", "lat", "lon")] == [
        [2, [], False],
        [1, ["02"], False],
        [2, [], True],
    ]


def test_foreign_key_discovery_counts_orphans(write, run):
    write("readings", "sensor_id", [(sensor_id,) for sensor_id in range(10)])
    write("inspections", "sensor_id", [(1,), (1,), (2,), (3,), (4,), (99,)])
    write("reading_feed", "sensor_id", [])
    write("readings_text", "sensor_id", [])
    assert run(discovery.foreign_key_discovery) == [
        ("inspections", "sensor_id", "readings", "sensor_id", 5, 1)
    ]


def test_full_table_validation_rejects_false_positive_from_sample(write, run):
    write(
        "readings",
        "reading_id sensor_id location_id",
        [(n, n % 2, n % 2) for n in range(10_000)] + [(10_000, 0, 5)],
    )
    actual = {
        (lhs, rhs): result
        for lhs, rhs, *result in run(discovery.sample_findings_verified)
    }
    assert actual["sensor_id", "location_id"] == [1, False] and actual[
        "location_id", "sensor_id"
    ] == [0, True]


def test_custom_check_allows_at_most_two_distinct_values(write, run, tmp_path):
    write(
        "readings",
        "sensor_id location_id lat",
        [(1, 1, 1.0), (1, 2, 2.0), (1, None, 3.0), (2, 3, 3.0)],
    )
    actual = run(discovery.custom_check_discovery, output=str(tmp_path / "report"))
    assert [pair for pair in actual if pair[1] in ("location_id", "lat")] == [
        ("lat", "location_id"),
        ("location_id", "lat"),
        ("sensor_id", "location_id"),
    ]
    assert (
        read_report_lines(tmp_path / "report")[0] == f"{len(actual)} dependencies found"
    )


def test_incremental_discovery_detects_new_rows_in_feed_or_readings(
    write, run, tmp_path
):
    def run_and_get_status() -> list[str]:
        results = run(
            discovery.incremental_discovery, output=str(tmp_path / "findings")
        )
        return [
            status for *pair, status in results if pair == ["sensor_id", "location_id"]
        ]

    write("readings", "sensor_id location_id", [(1, 1), (2, 2)])
    write("reading_feed", "sensor_id location_id", [(3, 3)])
    assert run_and_get_status() == ["kept"]
    write("reading_feed", "sensor_id location_id", [(3, 3), (1, 4)])
    assert run_and_get_status() == run_and_get_status() == ["lost"]
    write("readings", "sensor_id location_id", [(1, 1), (2, 2), (2, 5)])
    assert run_and_get_status() == []


def test_writes_report_for_month_without_valid_lines(write, run, tmp_path):
    files = {"2018-01_a.csv": VALID_LINE, "2018-02_a.csv": "cut off"}
    lines = [
        (name, *line)
        for name, text in files.items()
        for line in enumerate([HEADER, text], 1)
    ]
    write("reading_lines", "file_name line_no raw_line", lines)
    assert {
        month
        for month, _ in run(
            discovery.monthly_all_dependencies, output=str(tmp_path / "reports")
        )
    } == {"01"}
    assert read_report_lines(tmp_path / "reports" / "file_month=02") == [
        "[file_month 02] No dependencies found"
    ]


def test_minimal_entries_and_changes_between_runs(write_log, run):
    write_log("ab>c a>c aa>c c>c", "ba>c b>a")
    minimal = [
        (7, 1, "exact", "a", "c", 1),
        (7, 2, "exact", "a,b", "c", 4),
        (7, 2, "exact", "b", "a", 5),
    ]
    assert run(catalog.minimality_filter) == minimal
    assert run(catalog.run_comparison) == [
        (7, 2, 1, "exact", "a", "c", "lost"),
        (7, 2, 1, "exact", "b", "a", "gained"),
    ]


def test_transitivity_applies_to_closures_but_not_open_candidates(write_log, run):
    write_log("c>a", "a>b b>c")
    assert run(catalog.attribute_closures) == [
        (7, "a", "a,b,c", 3, True),
        (7, "b", "b,c", 2, False),
    ]
    expected_candidates = [("a", "c"), ("b", "a"), ("b,c", "a"), ("c", "a"), ("c", "b")]
    assert [row[1:3] for row in run(catalog.open_candidates)] == expected_candidates


def test_null_fills_cascade_and_skip_conflicting_groups(write, run):
    rows = [
        (1, 1, "p", None, None),
        (2, 1, None, None, None),
        (3, 2, "p", "d", "x"),
        (4, 3, "q", "d", "y"),
    ]
    write("inspections", "inspection_id location_id postcode district area", rows)
    expected = [
        (1, "p", "d", None, 1),
        (2, "p", "d", None, 2),
        (3, "p", "d", "x", 0),
        (4, "q", "d", "y", 0),
    ]
    assert run(repair.fill_nulls_by_dependencies) == expected


def test_sensor_returning_to_previous_location_starts_new_period(write, run):
    days = [START + timedelta(days=offset) for offset in range(5)]
    write(
        "readings",
        "sensor_id location_id ts",
        [(1, location, day) for location, day in zip([8, None, 8, 9, 8], days)],
    )
    expected = [
        (1, 1, 8, days[0], days[2], 2),
        (1, 2, 9, days[3], days[3], 1),
        (1, 3, 8, days[4], days[4], 1),
    ]
    assert run(repair.sensor_location_periods) == expected


def test_sensor_with_insufficient_history_falls_back_to_global_threshold(write, run):
    holdout_hour = 24 * 40
    spreads = [(1, hour, hour / 10) for hour in range(1, 21)] + [
        (1, holdout_hour, 1.9),
        (1, holdout_hour + 1, 2.0),
    ]
    spreads += [(2, 0, 9.0), (2, holdout_hour, 2.0)]
    rows = [
        (sensor, START + timedelta(hours=hour), x)
        for sensor, hour, spread in spreads
        for x in (0.0, spread)
    ]
    write("readings", "sensor_id ts temperature", rows)
    assert run(learning.learned_delta_thresholds) == [
        (1, 20, 1.9, 2, 1),
        (2, 1, 2.0, 1, 0),
    ]
