"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from depmine.cli import JOBS, main
from tests.odd_tables import HEADER
from tests.support import read_report_lines


@pytest.fixture
def export(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        ",site,name,size\n0,x,a,2.1\n1,x,a,2.2\n2,y,a,7\n3,y,b,9\n"
    )
    return str(tmp_path / "export.csv")


def test_every_job_is_listed_with_its_description(capsys):
    main(["jobs"])
    stdout = capsys.readouterr().out
    assert all(job.__doc__ and f"{name}: " in stdout for name, job in JOBS.items())


def test_discover_reports_dependencies_per_scope(export, tmp_path):
    main(
        [
            "discover",
            export,
            "--kind",
            "delta",
            "--by",
            "site",
            "--report",
            str(tmp_path / "report"),
        ]
    )
    expected = [
        "[site x] 1 dependency found",
        "name -> size",
        "[site y] 1 dependency found",
        "name -> size",
    ]
    assert read_report_lines(tmp_path / "report") == expected


def test_check_saves_metrics(spark, export, tmp_path):
    main(
        [
            "check",
            export,
            "--lhs",
            "site",
            "--rhs",
            "name",
            "--save",
            str(tmp_path / "saved"),
        ]
    )
    [metrics] = spark.read.parquet(str(tmp_path / "saved")).collect()
    assert (metrics.lhs, metrics.n_violating, metrics.row_share) == ("site", 1, 0.75)


def test_cleaning_a_month_twice_does_not_duplicate_rows(spark, tmp_path):
    (tmp_path / "2018-01_a.csv").write_text(
        f"{HEADER}\n0,1,2,3,4,2018-01-01T00:00:00,5,6,7\n"
    )
    for _ in range(2):
        main(
            [
                "clean",
                str(tmp_path / "2018-01_a.csv"),
                str(tmp_path / "cleaned"),
                "--months",
                "01",
            ]
        )
    main(
        [
            "check",
            str(tmp_path / "cleaned"),
            "--lhs",
            "lat",
            "--rhs",
            "lon",
            "--save",
            str(tmp_path / "saved"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "saved")).first().n_rows == 1


def test_run_prints_job_result(spark, small_data, capsys):
    main(["run", "single_dependency_check", small_data])
    assert "n_violating" in capsys.readouterr().out


def test_run_rejects_output_dir_for_job_without_file_output(small_data):
    with pytest.raises(SystemExit):
        main(["run", "single_dependency_check", small_data, "--output", "unused"])
