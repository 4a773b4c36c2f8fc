"""Tests for cleaning CSV files on disk and upserting deliveries into stored readings."""

from __future__ import annotations

from collections import Counter

import pytest

from depmine.ingest import jobs
from depmine.ingest.cleaning import clean_months, clean_records, explain_rejections
from depmine.ingest.csv_folders import load_csv_files
from depmine.ingest.upsert import KeyedReadings
from depmine.sources.sensor_files import read_lines, read_records
from depmine.sources.tables import load, table_path
from tests.odd_tables import HEADER, write_monthly_files
from tests.support import to_multiset

VALID_LINE = "0,1,2,44.1225,-0.0001,2018-03-11T02:30:00,3,4.50,5"


@pytest.fixture
def archive(odd_data):
    return table_path(odd_data, "reading_lines")


def test_csv_records_match_archive_records(spark, archive, tmp_path):
    write_monthly_files(archive, tmp_path)
    assert to_multiset(read_records(spark, str(tmp_path)).fillna("")) == to_multiset(
        read_records(spark, archive)
    )
    january_dfs = [
        clean_records(read_records(spark, source, ["01"]))
        for source in (str(tmp_path), archive)
    ]
    assert to_multiset(january_dfs[0]) == to_multiset(january_dfs[1]) != {}


def test_line_numbers_are_preserved_across_input_splits(spark, archive, tmp_path):
    write_monthly_files(archive, tmp_path)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    csv_df, archive_df = (
        explain_rejections(read_lines(session, path))
        for path in (str(tmp_path), archive)
    )
    assert to_multiset(csv_df.drop("line_id")) == to_multiset(
        archive_df.drop("line_id")
    )


def test_reprocessing_month_overwrites_only_its_partition(spark, archive, tmp_path):
    output_dir = str(tmp_path / "cleaned")
    corrected_dir = tmp_path / "corrected"
    february_rows = to_multiset(
        clean_months(spark, archive, None, output_dir).where("file_month = '02'")
    )
    corrected_dir.mkdir()
    for name in ("2018-01_a.csv", "2018-02_a.csv"):
        (corrected_dir / name).write_text(f"{HEADER}\n{VALID_LINE}\n")

    cleaned_df = clean_months(spark, str(corrected_dir), ["01"], output_dir)
    assert to_multiset(cleaned_df.where("file_month = '02'")) == february_rows
    january_df = cleaned_df.where("file_month = '01'").select(
        "lat", "lon", "temperature"
    )
    assert january_df.collect() == [("44.122", "0.000", 4.5)]
    assert sorted(path.name for path in (tmp_path / "cleaned").glob("month=*")) == [
        "month=01",
        "month=02",
    ]
    assert to_multiset(spark.read.parquet(output_dir).drop("month")) == to_multiset(
        cleaned_df
    )


def test_load_csv_files_keeps_ragged_and_malformed_lines(spark, tmp_path):
    (tmp_path / "first").write_bytes(
        "\ufeff,a,b\r\n0,nan\r\n  \r\n,a,b\r\n1,, x ,surplus\r\n\t\n".encode()
    )
    (tmp_path / "second.txt").write_text(",a,b\n")
    expected = [
        ("first", "nan", None),
        ("first", "a", "b"),
        ("first", None, " x "),
        ("first", None, None),
    ]
    for path in (tmp_path, tmp_path / "first"):
        assert load_csv_files(spark, str(path), "loaded").columns == [
            "file_name",
            "a",
            "b",
        ]
        assert to_multiset(spark.table("loaded")) == Counter(expected)


@pytest.mark.parametrize("months", [[], "01", ["1"], ["../"]])
def test_months_must_be_list_of_two_digit_strings(spark, archive, tmp_path, months):
    with pytest.raises(ValueError):
        clean_months(spark, archive, months, str(tmp_path))


def test_every_line_is_kept_or_quarantined_with_raw_text(
    spark, odd_data, archive, tmp_path
):
    jobs.rejected_lines(spark, odd_data, str(tmp_path / "quarantine"))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    lines_df = read_lines(spark, archive)
    assert to_multiset(quarantined_df.select(lines_df.columns)) <= to_multiset(lines_df)
    valid_df = clean_records(read_records(spark, archive))
    assert (
        quarantined_df.count() + valid_df.count()
        == lines_df.where("line_no > 1").count()
    )


def test_upserts_are_order_independent_and_idempotent(spark, odd_data, tmp_path):
    readings_df = load(spark, odd_data, "readings")
    feed_df = load(spark, odd_data, "reading_feed")
    store = KeyedReadings(spark, str(tmp_path))
    store.deliver(feed_df.where("delivery_id >= 70"))
    store.load(readings_df)
    store.deliver(feed_df.where("delivery_id < 100"))
    assert to_multiset(store.read()) == to_multiset(jobs.feed_upsert(spark, odd_data))
    null_key_counts = [
        df.where("sensor_id IS NULL OR ts IS NULL").distinct().count()
        for df in (readings_df, feed_df)
    ]
    assert store.without_key().count() == sum(null_key_counts)
