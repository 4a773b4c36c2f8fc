"""Streaming jobs must produce the same results regardless of micro-batch boundaries or restarts after a failure."""

from __future__ import annotations

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from depmine import Dependency
from depmine.ingest.cleaning import clean_records
from depmine.operators import passes
from depmine.sources.sensor_files import read_records
from depmine.sources.store import StoredTable
from depmine.sources.tables import table_path
from depmine.streaming import jobs, sql
from depmine.streaming.files import FileCleaner
from depmine.streaming.monitors import DeltaWindows, SoftMonitor
from depmine.streaming.runner import StreamJob, read_feed_stream, read_line_stream
from tests.odd_tables import write_monthly_files
from tests.support import to_multiset, diff_results, connect_duckdb

FEED_JOBS = [
    jobs.stream_exact_monitor,
    jobs.stream_violation_alerts,
    jobs.stream_soft_monitor,
    jobs.stream_delta_windows,
    jobs.stream_history_gate,
]


def expected(data_dir: str, job):
    return (
        connect_duckdb(data_dir)
        .sql(getattr(sql, job.__name__.upper()))
        .to_arrow_table()
    )


@pytest.mark.parametrize("job", FEED_JOBS)
def test_incremental_result_matches_batch_after_crash_recovery(
    spark, odd_data, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(passes, "SMALL_TABLE_BYTES", -1)
    feed = pq.read_table(table_path(odd_data, "reading_feed"))
    input_dir = tmp_path / "reading_feed.parquet"
    pq.write_table(
        pq.read_table(table_path(odd_data, "readings")), tmp_path / "readings.parquet"
    )
    input_dir.mkdir()
    original_on_batch = StreamJob._on_batch
    output_dir = str(tmp_path / "output")

    def crash_after_writing(*args):
        original_on_batch(*args)
        raise InterruptedError

    pq.write_table(feed.slice(0, 100), input_dir / "first.parquet")
    job(spark, str(tmp_path), output_dir)
    pq.write_table(feed.slice(90), input_dir / "second.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(StreamJob, "_on_batch", crash_after_writing)
        job(spark, str(tmp_path), output_dir)
    assert (
        diff_results(
            job(spark, str(tmp_path), output_dir).toArrow(), expected(odd_data, job)
        )
        == ""
    )


def test_incoming_files_are_cleaned_exactly_once(spark, odd_data, tmp_path):
    archive_path = table_path(odd_data, "reading_lines")
    input_dir = tmp_path / "inbox"
    for months in (["01"], ["02", "03"]):
        write_monthly_files(archive_path, input_dir, months)
        cleaner = FileCleaner(spark, str(tmp_path / "output"))
        audit_df = cleaner.catch_up(read_line_stream(spark, str(input_dir)))
    assert (
        diff_results(audit_df.toArrow(), expected(odd_data, jobs.stream_clean_files))
        == ""
    )
    assert to_multiset(cleaner.cleaned.read()) == to_multiset(
        clean_records(read_records(spark, archive_path))
    )


def test_late_events_are_routed_to_late_table(spark, odd_data, tmp_path):
    windows = DeltaWindows(spark, str(tmp_path), "temperature")
    windows.catch_up(read_feed_stream(spark, table_path(odd_data, "reading_feed")))
    late_events_sql = """SELECT DISTINCT delivery_id FROM reading_feed
        WHERE received_at > ts + INTERVAL 24 HOUR AND sensor_id IS NOT NULL AND isfinite(temperature)"""
    assert (
        to_multiset(windows.late.read().select("delivery_id"))
        == to_multiset(connect_duckdb(odd_data).sql(late_events_sql).to_arrow_table())
        != {}
    )


def test_only_conflicts_are_quarantined(spark, odd_data, tmp_path):
    jobs.stream_history_gate(spark, odd_data, str(tmp_path))
    quarantined_df, accepted_df = (
        StoredTable(spark, str(tmp_path / name)).read()
        for name in ("quarantine", "accepted")
    )
    assert {row.verdict for row in quarantined_df.collect()} == {"conflict"}
    assert {row.verdict for row in accepted_df.collect()} <= {
        "incomplete",
        "unknown",
        "ok",
    }


@pytest.mark.parametrize("job", FEED_JOBS[:3])
def test_small_batch_reads_and_rewrites_only_affected_shards(
    spark, odd_data, tmp_path, monkeypatch, job
):
    feed = pq.read_table(table_path(odd_data, "reading_feed"))
    input_dir = tmp_path / "reading_feed.parquet"
    earliest_id = feed.drop_null().sort_by("received_at")["delivery_id"][0]
    input_dir.mkdir()
    pq.write_table(
        feed.filter(pc.field("delivery_id") != earliest_id), input_dir / "first.parquet"
    )
    output_dir = tmp_path / "output"
    original_read = StoredTable.read
    read_calls = []
    job(spark, str(tmp_path), str(output_dir))
    files_before = set(output_dir.glob("*/shard=*/part-*"))

    def spy_read(table, partitions=None):
        read_calls.append(partitions if table.partition else [])
        return original_read(table, partitions)

    pq.write_table(
        feed.filter(pc.field("delivery_id") == earliest_id),
        input_dir / "second.parquet",
    )
    monkeypatch.setattr(StoredTable, "read", spy_read)
    assert (
        diff_results(
            job(spark, str(tmp_path), str(output_dir)).toArrow(),
            expected(odd_data, job),
        )
        == ""
    )
    shards_read = {
        f"shard={shard}" for partitions in read_calls[:-1] for shard in partitions
    }
    assert {
        file.parent.name
        for file in files_before ^ set(output_dir.glob("*/shard=*/part-*"))
    } <= shards_read
    assert (
        0
        < len(shards_read)
        <= (7 if job is jobs.stream_exact_monitor else 1)
        < len({file.parent.name for file in files_before})
    )


def test_uses_rocksdb_state_store(spark, odd_data, tmp_path):
    monitor = SoftMonitor(
        spark, str(tmp_path), Dependency.of("sensor_id", "location_id")
    )
    query = monitor.start(read_feed_stream(spark, table_path(odd_data, "reading_feed")))
    query.awaitTermination()
    assert [
        "rocksdbPutCount" in state.customMetrics
        for state in query.lastProgress.stateOperators
    ] == [True, True]
