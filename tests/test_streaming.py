"""Streams over files that arrive in several drops equal the batch jobs, across restarts."""

from __future__ import annotations

import os

import oracle
import pytest
from contrail.operators.distances import delay_halved_pct_by_distance
from contrail.plans import jobs
from contrail.sources.flights import type_flights
from contrail.streaming import batchlog
from contrail.streaming import jobs as stream_jobs
from contrail.streaming import reports as streams
from contrail.streaming.batchlog import BatchLog

STREAMS = [
    ("cancelled_pct_daily_stream", "cancelled_pct_daily"),
    ("weather_cancelled_pct_weekly_stream", "weather_cancelled_pct_weekly"),
    ("airport_penalty_weekly_stream", "airport_penalty_weekly"),
    ("route_flights_monthly_stream", "route_flights_monthly"),
    ("delay_halved_pct_by_distance_stream", "delay_halved_pct_by_distance"),
    ("flights_stream_ingest", "load_flights"),
]


def _drop_files(spark, odd_dir, folder, years):
    """Write the dirty flights of some yearly files as separate arriving Parquet files."""
    raw = jobs.raw_flights(spark, odd_dir)
    for year in years:
        part = raw.where(raw.source_file == f"{year}.csv.bz2")
        part.coalesce(1).write.parquet(f"{folder}/drop_{year}")


def test_streams_resume_and_match_batch(spark, odd_dir, scratch):
    tables = f"{scratch}/arriving"
    _drop_files(spark, odd_dir, f"{tables}/flights.parquet", range(1994, 2001))
    for stream, _ in STREAMS:
        getattr(stream_jobs, stream)(spark, tables, f"{scratch}/{stream}")
    # More files arrive (late December rows of earlier years among them); the
    # rerun resumes from its checkpoint and must not count anything twice.
    _drop_files(spark, odd_dir, f"{tables}/flights.parquet", range(2001, 2009))
    jobs.raw_flights(spark, odd_dir).write.parquet(f"{scratch}/whole/flights.parquet")
    for stream, batch in STREAMS:
        got = oracle.spark_rows(getattr(stream_jobs, stream)(spark, tables, f"{scratch}/{stream}"))
        want = oracle.spark_rows(getattr(jobs, batch)(spark, f"{scratch}/whole"))
        assert got == want, stream


def test_a_stop_between_writing_and_recording_loses_and_doubles_nothing(spark, odd_dir, scratch, monkeypatch):
    write = BatchLog.write

    def stopped(log, rows, number):
        rows.write.parquet(f"{log.root}/data/batch={number}/attempt=unfinished")
        raise OSError("stopped before the batch was recorded")

    monkeypatch.setattr(BatchLog, "write", stopped)
    with pytest.raises(Exception, match="stopped before"):
        stream_jobs.flights_stream_ingest(spark, odd_dir, f"{scratch}/state")
    monkeypatch.setattr(BatchLog, "write", write)
    got = oracle.spark_rows(stream_jobs.flights_stream_ingest(spark, odd_dir, f"{scratch}/state"))
    assert got == oracle.spark_rows(jobs.load_flights(spark, odd_dir))


def test_quarantine_stream_sets_aside_bad_dates(spark, odd_dir):
    bad = stream_jobs.flights_stream_quarantine(spark, odd_dir)
    assert {r.reason for r in bad.select("reason").distinct().collect()} == {"bad_date"}
    typed = stream_jobs.flights_stream_ingest(spark, odd_dir)
    assert bad.count() + typed.count() == jobs.raw_flights(spark, odd_dir).count()


def test_line_stream_matches_batch_for_a_file_and_a_folder(spark, odd_dir, scratch):
    want = oracle.spark_rows(jobs.parse_flight_lines(spark, odd_dir))
    jobs.flight_lines(spark, odd_dir).repartition(3).write.parquet(f"{scratch}/flight_lines.parquet")
    for tables in (odd_dir, scratch):
        assert oracle.spark_rows(stream_jobs.flight_lines_stream_parse(spark, tables)) == want


def test_a_report_is_read_from_its_last_snapshot_and_later_batches(spark, odd_dir, scratch, monkeypatch):
    monkeypatch.setattr(batchlog, "SNAPSHOT_EVERY", 2)
    tables, state = f"{scratch}/arriving", f"{scratch}/state"
    for years in (range(1994, 1998), range(1998, 2001)):
        _drop_files(spark, odd_dir, f"{tables}/flights.parquet", years)
        stream = streams.read_flight_stream(spark, f"{tables}/flights.parquet", 1)
        streams.update_report_stream(stream, "route_distance_counts", state)
    got = streams.current_report(spark, "route_distance_counts", state)
    raw = jobs.raw_flights(spark, odd_dir)
    arrived = type_flights(raw.where(raw.source_file < "2001"))
    assert oracle.spark_rows(got) == oracle.spark_rows(delay_halved_pct_by_distance(arrived))
    assert sorted(name for name in os.listdir(f"{state}/changes/snapshots") if name.isdigit()) == ["1", "3", "5"]
    folders = {file.split("/changes/")[1].split("/part-")[0].split("/attempt=")[0] for file in got.inputFiles()}
    assert folders == {"snapshots/5", "data/batch=6"}


def test_a_batch_run_again_after_its_snapshot_counts_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(batchlog, "SNAPSHOT_EVERY", 1)
    changes = [spark.createDataFrame(rows, "key string, n long") for rows in ([("a", 1), ("b", 1)], [("a", 2)], [("c", 5)])]
    log = BatchLog(spark, scratch, changes[0].schema)
    assert log.latest(["key"]).count() == 0
    for number, rows in ((0, changes[0]), (1, changes[1]), (1, changes[1]), (2, changes[2])):
        log.write_changes(rows, number, ["key"])
    assert sorted(map(tuple, log.latest(["key"]).collect())) == [("a", 2), ("b", 1), ("c", 5)]
    assert log.read().count() == 4
