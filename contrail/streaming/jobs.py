"""Runnable streaming jobs over a table whose files may still be arriving.

Each job reads the table as a stream, processes everything that has arrived and
stops.  Progress, state and output live in ``state_dir``: a job that is given
the folder of an earlier run picks up only what arrived since.  Without one, a
job starts afresh in a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.session import fresh_dir
from contrail.streaming import reports as streams


def flights_stream_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Typed flights; rows with an impossible date are set aside."""
    out = state_dir or fresh_dir(spark, "streams/flights_ingest")
    streams.ingest_flight_stream(streams.read_flight_stream(spark, f"{tables_dir}/flights.parquet"), out)
    return streams.ingested_flights(spark, out)


def flights_stream_quarantine(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The raw rows that the ingest sets aside."""
    out = state_dir or fresh_dir(spark, "streams/flights_ingest")
    streams.ingest_flight_stream(streams.read_flight_stream(spark, f"{tables_dir}/flights.parquet"), out)
    return streams.quarantined_flights(spark, out)


def flight_lines_stream_parse(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Typed flights from raw CSV lines."""
    out = state_dir or fresh_dir(spark, "streams/flight_lines")
    streams.parse_line_stream(streams.read_line_stream(spark, f"{tables_dir}/flight_lines.parquet"), out)
    return spark.read.parquet(f"{out}/rows")


def _report(spark: SparkSession, tables_dir: str, report: str, state_dir: str | None) -> DataFrame:
    out = state_dir or fresh_dir(spark, f"streams/{report}")
    streams.update_report_stream(streams.read_flight_stream(spark, f"{tables_dir}/flights.parquet"), report, out)
    return streams.current_report(spark, report, out)


def cancelled_pct_daily_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return _report(spark, tables_dir, "cancelled_pct_daily", state_dir)


def weather_cancelled_pct_weekly_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return _report(spark, tables_dir, "weather_cancelled_pct_weekly", state_dir)


def airport_penalty_weekly_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return _report(spark, tables_dir, "airport_penalty_weekly", state_dir)


def route_flights_monthly_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return _report(spark, tables_dir, "route_flights_monthly", state_dir)


def delay_halved_pct_by_distance_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return _report(spark, tables_dir, "route_distance_counts", state_dir)
