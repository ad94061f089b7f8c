"""Structured Streaming versions of the ingest and the five reports.

Flight files arrive in a folder; a file stream source picks them up in
arrival order, many files per micro-batch.  Each stream keeps its progress
and its aggregation state in a checkpoint folder, so a stopped job resumes
where it stopped without losing or double-counting rows.

The report streams keep running totals per key in Spark's state store
(partial sums and counts, never rows) and emit the keys a micro-batch
changed (update mode).  No watermark is set: a December flight filed with
the next year still updates its week, so the state holds one row per key of
the report, which grows with the calendar and the route network, not with
the flights.  Changed rows go to a ``BatchLog``; the current report is each
key's newest row, read from the log's last snapshot and the batches after it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import civil_date
from contrail.operators.cancellations import cancelled_pct_daily, weather_cancelled_pct_weekly
from contrail.operators.distances import (
    halved_pct_from_route_distance_counts,
    route_distance_counts,
)
from contrail.operators.penalty import airport_penalty_weekly
from contrail.operators.routes import route_flights_monthly
from contrail.sources.flights import RAW_COLUMNS, RAW_SCHEMA, type_flights, typed_columns
from contrail.sources.lines import parse_flight_lines
from contrail.streaming.batchlog import BatchLog

LINE_SCHEMA = "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING"


# Most files of a micro-batch.
FILES_PER_BATCH = 1000


def _read_stream(spark: SparkSession, schema: T.StructType | str, table: str,
                 files_per_batch: int) -> DataFrame:
    """Rows of the table at ``table``: one Parquet file or a folder, oldest files first.

    Files are found in subfolders too, so a drop may be a folder of part files.
    A stream can't start from the path of a single file, but it can from a
    pattern that only this path matches.
    """
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{table[:-1]}[{table[-1]}]")
    )


def read_flight_stream(spark: SparkSession, table: str,
                       files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Raw flight records arriving as Parquet files in ``table``."""
    return _read_stream(spark, RAW_SCHEMA, table, files_per_batch)


def read_line_stream(spark: SparkSession, table: str,
                     files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Raw CSV lines (``line_id, file_name, line_no, line``) arriving as Parquet files."""
    return _read_stream(spark, LINE_SCHEMA, table, files_per_batch)


def _run(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
         mode: str = "update") -> None:
    """Process everything that has arrived, then stop (``availableNow``)."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# Ingest


def ingest_flight_stream(raw: DataFrame, out_dir: str) -> None:
    """Type arriving raw records once and append them to the log under ``out_dir``.

    Every row is written once: typed, and with its raw fields beside them only
    if its date is impossible.
    """
    log = _ingest_log(raw.sparkSession, out_dir)
    _run(raw, f"{out_dir}/_checkpoint", lambda batch, number: log.write(_typed_or_raw(batch), number),
         mode="append")


def _typed_or_raw(raw: DataFrame) -> DataFrame:
    typed = raw.select(*typed_columns(), "source_file", F.struct(*RAW_COLUMNS).alias("raw"))
    dated = typed.withColumn("flight_date", civil_date("year", "month", "day_of_month"))
    return dated.withColumn("raw", F.when(F.col("flight_date").isNull(), F.col("raw")))


def _ingest_log(spark: SparkSession, out_dir: str) -> BatchLog:
    return BatchLog(spark, f"{out_dir}/rows", _typed_or_raw(spark.createDataFrame([], RAW_SCHEMA)).schema)


def ingested_flights(spark: SparkSession, out_dir: str) -> DataFrame:
    """Typed flights that an ingest stream has taken in."""
    rows = _ingest_log(spark, out_dir).read()
    return rows.where(F.col("flight_date").isNotNull()).select(*RAW_COLUMNS, "flight_date")


def quarantined_flights(spark: SparkSession, out_dir: str) -> DataFrame:
    """Raw rows that an ingest stream has set aside, with the reason."""
    rows = _ingest_log(spark, out_dir).read()
    return rows.where(F.col("flight_date").isNull()).select("raw.*", F.lit("bad_date").alias("reason"))


def parse_line_stream(lines: DataFrame, out_dir: str) -> None:
    """Parse arriving raw lines into typed flight rows in the Parquet table ``out_dir/rows``.

    Parsing is stateless, so the built-in file sink records each batch's
    files in its own log and gives exactly-once output on restart.
    """
    query = (
        parse_flight_lines(lines).writeStream.format("parquet")
        .option("path", f"{out_dir}/rows")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# Report streams


@dataclass(frozen=True)
class StreamReport:
    keys: list[str]
    build: Callable[[DataFrame], DataFrame]


# Reports kept by streams, with their keys.  The halved-delay report is kept
# as counts per (route, distance) and finished when read, because a new
# conflicting distance can move earlier flights between groups.
STREAM_REPORTS = {
    "cancelled_pct_daily": StreamReport(["flight_date"], cancelled_pct_daily),
    "weather_cancelled_pct_weekly": StreamReport(["week_start"], weather_cancelled_pct_weekly),
    "airport_penalty_weekly": StreamReport(["week_start", "iata"], airport_penalty_weekly),
    "route_flights_monthly": StreamReport(["airport_a", "airport_b", "year", "month"],
                                          route_flights_monthly),
    "route_distance_counts": StreamReport(["airport_a", "airport_b", "distance"],
                                          route_distance_counts),
}


def update_report_stream(raw: DataFrame, report: str, out_dir: str) -> None:
    """Keep one report's running aggregate up to date from arriving raw records."""
    spec, log = STREAM_REPORTS[report], _report_log(raw.sparkSession, report, out_dir)
    _run(spec.build(type_flights(raw)), f"{out_dir}/_checkpoint",
         lambda changed, number: log.write_changes(changed, number, spec.keys))


def _report_log(spark: SparkSession, report: str, out_dir: str) -> BatchLog:
    empty = type_flights(spark.createDataFrame([], RAW_SCHEMA))
    return BatchLog(spark, f"{out_dir}/changes", STREAM_REPORTS[report].build(empty).schema)


def current_report(spark: SparkSession, report: str, out_dir: str) -> DataFrame:
    """The report as of the last processed micro-batch."""
    spec = STREAM_REPORTS[report]
    latest = _report_log(spark, report, out_dir).latest(spec.keys)
    if report == "route_distance_counts":
        return halved_pct_from_route_distance_counts(latest)
    return latest
