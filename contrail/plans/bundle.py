"""The report bundle: five reports over one typed read of the flight files.

The raw records are typed once and written as a Parquet table of the columns the
reports use; the reports then read that table.  Each report has one folder under
the bundle's own.  Every folder is written elsewhere and appears whole, in one step,
so a run that follows a stopped one writes only what is missing, and there is never
more than one copy of a report.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.operators import cancellations, distances, penalty, routes
from contrail.session import is_written, materialize, publish
from contrail.sources import reports
from contrail.sources.flights import type_flights

# Columns the five reports read.
REPORT_INPUT_COLUMNS = [
    "year", "month", "day_of_month", "day_of_week", "arr_delay", "dep_delay",
    "origin", "dest", "distance", "cancelled", "cancellation_code", "flight_date",
]


@dataclass(frozen=True)
class Report:
    name: str
    build: Callable[[DataFrame], DataFrame]
    keys: list[str]
    value: str


# The five reports with the first set of rules, written as headerless CSV.
REPORTS = [
    Report("cfpd", cancellations.cancelled_pct_daily, ["flight_date"], "cancelled_pct"),
    Report("pwcpw", cancellations.weather_cancelled_pct_weekly, ["week_start"],
           "weather_cancelled_pct"),
    Report("pddhpg", distances.delay_halved_pct_by_distance, ["distance_group"], "halved_pct"),
    Report("ppa", penalty.airport_penalty_weekly, ["week_start", "iata"], "score"),
    Report("fppm", routes.route_flights_monthly, ["airport_a", "airport_b", "year", "month"],
           "n_flights"),
]

# The five reports with the alternate rules, written as key-tab-value text.
ALTERNATE_REPORTS = [
    Report("pcfpd", cancellations.cancelled_pct_daily, ["flight_date"], "cancelled_pct"),
    Report("pwcpw", lambda f: cancellations.weather_cancelled_pct_weekly(f, "cancelled_and_code"),
           ["week_start"], "weather_cancelled_pct"),
    Report("pddhpg", distances.delay_halved_pct_by_route_group, ["distance_group"], "halved_pct"),
    Report("ppa", lambda f: penalty.airport_penalty_weekly(f, include_unobserved=True),
           ["week_start", "iata"], "score"),
    Report("fppm", routes.route_flights_monthly, ["airport_a", "airport_b", "year", "month"],
           "n_flights"),
]

TYPED_INPUT = "_typed_input"


def _run(raw: DataFrame, out_dir: str, plan: list[Report], text: bool) -> DataFrame:
    spark = raw.sparkSession
    missing = [report for report in plan if not is_written(spark, f"{out_dir}/{report.name}")]
    typed_path = f"{out_dir}/{TYPED_INPUT}"
    if missing and not is_written(spark, typed_path):
        publish(spark, typed_path, type_flights(raw).select(*REPORT_INPUT_COLUMNS).write.parquet)
    for report in missing:
        rows = report.build(spark.read.parquet(typed_path))

        def write(path: str, report: Report = report, rows: DataFrame = rows) -> None:
            if text:
                reports.write_key_value_text(rows, path, report.keys, report.value)
            else:
                reports.write_report_csv(rows, path, report.keys)

        publish(spark, f"{out_dir}/{report.name}", write)
    return spark.createDataFrame(
        [(report.name, spark.read.text(f"{out_dir}/{report.name}").count()) for report in plan],
        "report string, n_rows bigint",
    )


def report_bundle(raw: DataFrame, out_dir: str) -> DataFrame:
    """Run the five reports over one typed read; write headerless CSV folders sorted by key.

    Returns ``report, n_rows``.  Any failure raises; the next run with the same
    ``out_dir`` completes the bundle.  ``out_dir`` belongs to one input: reports
    that are already there are not computed again.
    """
    return _run(raw, out_dir, REPORTS, text=False)


def report_bundle_alternate_rules(raw: DataFrame, out_dir: str) -> DataFrame:
    """The five reports under the alternate rules, as key-tab-value text folders."""
    return _run(raw, out_dir, ALTERNATE_REPORTS, text=True)


def report_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines of a complete CSV bundle, numbered in file order, with their key and value.

    Spark numbers the lines of each block of a file as it reads them; a running
    total over the blocks makes these the report's own numbers.  Only the blocks,
    one row each, are ordered in one place.
    """
    lines = reduce(DataFrame.unionAll, [
        spark.read.text(f"{out_dir}/{report.name}").select(
            F.lit(report.name).alias("report"), F.col("value").alias("line"),
            F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("at"),
        )
        for report in REPORTS
    ])
    lines = materialize(lines, "report-lines")  # so that both reads see the same numbers
    blocks = lines.groupBy("report", "file", "start").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("report").orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("n_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    last_comma = r"^(.*),([^,]*)$"
    return lines.join(blocks, ["report", "file", "start"]).select(
        "report", (F.col("n_before") + F.col("at") - F.col("first") + 1).alias("line_no"), "line",
        F.regexp_extract("line", last_comma, 1).alias("line_key"),
        F.regexp_extract("line", last_comma, 2).cast("double").alias("line_value"),
    )


# Reference statements in DuckDB SQL over a ``flights`` view of raw records:
# the row count of every report of each bundle.
REPORT_BUNDLE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, (SELECT count(*) FROM ({sql})) AS n_rows"
    for name, sql in [
        ("cfpd", cancellations.CANCELLED_PCT_DAILY_SQL),
        ("pwcpw", cancellations.WEATHER_CANCELLED_PCT_WEEKLY_SQL),
        ("pddhpg", distances.DELAY_HALVED_PCT_BY_DISTANCE_SQL),
        ("ppa", penalty.AIRPORT_PENALTY_WEEKLY_SQL),
        ("fppm", routes.ROUTE_FLIGHTS_MONTHLY_SQL),
    ]
)

REPORT_BUNDLE_ALTERNATE_RULES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, (SELECT count(*) FROM ({sql})) AS n_rows"
    for name, sql in [
        ("pcfpd", cancellations.CANCELLED_PCT_DAILY_SQL),
        ("pwcpw", cancellations.WEATHER_CANCELLED_PCT_WEEKLY_STRICT_SQL),
        ("pddhpg", distances.DELAY_HALVED_PCT_BY_ROUTE_GROUP_SQL),
        ("ppa", penalty.AIRPORT_PENALTY_WEEKLY_WITH_UNOBSERVED_SQL),
        ("fppm", routes.ROUTE_FLIGHTS_MONTHLY_SQL),
    ]
)
