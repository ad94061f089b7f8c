"""The five reports brought up to date file by file, from stored counts that add up.

Yearly files are read and typed once, all new ones together.  Each file's flights
are counted per key of each report, the counts are added to those of all files
before it, and the reports are made anew from the sums.  A route's agreed distance
may change with a new file and move earlier flights to another distance group; so
the halved-delay report is kept as counts per route and reported distance, and
grouped at the end.

Each file's results are one numbered folder, which appears in one step: ``counts``
(the sums so far), ``reports`` (all five, one subfolder each) and ``changes``.  A run
that follows a stopped one goes on after the last folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import cancellations, distances, penalty, routes
from contrail.plans.bundle import REPORT_INPUT_COLUMNS
from contrail.session import list_folder, materialize, publish
from contrail.sources.flights import type_flights

HALVED = "pddhpg"
#: What a report's sum is divided by where that isn't a count, and then multiplied by.
FIXED_BOTTOM = {"ppa": 2, "fppm": 1}
PERCENT = 100.0


def file_counts(flights: DataFrame) -> DataFrame:
    """The counts behind all five reports over typed flights: ``report, key, top, bottom``.

    ``key`` holds the report's key columns as text.  ``bottom`` is null where the
    value is no share: penalties are counted in half points, traffic in flights.
    """
    def counts(report: str, rows: DataFrame, key: list[str], top: Column | str, bottom: str | None = None) -> DataFrame:
        top = F.col(top) if isinstance(top, str) else top
        return rows.select(
            F.lit(report).alias("report"), F.array(*[F.col(c).cast("string") for c in key]).alias("key"),
            top.cast("long").alias("top"), (F.col(bottom) if bottom else F.lit(None)).cast("long").alias("bottom"),
        )

    return reduce(DataFrame.unionAll, [
        counts("cfpd", cancellations.cancelled_counts_daily(flights), ["flight_date"], "n_cancelled", "n_flights"),
        counts("pwcpw", cancellations.weather_cancelled_counts_weekly(flights), ["week_start"], "n_weather", "n_flights"),
        counts(HALVED, distances.route_distance_counts(flights), ["airport_a", "airport_b", "distance"], "n_halved", "n_eligible"),
        counts("ppa", penalty.airport_penalty_weekly(flights), ["week_start", "iata"], F.col("score") * 2),
        counts("fppm", routes.route_flights_monthly(flights), ["airport_a", "airport_b", "year", "month"], "n_flights"),
    ])


def finished_reports(counts: DataFrame) -> DataFrame:
    """All rows of the five reports from summed counts: ``report, key, value`` and the value's exact ``top`` and ``bottom``."""
    routed = counts.where(F.col("report") == HALVED).select(
        F.col("key")[0].alias("airport_a"), F.col("key")[1].alias("airport_b"), F.col("key")[2].cast("int").alias("distance"),
        F.col("top").alias("n_halved"), F.col("bottom").alias("n_eligible"),
    )
    grouped = distances.halved_counts_by_distance(routed).select(
        F.lit(HALVED).alias("report"), F.array(F.col("distance_group").cast("string")).alias("key"),
        F.col("n_halved").alias("top"), F.col("n_eligible").alias("bottom"),
    )
    fixed = F.create_map(*[F.lit(part) for pair in FIXED_BOTTOM.items() for part in pair])[F.col("report")]
    rows = counts.where(F.col("report") != HALVED).unionAll(grouped).withColumn("bottom", F.coalesce("bottom", fixed.cast("long")))
    return rows.withColumn("value", F.col("top") / F.col("bottom") * F.when(fixed.isNull(), PERCENT).otherwise(1.0))


def _changes(before: DataFrame | None, after: DataFrame, source_file: str) -> DataFrame:
    """Per report: its rows, and how many keys are new, gone or have another value, compared as fractions."""
    def side(rows: DataFrame, name: str) -> DataFrame:
        exact = F.struct(*[F.col(c).cast("decimal(19,0)").alias(c) for c in ("top", "bottom")])
        return rows.select("report", "key", exact.alias(name))

    before = after.where(F.lit(False)) if before is None else before
    both = side(after, "new").join(side(before, "old"), ["report", "key"], "full")
    differ = F.col("new.top") * F.col("old.bottom") != F.col("old.top") * F.col("new.bottom")
    found = both.groupBy("report").agg(
        F.count("new").alias("n_rows"), F.count_if(F.col("old").isNull()).alias("n_added"),
        F.count_if(F.col("new").isNull()).alias("n_removed"), F.count_if(differ).alias("n_changed"),
    )
    names = after.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, ("cfpd", "pwcpw", HALVED, "ppa", "fppm")))).alias("report"))
    counted = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_added", "n_removed", "n_changed")]
    return names.join(found, "report", "left").select(F.lit(source_file).alias("source_file"), "report", *counted)


def _done(spark: SparkSession, out_dir: str) -> list[str]:
    """Folders of the files taken in so far, in order."""
    return [f"{out_dir}/{name}" for name in sorted(list_folder(spark, out_dir)) if name.isdigit()]


def _take_in(flights: DataFrame, source_file: str, out_dir: str) -> None:
    """Add one file's typed flights to the sums and publish the reports after it."""
    spark, done = flights.sparkSession, _done(flights.sparkSession, out_dir)
    counts = file_counts(flights)
    if done:
        counts = counts.unionByName(spark.read.parquet(f"{done[-1]}/counts"))
    counts = counts.groupBy("report", "key").agg(F.sum("top").alias("top"), F.sum("bottom").alias("bottom"))

    def write(folder: str) -> None:
        counts.write.parquet(f"{folder}/counts")
        finished_reports(spark.read.parquet(f"{folder}/counts")).write.partitionBy("report").parquet(f"{folder}/reports")
        before = spark.read.parquet(f"{done[-1]}/reports") if done else None
        _changes(before, spark.read.parquet(f"{folder}/reports"), source_file).coalesce(1).write.parquet(f"{folder}/changes")

    publish(spark, f"{out_dir}/{len(done):06d}", write)


def refresh_reports(raw: DataFrame, out_dir: str) -> DataFrame:
    """Take in every yearly file that follows the last one in ``out_dir``, and list what each file changed.

    Files come in the order of their names; ``raw`` needn't hold the earlier ones any
    more.  Returns ``source_file, report, n_rows, n_added, n_removed, n_changed`` for
    all files so far: the report's rows after that file, its new and vanished keys, and
    the keys whose value differs.
    """
    spark = raw.sparkSession
    last = None
    if done := _done(spark, out_dir):
        last = spark.read.parquet(f"{done[-1]}/changes").first().source_file
    arrived = raw if last is None else raw.where(F.col("source_file") > last)
    typed = materialize(type_flights(arrived).select(*REPORT_INPUT_COLUMNS, "source_file"), "report-refresh-input", "source_file")
    for row in typed.select("source_file").distinct().orderBy("source_file").collect():
        _take_in(typed.where(F.col("source_file") == row.source_file), row.source_file, out_dir)
    folders = [f"{folder}/changes" for folder in _done(spark, out_dir)]
    if folders:
        return spark.read.parquet(*folders)
    counted = ", ".join(f"{name} long" for name in ("n_rows", "n_added", "n_removed", "n_changed"))
    return spark.createDataFrame([], f"source_file string, report string, {counted}")


def current_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """The five reports after the last file taken in: ``report, key, value, top, bottom``."""
    return spark.read.parquet(f"{_done(spark, out_dir)[-1]}/reports")
