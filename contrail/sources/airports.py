"""The airport dimension: codes, names, places and coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import trimmed

AIRPORT_COLUMNS = ["iata", "name", "city", "country", "latitude", "longitude"]


def load_airports(airports: DataFrame) -> DataFrame:
    """The airport dimension with codes trimmed of spaces, tabs, CR and LF.

    Rows are kept as they are, repeats included; ``state`` is not carried.
    The table has one row per airport, so it stays small at any flight volume
    and joins to flights as a broadcast side.
    """
    return airports.select(
        trimmed("iata").alias("iata"), "name", "city", "country",
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
    )


def read_airport_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the airport list stored as a Parquet table."""
    return spark.read.parquet(path)


def read_airport_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the airport list from a CSV file with a header, selecting columns by name.

    Header names are matched case-insensitively, so ``IATA``/``Latitude``
    headers map onto the lower-case columns.
    """
    df = spark.read.option("header", True).csv(path)
    return df.select(
        *[F.col(c) for c in ("iata", "name", "city", "state", "country")],
        F.col("latitude").try_cast("double").alias("latitude"),
        F.col("longitude").try_cast("double").alias("longitude"),
    )


# Reference statement in DuckDB SQL over an ``airports`` view of the raw list,
# used by the tests to check ``load_airports``.
LOAD_AIRPORTS_SQL = (
    "SELECT trim(iata, ' ' || chr(9) || chr(13) || chr(10)) AS iata, name, city, country, "
    "CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude FROM airports"
)
