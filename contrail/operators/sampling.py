"""Random samples of flight records."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.session import materialize
from contrail.sources.flights import RAW_COLUMNS


def sample_flights(raw: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """Exactly ``n`` raw records (all if fewer) drawn without replacement.

    Every row gets a seeded hash of its content as a random key and the ``n``
    smallest keys win, ties broken by the row itself.  The key depends only on
    the row and the seed, not on how the input is split into partitions, so a
    fixed seed draws the same rows.  Spark runs this as a distributed top-n:
    every task keeps ``n`` candidates.  Copies of a row share a key, so a row
    is drawn at most as often as it occurs.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in RAW_COLUMNS])
    return raw.orderBy(key, *RAW_COLUMNS).limit(n).select(*RAW_COLUMNS)


def sample_flight_table(spark: SparkSession, path: str, n: int = 5, seed: int = 42) -> DataFrame:
    """Exactly ``n`` raw records (all if fewer) of the Parquet table at ``path``, drawn by position.

    The files' footers say how many rows each holds, so the positions are drawn
    without reading any, and only the files they fall into are opened.  Every row
    is equally likely, and a fixed seed draws the same rows as long as the files
    stay the same.
    """
    table = spark.read.parquet(path)
    files = table.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("rows"))
    end = F.sum("rows").over(Window.orderBy("file"))  # one row per file
    files = materialize(files.select("file", end.alias("end"), (end - F.col("rows")).alias("start")), "sampled-files")
    total = files.agg(F.max("end")).first()[0] or 0
    drawn = random.Random(seed).sample(range(total), min(n, total))
    drawn = spark.createDataFrame([(position,) for position in drawn], "position long")
    places = drawn.join(files, F.col("position").between(F.col("start"), F.col("end") - 1))
    places = places.select("file", (F.col("position") - F.col("start")).alias("row")).collect()
    in_files = F.col("_metadata.file_path").isin(sorted({place.file for place in places}))
    rows = table.where(in_files).select(*RAW_COLUMNS, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    wanted = F.broadcast(spark.createDataFrame(places, "file string, row long"))  # n rows, here already
    return rows.join(wanted, ["file", "row"], "left_semi").select(*RAW_COLUMNS)
