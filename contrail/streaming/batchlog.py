"""Exactly-once output of micro-batches without deleting anything.

``foreachBatch`` may run a micro-batch again after a failure.  Each attempt
therefore writes into a fresh folder ``data/batch=<id>/attempt=<token>`` and,
only once its files are committed, appends one row to a small commit table.
Readers take one committed attempt per batch, so a batch that was written
twice, or half-written before a stop, never shows up twice or in part.

A log of changed rows also takes snapshots: every so many batches, each key's
newest row goes into one folder, which appears in one step and is named for the
last batch in it.  Later commits are kept apart from earlier ones, so that reading
the newest rows costs one snapshot and the batches after it, however long the
stream has been running.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.session import list_folder, publish

COMMITS = "_commits"
DATA = "data"
SNAPSHOTS = "snapshots"
#: Batches after which a log of changes takes a snapshot.
SNAPSHOT_EVERY = 20


class BatchLog:
    """Per-batch outputs under ``root`` with a commit table beside them."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's rows, then record the attempt as committed."""
        attempt = "a" + uuid.uuid4().hex
        path = f"{self.root}/{DATA}/batch={batch_id}/attempt={attempt}"
        df.write.mode("errorifexists").parquet(path)
        commit = self.spark.createDataFrame([(batch_id, attempt)], "batch long, attempt string")
        commit.coalesce(1).write.mode("append").parquet(f"{self.root}/{COMMITS}/after={self._last_snapshot()}")

    def write_changes(self, df: DataFrame, batch_id: int, keys: list[str]) -> None:
        """Write one micro-batch's changed rows, and a snapshot if the last one is old enough."""
        self.write(df, batch_id)
        if batch_id - self._last_snapshot() >= SNAPSHOT_EVERY:
            newest = self.latest(keys)
            publish(self.spark, f"{self.root}/{SNAPSHOTS}/{batch_id}", newest.write.parquet)

    def _last_snapshot(self) -> int:
        """The last batch in the newest snapshot, -1 without one."""
        names = list_folder(self.spark, f"{self.root}/{SNAPSHOTS}")
        return max((int(name) for name in names if name.isdigit()), default=-1)

    def _committed(self, path: str) -> DataFrame | None:
        """One attempt of each batch committed under ``path``; none before the first commit."""
        try:
            commits = self.spark.read.schema("batch long, attempt string").parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return commits.groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def read(self) -> DataFrame:
        """All committed rows, one attempt per batch, with their ``batch`` number.

        Before the first commit the log is empty: it then gives no rows, with
        the schema it was opened with.
        """
        committed = self._committed(f"{self.root}/{COMMITS}")
        if committed is None:
            return self._nothing()
        data = (
            self.spark.read.option("basePath", f"{self.root}/{DATA}")
            .parquet(f"{self.root}/{DATA}")
            .withColumn("batch", F.col("batch").cast("long"))
            .withColumn("attempt", F.col("attempt").cast("string"))
        )
        return data.join(committed, ["batch", "attempt"], "left_semi").drop("attempt")

    def _nothing(self) -> DataFrame:
        return self.spark.createDataFrame([], T.StructType(self.schema.fields + [T.StructField("batch", T.LongType())]))

    def _since_snapshot(self) -> DataFrame:
        """The newest snapshot's rows and those of the batches after it, read from their folders alone."""
        snapshot = self._last_snapshot()
        rows = self._nothing()
        if snapshot >= 0:
            kept = self.spark.read.schema(self.schema).parquet(f"{self.root}/{SNAPSHOTS}/{snapshot}")
            rows = kept.withColumn("batch", F.lit(snapshot).cast("long"))
        committed = self._committed(f"{self.root}/{COMMITS}/after={snapshot}")
        # At most SNAPSHOT_EVERY rows; a batch run again after its snapshot is in there already.
        later = [] if committed is None else committed.where(F.col("batch") > snapshot).collect()
        if later:
            folders = [f"{self.root}/{DATA}/batch={row.batch}/attempt={row.attempt}" for row in later]
            changed = self.spark.read.schema(self.schema).option("basePath", f"{self.root}/{DATA}").parquet(*folders)
            rows = rows.unionByName(changed.select(*self.schema.names, F.col("batch").cast("long").alias("batch")))
        return rows

    def latest(self, keys: list[str]) -> DataFrame:
        """For a log of changes: each key's row from the latest batch that changed it."""
        rows = self._since_snapshot()
        values = [c for c in rows.columns if c not in keys and c != "batch"]
        newest = rows.groupBy(*keys).agg(
            F.max_by(F.struct(*values), F.col("batch")).alias("_row")
        )
        return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
