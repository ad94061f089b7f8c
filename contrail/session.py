"""Session helpers: where jobs keep checkpoints and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage, and a missing setting is
    an error.  Only a local session without the setting gets a fresh private
    folder, which is then registered as the session's checkpoint folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="contrail-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for the job ``name`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/contrail/{name}"


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared checkpoint folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/contrail/rdd")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of the job ``name``, not yet created."""
    return f"{work_dir(spark, name)}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint folder and read it back.

    Later plans start from the files, so nothing upstream runs twice, a lost
    executor costs nothing, and the planner knows the table's real size.  With
    columns to partition by, filters on these read only the files they name.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and the path as it takes it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a Spark job has finished writing the folder ``path``."""
    files, success = _file_system(spark, f"{path}/_SUCCESS")
    return files.exists(success)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    files, place = _file_system(spark, path)
    return [found.getPath().getName() for found in files.listStatus(place)] if files.exists(place) else []


def _move(spark: SparkSession, source: str, target: str) -> None:
    files, place = _file_system(spark, target)
    files.mkdirs(place.getParent())
    if not files.rename(_file_system(spark, source)[1], place):
        raise OSError(f"could not move {source} to {target}")


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write(folder)`` fill a new folder, then give it the name ``path`` in one step.

    A run that is stopped at any moment, even while its files are being committed,
    leaves nothing at ``path``.  What lies there already, such as part files
    without their mark of success, is moved aside and kept.  Both wait beside
    ``path`` in ``_unfinished``, which readers of the parent folder pass over.  The
    step is atomic where renaming a folder is, as on HDFS and local disks.
    """
    aside = f"{path.rsplit('/', 1)[0]}/_unfinished/_{uuid.uuid4().hex}"
    write(aside)
    files, place = _file_system(spark, path)
    if files.exists(place):
        _move(spark, path, f"{aside}_before")
    _move(spark, aside, path)
