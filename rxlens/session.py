"""Where jobs keep their outputs: folders under the session's checkpoint directory."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

#: With this setting, Spark deletes the shuffle files of a query when it ends.
_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    This is the folder in ``spark.checkpoint.dir``, the same for every application, or else the
    parent of the context's own checkpoint folder. When the session names none, a folder
    under the warehouse directory is used and registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    root, own = spark.conf.get("spark.checkpoint.dir", None), sc.getCheckpointDir()
    if not root and own:
        root = own.rstrip("/").rpartition("/")[0]
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_rxlens_checkpoints"
        log.warning("spark.checkpoint.dir is not set; using %s", root)
    if not own:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Existing files and folders that match a path pattern, on any storage Spark reads."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job called ``name``."""
    return f"{checkpoint_root(spark)}/rxlens/{name}-{uuid.uuid4().hex[:12]}"


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has made itself in this run."""
    sc = spark.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder for this run and read back.

    This cuts the lineage: a lost executor costs only its running tasks, and later steps
    read the stored rows instead of computing them again. The shuffle files behind them are
    deleted at once, so that jobs of many steps don't fill the executors' disks.
    """
    return _written(df, run_folder(df.sparkSession, name))


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like ``stored`` whose tables are removed when the block ends.

    For tables that only later steps of the block read; what they return must be stored before.
    """
    made = []

    def keep(df: DataFrame, name: str) -> DataFrame:
        made.append(run_folder(spark, name))
        return _written(df, made[-1])

    try:
        yield keep
    finally:
        for path in made:
            remove_own(spark, path)


def _written(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(_FREE_SHUFFLE_FILES, None)
    spark.conf.set(_FREE_SHUFFLE_FILES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLE_FILES)
        else:
            spark.conf.set(_FREE_SHUFFLE_FILES, before)
    return spark.read.schema(df.schema).parquet(path)
