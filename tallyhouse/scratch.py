"""Intermediate results, persisted to shared storage so that they survive executor loss."""

from __future__ import annotations

import gc
import re
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage import Folder

# Deletes are I/O-bound, so run this many concurrently.
MAX_PARALLEL_DELETES = 16


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    Only a local-mode session may fall back to a temporary directory.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", context.master):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tallyhouse-")
        context.setCheckpointDir(checkpoint_dir)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage, for a job that was given no output directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint.

    Column pruning gives each consumer of a shared DataFrame its own copy of the plan, so without
    this an expensive join would run once per consumer.
    """
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark deletes unused shuffle files. Call between large steps.

    Spark removes a shuffle's files once no DataFrame references them, but only detects this during
    garbage collection, which it otherwise requests every 30 minutes.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def write_and_reload(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, which gives an accurate size and allows column pruning.

    The files are kept until the application exits.
    """
    folder = ScratchFolder(df.sparkSession, "table").until_exit()
    return _round_trip_parquet(df, f"{folder.uri}/rows")


class ScratchFolder(Folder):
    """A new, uniquely named folder. This is the only folder type that supports deletion.

    It is created under ``parent_dir``, which defaults to shared scratch storage. When used as a
    context manager, it is removed on exit.
    """

    def __init__(self, spark: SparkSession, prefix: str, parent_dir: str | None = None):
        parent_dir = parent_dir or get_scratch_root(spark)
        super().__init__(spark, f"{parent_dir}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path(""))

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_) -> None:
        self.remove("")

    def until_exit(self) -> ScratchFolder:
        """Mark the folder for deletion when the application shuts down."""
        self._fs.deleteOnExit(self._path(""))
        return self

    def remove(self, name: str) -> None:
        if ".." in name.split("/"):
            raise ValueError(f"{name} leads out of {self.uri}")
        self._fs.delete(self._path(name), True)

    def remove_paths(self, paths: DataFrame) -> None:
        """Delete each file or folder in the ``path`` column. All must be inside this folder."""

        def to_relative_path(path: str) -> str:
            if not path.startswith(f"{self.uri}/"):
                raise ValueError(f"{path} lies outside {self.uri}")
            return path.removeprefix(f"{self.uri}/")

        relative_paths = (
            to_relative_path(path)
            for (path,) in paths.select("path").toLocalIterator(True)
        )
        with ThreadPoolExecutor(MAX_PARALLEL_DELETES) as pool:
            for batch in batched(relative_paths, 100 * MAX_PARALLEL_DELETES):
                list(pool.map(self.remove, batch))


class IterationState:
    """The state of an iterative job, stored as Parquet. Only the latest version is retained.

    A checkpoint inherits its plan's size estimate. A loop that self-joins its state would square
    that estimate on every iteration, until planning takes longer than execution. Reloading from
    Parquet resets the estimate.
    """

    def __init__(self, spark: SparkSession):
        self._folder = ScratchFolder(spark, "loop").until_exit()
        self._passes = 0

    def advance(self, df: DataFrame) -> DataFrame:
        """Store the next version, invalidating any DataFrames that read the previous one."""
        next_state = _round_trip_parquet(df, f"{self._folder.uri}/{self._passes}")
        if self._passes:
            self._folder.remove(str(self._passes - 1))
        self._passes += 1
        return next_state


def _round_trip_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
