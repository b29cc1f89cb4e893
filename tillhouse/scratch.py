"""Intermediate tables in the cluster's shared checkpoint folder, which ``spark.checkpoint.dir`` names.

A staged table outlives any executor, cuts the plan's lineage, can be read column by column, and has a known
size, which lets Spark choose join strategies safely. Only paths that this module made up are ever removed.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files

# Staged tables are read immediately and in full, so statistics and a success marker would only slow the write.
_WRITE_OPTIONS = {
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_dirs: dict[tuple[str, str], str] = {}
_scoped_temp_dir: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that all executors can access and that is deleted when the application exits."""
    return unique_path(_get_app_scratch_dir(spark, _get_checkpoint_dir(spark)), prefix)


def unique_path(parent_dir: str, prefix: str) -> str:
    """Return a unique path under ``parent_dir``."""
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex[:16]}"


def stage(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Eagerly materialize ``df`` to Parquet and read it back, using the ``reader`` session if provided."""
    spark = reader or df.sparkSession
    return _write_and_read(df, _stage_path(spark, "stage"), spark)


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute`` and delete any intermediate tables it staged."""
    result_dir = ScratchDirectory(spark, "result")
    with short_lived_stages(spark):
        return result_dir.store(compute())


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[None]:
    """Delete all tables staged within this context on exit."""
    temp_dir = new_scratch_dir(spark, "block")
    token = _scoped_temp_dir.set(temp_dir)
    try:
        yield
    finally:
        _scoped_temp_dir.reset(token)
        _delete_path(spark, temp_dir)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files after each action in this context instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class ScratchDirectory:
    """A temporary directory with the same lifetime as a staged table, unless released earlier."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._path = _stage_path(spark, prefix)

    @property
    def path(self) -> str:
        """The directory path."""
        return self._path

    def store(self, df: DataFrame) -> DataFrame:
        """Stage ``df`` in this directory."""
        return _write_and_read(df, self._path, self._spark)

    def release(self) -> None:
        """Delete the directory."""
        _delete_path(self._spark, self._path)


class Relay:
    """Checkpoints the state of an iterative job, keeping only the latest checkpoint on disk."""

    def __init__(self) -> None:
        self._folder: ScratchDirectory | None = None

    def stage(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``. The DataFrame returned by the previous call can no longer be read."""
        previous_dir, self._folder = self._folder, ScratchDirectory(
            df.sparkSession, "state"
        )
        staged_df = self._folder.store(df)
        if previous_dir:
            previous_dir.release()
        return staged_df


def _stage_path(spark: SparkSession, prefix: str) -> str:
    scoped_dir = _scoped_temp_dir.get()
    return (
        unique_path(scoped_dir, prefix)
        if scoped_dir
        else new_scratch_dir(spark, prefix)
    )


def _write_and_read(df: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    df.write.options(**_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _delete_path(spark: SparkSession, scratch_path: str) -> None:
    file_system, path = files.resolve(spark, scratch_path)
    file_system.delete(path, True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def _get_app_scratch_dir(spark: SparkSession, root: str) -> str:
    """Get or create this application's scratch directory under ``root``. It is deleted on exit."""
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_dirs:
        app_dir = unique_path(root, "tillhouse")
        file_system, path = files.resolve(spark, app_dir)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        _application_dirs[cache_key] = app_dir
    return _application_dirs[cache_key]
