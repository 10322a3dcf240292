"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table outlives any executor, and unlike a cached one it is compressed, can be read column
by column, and tells the optimiser its true size.
"""

import logging
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.files import resolve_hadoop_path

logger = logging.getLogger(__name__)

_lock = threading.RLock()
_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and set the checkpoint directory if it is unset.

    ``spark.checkpoint.dir`` is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _lock:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if sc.getCheckpointDir() is None:
            if not folder and not sc.master.startswith("local"):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="tillwatch-"))
        return (folder or sc.getCheckpointDir()).rstrip("/")


def application_folder(spark: SparkSession) -> str:
    """Return this application's scratch folder, which is deleted on exit."""
    with _lock:
        shared_root = shared_folder(spark)
        cache_key = (spark.sparkContext.applicationId, shared_root)
        if cache_key not in _application_folders:
            folder = f"{shared_root}/tillwatch-scratch-{uuid4().hex}"
            fs, hadoop_path = resolve_hadoop_path(spark, folder)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _application_folders[cache_key] = folder
        return _application_folders[cache_key]


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path for intermediate data."""
    return f"{_scope_folder.get() or application_folder(spark)}/{uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder for intermediate data and delete it when the block exits."""
    folder = scratch_path(spark)
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, to limit storage use in long-running jobs."""
    with scratch_folder(spark) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, truncating its lineage."""
    return _write_and_reload(df, scratch_path(df.sparkSession))


def materialize_scoped(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete any intermediate tables it created."""
    path = scratch_path(spark)
    with scratch_scope(spark):
        return _write_and_reload(build_fn(), path)


class RollingCheckpoint:
    """A checkpoint of an intermediate table that retains only the latest version."""

    def __init__(self) -> None:
        self._path: str | None = None

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, then delete the previous checkpoint. ``df`` may depend on that checkpoint."""
        path = scratch_path(df.sparkSession)
        materialized_df = _write_and_reload(df, path)
        if self._path:
            fs, hadoop_path = resolve_hadoop_path(df.sparkSession, self._path)
            fs.delete(hadoop_path, True)
        self._path = path
        return materialized_df


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release(spark: SparkSession, rdd: RDD) -> None:
    """Unpersist an RDD created by this run and delete its checkpoint files, if any."""
    rdd.unpersist()
    if checkpoint_path := rdd.getCheckpointFile():
        fs, hadoop_path = resolve_hadoop_path(spark, checkpoint_path)
        fs.delete(hadoop_path, True)


def output_folder(spark: SparkSession, requested_folder: str | None, name: str) -> str:
    """Return the requested output folder, defaulting to a new persistent path under the shared folder."""
    folder = (
        requested_folder
        or f"{shared_folder(spark)}/tillwatch-output/{name}-{uuid4().hex}"
    )
    logger.info("%s writes to %s", name, folder)
    return folder
