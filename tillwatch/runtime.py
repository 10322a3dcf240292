"""Helpers for session setup, concurrent jobs and passing small values between Python and Spark."""

import contextvars
import gc
import io
import json
import math
import pickle
import threading
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, reduce
from operator import add, itemgetter
from pathlib import Path
from typing import Any, TypeVar
from uuid import uuid4

import pyarrow as pa
from pyspark import RDD, Broadcast, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.sources.files import mounted_path, read_file, write_file
from tillwatch.sources.scratch import application_folder, scratch_path

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results; they speed up the many small stages of iterative jobs.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Limits on the number and total size of the partial sums combined in a single merge.
MAX_MERGED_SUMS, MAX_MERGED_BYTES = 32, 256 << 20
# Partial sums up to this total size are collected directly to the driver, which saves a stage.
MAX_COLLECTED_BYTES = 1 << 20

_concurrent_work = contextvars.ContextVar("concurrent_work", default=1)
_shipping_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session with the library's recommended settings. Any other session works too."""
    builder = SparkSession.builder.appName("tillwatch")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _shipping_lock:
        # If the package is not a directory, it was imported from an archive that Spark already distributed.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{application_folder(spark)}/tillwatch-workers.zip"
        write_file(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Ship this package to the workers and broadcast ``value``. The caller must bound its size."""
    ship_package(spark)
    return spark.sparkContext.broadcast(value)


class SpilledObject:
    """An object spilled from memory to the application's folder and retained until the application exits.

    If ``scoped`` is true, it is deleted when the current scratch scope exits instead.
    """

    def __init__(self, spark: SparkSession, value: Any, scoped: bool = False):
        self.spark = spark
        self.path = (
            scratch_path(spark)
            if scoped
            else f"{application_folder(spark)}/{uuid4().hex}"
        )
        write_file(spark, self.path, zlib.compress(pickle.dumps(value), 1))

    @property
    def value(self) -> Any:
        """Load the object on every access. Mounted files are read directly to avoid slow transfer from the JVM."""
        local_path = mounted_path(self.spark, self.path)
        content = (
            Path(local_path).read_bytes()
            if local_path
            else read_file(self.spark, self.path)
        )
        return pickle.loads(zlib.decompress(content))


@contextmanager
def job_pool(spark: SparkSession, threads: int) -> Iterator[Callable[..., Future]]:
    """Yield a ``submit(func, item)`` function that runs Spark jobs concurrently with the caller.

    Jobs inherit the caller's job group and scratch scope. Those not yet started are cancelled on exit.
    """
    concurrency = _concurrent_work.get() * threads

    def run(func: Callable[[Item], Result], item: Item) -> Result:
        _concurrent_work.set(concurrency)
        return func(item)

    def submit(func: Callable[[Item], Result], item: Item) -> Future:
        return pool.submit(
            contextvars.copy_context().run,
            inheritable_thread_target(spark)(run),
            func,
            item,
        )

    pool = ThreadPoolExecutor(threads)
    try:
        yield submit
    finally:
        pool.shutdown(cancel_futures=True)


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> list[Result]:
    """Submit independent Spark jobs from a thread pool and return the results in input order."""
    items = list(items)
    with job_pool(spark, max(min(threads, len(items)), 1)) as submit:
        return [future.result() for future in [submit(func, item) for item in items]]


def available_cores(spark: SparkSession) -> int:
    """Return the caller's share of the cores, accounting for concurrent ``job_pool`` threads."""
    return math.ceil(spark.sparkContext.defaultParallelism / _concurrent_work.get())


def partition_count(
    spark: SparkSession, row_count: int, min_rows: int, max_rows: int
) -> int:
    """Choose enough partitions to use the available cores, targeting ``min_rows`` to ``max_rows`` rows each."""
    return max(
        1,
        min(available_cores(spark), math.ceil(row_count / min_rows)),
        math.ceil(row_count / max_rows),
    )


def tree_sum(
    rdd: RDD,
    map_func: Callable[[Item], Any],
    result_bytes: int,
    finalize: Callable = lambda total: total,
):
    """Sum ``map_func`` over an RDD with a tree reduction sized by ``result_bytes``, then ``finalize`` the total.

    Large sums are reduced and finalized on an executor, so only the final result is collected.
    """
    fan_in = min(max(MAX_MERGED_BYTES // max(result_bytes, 1), 2), MAX_MERGED_SUMS)
    partial_sums = rdd.map(lambda item: _freeze_imports() or map_func(item))
    while (num_partitions := partial_sums.getNumPartitions()) > 1:
        if (
            num_partitions <= fan_in
            and num_partitions * result_bytes <= MAX_COLLECTED_BYTES
        ):
            return finalize(partial_sums.reduce(add))
        partial_sums = _merge_partial_sums(partial_sums, int(fan_in))
    [result] = partial_sums.mapPartitions(
        lambda partition: [finalize(reduce(add, partition))]
    ).collect()
    return result


def _merge_partial_sums(partial_sums: RDD, fan_in: int) -> RDD:
    """Sum each group of ``fan_in`` partitions in index order, so floating-point rounding is deterministic."""

    def sum_in_order(indexed_terms: Iterator[tuple[int, Any]]) -> list:
        terms = [term for _, term in sorted(indexed_terms, key=itemgetter(0))]
        return [reduce(add, terms)] if terms else []

    indexed = partial_sums.mapPartitionsWithIndex(
        lambda index, terms: ((index, term) for term in terms)
    )
    grouped = indexed.partitionBy(
        math.ceil(partial_sums.getNumPartitions() / fan_in),
        lambda index: index // fan_in,
    )
    return grouped.mapPartitions(sum_in_order)


@cache
def _freeze_imports() -> None:
    """Exclude imported modules from the garbage collection that a Python worker runs after every task.
    Scanning them takes longer than a short task itself."""
    gc.freeze()


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` rather than truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few Python rows via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collection_literal(value: Any, data_type: str) -> Column:
    """Build an array or map column from a single literal, avoiding one expression node per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
