"""Write text output partitioned by a high-cardinality key, with one small file per key."""

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillwatch.runtime import ship_package
from tillwatch.sources.files import mounted_path, write_file

_NULL_KEY = "__HIVE_DEFAULT_PARTITION__"


def write_text_per_key(df: DataFrame, key_col: str, folder: str) -> None:
    """Write each ``line`` to ``<key_col>=<value>`` in a new folder. ``df`` must be partitioned and sorted by the key.

    On a mounted file system, Spark's writer can spawn three ``chmod`` processes per key, and the driver then moves
    every file. To avoid that overhead for integer keys, tasks write the files directly, in the same layout.
    ``_SUCCESS`` is written once all files are complete.
    """
    spark = df.sparkSession
    local_path = mounted_path(spark, folder)
    if local_path is None or not isinstance(df.schema[key_col].dataType, IntegralType):
        df.select(key_col, "line").write.partitionBy(key_col).text(folder)
        return
    ship_package(spark)
    Path(local_path).mkdir(parents=True)
    subfolder = F.concat(
        F.lit(f"{key_col}="),
        F.coalesce(F.col(key_col).cast("string"), F.lit(_NULL_KEY)),
    )
    output_df = df.select(
        subfolder.alias("name"),
        F.concat("line", F.lit("\n")).cast("binary").alias("line"),
    )
    output_df.mapInArrow(
        partial(_write_files, folder=Path(local_path), job=uuid4().hex), "name string"
    ).collect()
    write_file(spark, f"{folder}/_SUCCESS")


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: Path, job: str
) -> Iterator[pa.RecordBatch]:
    """Stage each key's file, then rename it atomically. Task retries reuse the final name, so they are idempotent."""
    ctx = TaskContext.get()
    staging_path = folder / f".draft-{ctx.taskAttemptId()}"
    filename = f"part-{ctx.partitionId():05d}-{job}.txt"
    rows = chain.from_iterable(
        zip(batch["name"].to_pylist(), batch["line"].to_pylist()) for batch in batches
    )
    for subfolder, group in groupby(rows, itemgetter(0)):
        with staging_path.open("wb") as file:
            file.writelines(line or b"\n" for _, line in group)
        (folder / subfolder).mkdir(exist_ok=True)
        staging_path.replace(folder / subfolder / filename)
    yield from ()
