"""File operations that DataFrame writers do not provide, for any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession

_CSV_OUTPUT = re.compile(r"\.?(part-.*\.csv|_SUCCESS|_temporary)(\.crc)?")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path for ``path``, or None if it is not on a local or mounted file system."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def write_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write a small file, creating parent folders as needed."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def commit_folder(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a fully written staging folder to ``path``, which must not already exist."""
    fs, target = resolve_hadoop_path(spark, path)
    if fs.exists(target) or not fs.rename(
        resolve_hadoop_path(spark, staging_path)[1], target
    ):
        raise OSError(f"could not publish {staging_path} as {path}")


def check_unused(spark: SparkSession, folder: str) -> None:
    """Fail fast if a job's output folder already contains tables, since they are never overwritten."""
    if glob_paths(spark, f"{folder}/*.parquet"):
        raise FileExistsError(
            f"{folder} already holds tables; give each run a folder of its own"
        )


def check_only_csv_parts(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything other than Spark CSV output. A missing or empty folder is allowed."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        if not _CSV_OUTPUT.fullmatch(name := status.getPath().getName()):
            raise FileExistsError(
                f"{path} holds {name!r}, which is not earlier CSV output"
            )
