"""Read and write Parquet tables stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.runtime import collect_bounded, run_in_parallel
from tillwatch.schema import ROW, TABLE_SCHEMAS

MAX_COUNTRIES = 2_000
FILES_PER_BATCH = 1_000


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, inferring the schema from its files."""
    return spark.read.parquet(table_path(folder, name))


def read_with_row_index(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table that may contain duplicates. Each row's index within its file is added as ``_row``, so that
    even heavily duplicated rows can be distributed across tasks."""
    return read_table(spark, folder, name).selectExpr(
        "*", f"_metadata.row_index AS {ROW}"
    )


def read_declared(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table using its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream a table using its declared schema, oldest files first. Any backlog is split into micro-batches."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A literal path must be a folder, whereas a glob pattern also matches a single-file table.
    return reader.parquet(table_path(folder, f"{{{name}}}"))


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a new table and read it back."""
    df.write.parquet(table_path(folder, name))
    return df.sparkSession.read.schema(df.schema).parquet(table_path(folder, name))


def write_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write several tables in parallel and read them back."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = run_in_parallel(
        spark, lambda name: write_table(tables[name], folder, name), tables
    )
    return dict(zip(tables, written_dfs))


def read_zones(spark: SparkSession, folder: str) -> dict[str, str]:
    """Read the lookup from country code to IANA time zone."""
    zones_df = read_declared(spark, folder, "country_zones")
    return dict(collect_bounded(zones_df, MAX_COUNTRIES, "countries with a time zone"))
