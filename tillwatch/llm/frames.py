"""DataFrame helpers for passing input columns through an operator and for joining on skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.runtime import small_table

BROADCAST_ROWS_CONF_KEY = "spark.tillwatch.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000
ROWS_PER_SALT = 100


def pack_row(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct and add temporary columns, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_cols.items()),
    )


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, replacing any fields with the same names."""
    row_struct = F.col("row").dropFields(*extra_cols) if extra_cols else F.col("row")
    return df.select(row_struct.alias("row"), *extra_cols).select("row.*", *extra_cols)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any existing columns with the same names."""
    # Wrapping the struct in a generator evaluates it only once, even if a downstream filter reads its fields.
    expanded = df.select(F.struct("*").alias("row"), F.inline(F.array(struct_col)))
    return unpack_row(expanded, *expanded.columns[1:])


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup_join(
    df: DataFrame, lookup: DataFrame, join_key: str, spread: Column, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a materialized lookup table with narrow, fixed-width rows and few rows per key.

    Uses a broadcast join if the lookup has at most ``spark.tillwatch.broadcastRows`` rows, otherwise a salted join.
    """
    broadcast_threshold = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_CONF_KEY, str(DEFAULT_BROADCAST_ROWS))
    )
    if lookup.count() <= broadcast_threshold:
        return df.join(F.broadcast(lookup), join_key, how)
    return salted_join(df, lookup, join_key, spread, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, join_key: str, spread: Column, how: str = "left"
) -> DataFrame:
    """Run a shuffle join, salting hot keys with a hash of ``spread`` to distribute their rows across partitions.

    The most frequent keys are salted, up to four per shuffle partition, so any other key accounts for less than
    a quarter of an average partition. ``df`` is scanned twice, the first time only for its keys. A sort-merge
    hint prevents Spark from broadcasting either side, since it underestimates the size of exploded data.
    """
    num_partitions = shuffle_partitions(df)
    key_hash = F.xxhash64(join_key)
    hot_key_rows = (
        df.groupBy(key_hash.alias("_hot"))
        .agg(F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(4 * num_partitions)
        .collect()
    )
    if not hot_key_rows:
        return df.join(lookup.hint("merge"), join_key, how)
    hot_keys = F.broadcast(
        small_table(df.sparkSession, hot_key_rows, "_hot long, _salts long")
    )
    df, lookup = (
        side.join(hot_keys, key_hash == F.col("_hot"), "left") for side in (df, lookup)
    )
    num_salts = F.least(F.coalesce("_salts", F.lit(1)), F.lit(4 * num_partitions))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread), num_salts)).drop(
        "_hot", "_salts"
    )
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("_hot", "_salts")
    return salted.join(replicated.hint("merge"), [join_key, "_salt"], how).drop("_salt")
