"""Skew-tolerant running sums, lag values and row numbers for groups of any size.

A window processes a whole group in one task, which fails when the group is a guest account, a class or the
entire table. This module samples the sort keys to find oversized groups and range-partitions them into
chunks. Windows run within each chunk, and a summary with one row per chunk propagates the totals across
chunk boundaries. Sampling only affects how the work is partitioned; results are exact.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillwatch.functions.numbers import flag
from tillwatch.runtime import collect_bounded

CHUNK = "_chunk"
CHUNK_ROWS_SETTING = "spark.tillwatch.chunkRows"
# An ungrouped table has no other source of parallelism, so its minimum chunk size is smaller.
MIN_GROUP_CHUNK_ROWS = 50_000
MIN_TABLE_CHUNK_ROWS = 5_000
LARGE_CHUNK_ROWS = 2_000_000
MAX_BOUNDARIES = 50_000
SAMPLES_PER_CHUNK = 32

Columns = Mapping[str, Column]


@dataclass(frozen=True)
class Cuts:
    """Range boundaries that split groups into chunks along ``order`` (ascending, nulls first).

    ``keys`` holds the first key of every chunk except a group's first, sorted and JSON-encoded. ``owners``
    holds the hashes of the groups that those keys belong to.
    """

    group: Sequence[str]
    order: Sequence[str]
    keys: Sequence[str] = ()
    owners: frozenset[int] = frozenset()

    @classmethod
    def find(cls, df: DataFrame, group: Sequence[str], order: Sequence[str]) -> "Cuts":
        """Find boundaries for oversized groups. Equal keys share a chunk, so end ``order`` with a tie-breaker."""
        row_count = df.count()
        chunk_rows = _target_chunk_rows(
            df, row_count, MIN_GROUP_CHUNK_ROWS if group else MIN_TABLE_CHUNK_ROWS
        )
        if row_count <= chunk_rows:
            return cls(group, order)
        stride = min(SAMPLES_PER_CHUNK, chunk_rows)
        # Samples at most about MAX_BOUNDARIES * SAMPLES_PER_CHUNK keys, regardless of table size.
        sample_df = df.select(*group, *order).sample(
            fraction=stride / chunk_rows, seed=0
        )
        boundaries_df = (
            sample_df.select(
                F.expr(_group_hash_sql(group)).alias("owner"),
                F.struct(*group, *order).alias("sorted"),
            )
            .withColumn(
                "place",
                F.row_number().over(Window.partitionBy("owner").orderBy("sorted")),
            )
            .filter(F.col("place") % stride == 0)
            .orderBy("sorted")
            .select("owner", F.to_json("sorted").alias("key"))
        )
        boundaries = collect_bounded(boundaries_df, 2 * MAX_BOUNDARIES, "cuts")
        return cls(
            group,
            order,
            [row.key for row in boundaries],
            frozenset(row.owner for row in boundaries),
        )

    def divides(self) -> Column:
        """Return a predicate for whether a row's group is split into chunks."""
        hashes = ", ".join(f"{group_hash}L" for group_hash in sorted(self.owners))
        return F.expr(
            f"{_group_hash_sql(self.group)} IN ({hashes})" if hashes else "false"
        )

    def with_chunk(self, df: DataFrame) -> DataFrame:
        """Add each row's chunk index: the number of boundaries at or before its key.

        This is a binary search with one projection per step, which Spark compiles into the scan. Each step
        embeds only the boundaries that it can probe, so the plan contains each boundary once.
        """
        keys_schema = ArrayType(df.select(*self.group, *self.order).schema)
        chunk_index = F.col(CHUNK)
        df = df.withColumns(
            {"_key": F.struct(*self.group, *self.order), CHUNK: F.lit(0)}
        )
        for bit in reversed(range(max(len(self.keys).bit_length(), 1))):
            probe_keys = self.keys[(1 << bit) - 1 :: 2 << bit]
            boundary = F.get(
                F.from_json(F.lit(f"[{','.join(probe_keys)}]"), keys_schema),
                chunk_index,
            )
            df = df.withColumn(CHUNK, 2 * chunk_index + flag(boundary <= F.col("_key")))
        return df.drop("_key")

    def look_back(
        self,
        df: DataFrame,
        sums: Columns,
        previous: Columns | None = None,
        totals: Columns | None = None,
    ) -> DataFrame:
        """Add running sums that exclude the current row, lag values and group totals."""
        previous, totals = previous or {}, totals or {}
        if not self.keys:
            return df.withColumns(
                _window_expressions(self.group, self.order, sums, previous, totals)
            )
        df = self.with_chunk(df)
        partition_cols = [*self.group, CHUNK]
        sums_with_position = {**sums, "_place_in_chunk": F.lit(1)}
        windowed_df = df.withColumns(
            _window_expressions(
                partition_cols, self.order, sums_with_position, previous, totals
            )
        )
        carryover = F.col("_carried")
        is_first_in_chunk = F.col("_place_in_chunk") == 0
        # Safe to broadcast: at most about two rows per boundary, and the boundary count was checked on collect.
        summary_df = F.broadcast(self._summary(df, sums, previous, totals))
        joined_df = windowed_df.join(
            summary_df, F.struct(*partition_cols) == F.col("_place"), "left"
        ).withColumns(
            {name: F.coalesce(carryover[name], F.lit(0)) + F.col(name) for name in sums}
            | {
                name: F.when(is_first_in_chunk, carryover[name]).otherwise(F.col(name))
                for name in previous
            }
            | {name: F.coalesce(carryover[name], F.col(name)) for name in totals}
        )
        return joined_df.drop(CHUNK, "_place_in_chunk", "_place", "_carried")

    def _summary(
        self, df: DataFrame, sums: Columns, previous: Columns, totals: Columns
    ) -> DataFrame:
        """Compute running sum offsets, lag values and group totals for each chunk of a split group."""
        sort_key = F.struct(*self.order)
        chunks_df = (
            df.filter(self.divides())
            .groupBy(*self.group, CHUNK)
            .agg(
                *(
                    F.sum(value).alias(name)
                    for name, value in {**sums, **totals}.items()
                ),
                *(
                    F.max_by(value, sort_key).alias(name)
                    for name, value in previous.items()
                ),
            )
        )
        chunk_cols = (
            {name: F.col(name) for name in names} for names in (sums, previous, totals)
        )
        carryover_exprs = _window_expressions(self.group, [CHUNK], *chunk_cols)
        return chunks_df.withColumns(carryover_exprs).select(
            F.struct(*self.group, CHUNK).alias("_place"),
            F.struct(*carryover_exprs).alias("_carried"),
        )


def look_back(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    sums: Columns,
    previous: Columns | None = None,
    totals: Columns | None = None,
) -> DataFrame:
    """Add running sums that exclude the current row, lag values and group totals.

    The input is read several times; materialize it first if it is expensive to compute.
    """
    return Cuts.find(df, group, order).look_back(df, sums, previous, totals)


def with_position(
    df: DataFrame,
    output_col: str,
    order: Sequence[str],
    group: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers within each group, or across the whole table."""
    numbered_df = look_back(df, group, order, sums={output_col: F.lit(1)})
    return numbered_df.withColumn(output_col, F.col(output_col) + start)


def _window_expressions(
    partition_cols: Sequence[str],
    order: Sequence[str],
    sums: Columns,
    previous: Columns,
    totals: Columns,
):
    """Build the window expressions for partitions that fit in one task. They all share a single sort."""
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        {
            name: F.coalesce(F.sum(value).over(preceding_window), F.lit(0))
            for name, value in sums.items()
        }
        | {name: F.lag(value).over(window) for name, value in previous.items()}
        | {name: F.sum(value).over(full_window) for name, value in totals.items()}
    )


def _target_chunk_rows(df: DataFrame, row_count: int, min_rows: int) -> int:
    """Target four chunks per core, small enough to sort in memory unless that would exceed ``MAX_BOUNDARIES``."""
    spark = df.sparkSession
    balanced_rows = row_count // (4 * spark.sparkContext.defaultParallelism)
    default_rows = min(max(balanced_rows, min_rows), LARGE_CHUNK_ROWS)
    return max(
        int(spark.conf.get(CHUNK_ROWS_SETTING, str(default_rows))),
        math.ceil(row_count / MAX_BOUNDARIES),
    )


def _group_hash_sql(group: Sequence[str]) -> str:
    """Return the group key hash as SQL text, so that a long ``IN`` list can be built in one call."""
    columns = "".join(f", `{name}`" for name in group)
    return f"xxhash64(0{columns})"
