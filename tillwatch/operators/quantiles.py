"""Exact quantiles that, unlike ``percentile``, never load all of a column's values into one task."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.batches import coalesce_batches, to_matrix
from tillwatch.operators.columns import unpivot_numeric
from tillwatch.operators.ordering import look_back
from tillwatch.runtime import share
from tillwatch.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
MEDIAN = {"median": 0.5}
# Up to this many rows, counting every distinct value is cheaper than a second scan.
MAX_PLAIN_ROWS = 100_000
# Values share a bucket if their sign, exponent and this many leading mantissa bits match.
BUCKET_DIGITS = 10


def value_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each distinct ``value`` per group."""
    return materialize(df.groupBy(*group_cols, "value").count())


def counts_near_ranks(
    rows: DataFrame, vector: Column, group: Column, contains_rank: Column
) -> DataFrame:
    """Compute ``value_counts`` per integer ``group`` and vector index (``place``), exact only near the target ranks.

    The first scan builds a fine-grained histogram. The ``contains_rank`` predicate selects a few buckets using their
    ``count``, the preceding cumulative count (``below``) and the ``total``. The second scan counts each distinct value
    in those buckets and keeps every other bucket as one row. This gives exact ranks without shuffling most of the
    values. Missing values are counted as null.
    """
    rows, group_cols = rows.select(group.alias("group"), vector.alias("vector")), [
        "group",
        "place",
    ]
    if rows.count() <= MAX_PLAIN_ROWS:
        return value_counts(
            rows.select("group", F.posexplode("vector").alias("place", "value")),
            group_cols,
        )

    def build_histogram(opened: Mapping[tuple[int, int], Sequence[float]]) -> DataFrame:
        broadcast_buckets = share(rows.sparkSession, opened)
        count_partition = partial(
            _count_buckets,
            opened=lambda group_key: broadcast_buckets.value.get(group_key, ()),
        )
        partial_counts = rows.mapInArrow(
            count_partition, "group int, place int, value double, count bigint"
        )
        return materialize(
            partial_counts.groupBy(*group_cols, "value").agg(
                F.sum("count").alias("count")
            )
        )

    count = F.col("count")
    buckets = build_histogram({}).dropna(subset="value")
    target_buckets = defaultdict(list)
    cumulative_counts = look_back(
        buckets, group_cols, ["value"], sums={"below": count}, totals={"total": count}
    )
    for *group_key, bucket in (
        cumulative_counts.where(contains_rank).select(*group_cols, "value").collect()
    ):
        target_buckets[tuple(group_key)].append(bucket)
    return build_histogram(target_buckets)


def vector_quantiles(
    rows: DataFrame, vector: Column, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``exact_quantiles`` for each vector index (``place``), ignoring missing values."""
    below = F.col("below")
    ranks = [(F.col("total") - 1) * float(q) for q in quantiles.values()]
    predicates = (
        (below <= F.ceil(rank)) & (F.floor(rank) < below + F.col("count"))
        for rank in ranks
    )
    counts = counts_near_ranks(rows, vector, F.lit(0), reduce(or_, predicates))
    return exact_quantiles(
        counts.where(F.col("value").isNotNull()), ["place"], quantiles
    )


def exact_quantiles(
    counts: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each group's size ``n`` and one column per named quantile from ``value_counts`` output.

    Quantile q is the value at zero-based rank q * (n - 1), with linear interpolation.
    """
    count, below = F.col("count"), F.col("below")
    cumulative_counts = look_back(
        counts, group_cols, ["value"], sums={"below": count}, totals={"total": count}
    )

    def value_at_rank(rank: Column) -> Column:
        return F.max(F.when((below <= rank) & (rank < below + count), F.col("value")))

    def interpolate_quantile(q: float) -> Column:
        rank = (F.col("total") - 1) * float(q)
        low = value_at_rank(F.floor(rank))
        high = value_at_rank(F.ceil(rank))
        return low + (high - low) * F.max(rank - F.floor(rank))

    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum(count).alias("n"),
        *(interpolate_quantile(q).alias(name) for name, q in quantiles.items()),
    )


def medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column's finite values, or 0 if it has none."""
    counts = value_counts(unpivot_numeric(rows, columns), ["column_name"])
    medians_df = exact_quantiles(counts, ["column_name"], MEDIAN).select(
        "column_name", "median"
    )
    return dict.fromkeys(columns, 0.0) | dict(medians_df.collect())


def _count_buckets(
    batches: Iterable[pa.RecordBatch],
    opened: Callable[[tuple[int, int]], Sequence[float]],
) -> Iterator[pa.RecordBatch]:
    """Count values by bucket (keyed by the bound nearest zero), or by exact value in the buckets ``opened`` returns."""
    for table in coalesce_batches(batches):
        groups = table["group"].to_numpy()
        vectors = to_matrix(table["vector"])
        for group in np.unique(groups).tolist():
            for vector_index, column in enumerate(vectors[groups == group].T):
                # Adding zero normalizes -0.0 to 0.0.
                values, counts = np.unique(column + 0.0, return_counts=True)
                buckets = (values.view(np.int64) & -(1 << (52 - BUCKET_DIGITS))).view(
                    float
                )
                values = np.where(
                    np.isin(buckets, opened((group, vector_index))), values, buckets
                )
                values, offsets = np.unique(values, return_index=True)
                yield pa.record_batch(
                    {
                        "group": np.full(len(values), group, np.int32),
                        "place": np.full(len(values), vector_index, np.int32),
                        "value": pa.array(values, from_pandas=True),
                        "count": np.add.reduceat(counts, offsets),
                    }
                )
