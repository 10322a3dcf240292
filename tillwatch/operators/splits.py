"""Exact stratified train/test splits, cross-validation folds and class weights for imbalanced data."""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.draws import DEFAULT_SEED, draw
from tillwatch.functions.numbers import flag
from tillwatch.operators.ordering import with_position
from tillwatch.operators.selection import filter_in, filter_labelled
from tillwatch.runtime import small_table
from tillwatch.schema import ID, LABEL

DEFAULT_TEST_SHARE = 0.2
DEFAULT_FOLDS = 5
BUCKET_BITS = 10


class ClassCounts(NamedTuple):
    """Row counts for the two classes, indexed by label."""

    legit: int
    fraud: int

    @property
    def total(self) -> int:
        """The number of labelled rows."""
        return self.legit + self.fraud

    @property
    def ratio(self) -> float:
        """The fraud weight that balances the classes, or 1 if there are no fraud rows."""
        return self.legit / self.fraud if self.fraud else 1.0

    def weights(self, weighting: str) -> tuple[float, float]:
        """Return the (legitimate, fraud) class weights for a weighting scheme.

        Supported schemes are ``none``, ``balanced``, ``ratio``, a multiple such as ``1.3*ratio``, and a
        fixed pair such as ``0.3/0.7``.
        """
        if weighting == "none":
            return 1.0, 1.0
        if weighting == "balanced":
            return self.total / (2 * max(self.legit, 1)), self.total / (
                2 * max(self.fraud, 1)
            )
        if weighting == "ratio":
            return 1.0, self.ratio
        if weighting.endswith("*ratio"):
            return 1.0, float(weighting.removesuffix("*ratio")) * self.ratio
        legit_weight, separator, fraud_weight = weighting.partition("/")
        if not separator:
            raise ValueError(f"unknown weighting {weighting!r}")
        return float(legit_weight), float(fraud_weight)


def class_counts(df: DataFrame) -> ClassCounts:
    """Count the rows of each class."""
    return ClassCounts(
        *df.agg(*(F.count_if(F.col(LABEL) == label) for label in (0, 1))).first()
    )


def row_weight(counts: ClassCounts, weighting: str) -> Column:
    """Return each labelled row's sample weight under the given weighting scheme."""
    legit_weight, fraud_weight = counts.weights(weighting)
    return F.when(F.col(LABEL) == 1, fraud_weight).otherwise(legit_weight)


def class_weights(df: DataFrame, weightings: dict[str, str]) -> DataFrame:
    """Return the labelled rows with one weight column per weighting scheme."""
    counts = class_counts(df)
    weight_cols = {
        name: row_weight(counts, weighting) for name, weighting in weightings.items()
    }
    return filter_labelled(df).withColumns(weight_cols)


def stratified_split(
    df: DataFrame,
    test_fraction: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
    key: str = ID,
) -> DataFrame:
    """Return the labelled rows with a ``split`` column ('train' or 'test'), exactly stratified by label."""
    if not 0 < test_fraction < 1:
        raise ValueError("the test share must lie between 0 and 1")

    def get_split_boundaries(counts: ClassCounts) -> list[list[int]]:
        test_size = math.ceil(counts.total * Fraction(str(test_fraction)))
        test_fraud_count = math.floor(
            Fraction(test_size * counts.fraud, max(counts.total, 1)) + Fraction(1, 2)
        )
        return [[test_size - test_fraud_count], [test_fraud_count]]

    df = filter_labelled(df)
    group_index = _assign_stratified_groups(
        df, draw(F.col(key), "split", seed), key, get_split_boundaries
    )
    return df.withColumn("split", F.when(group_index == 0, "test").otherwise("train"))


def stratified_folds(
    df: DataFrame,
    num_folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
    key: str = ID,
) -> DataFrame:
    """Return the labelled rows with a ``fold`` column. Within a class, fold sizes differ by at most one."""
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")

    def get_fold_boundaries(counts: ClassCounts) -> list[list[int]]:
        return [
            [class_size * fold // num_folds for fold in range(1, num_folds)]
            for class_size in counts
        ]

    df = filter_labelled(df)
    return df.withColumn(
        "fold",
        _assign_stratified_groups(
            df, draw(F.col(key), "folds", seed), key, get_fold_boundaries
        ),
    )


def _assign_stratified_groups(
    df: DataFrame,
    row_hash: Column,
    key: str,
    get_boundaries: Callable[[ClassCounts], Sequence[Sequence[int]]],
) -> Column:
    """Return each row's group index, ordering each class by ``row_hash`` and splitting it at the boundary ranks.

    Only the boundary rows need to be found. Counts per hash bucket identify the buckets that contain them,
    and only those buckets are ranked. Every row is then compared with the boundary rows, without a shuffle.
    """
    hashed_df = df.select(
        F.col(LABEL).cast("int"),
        F.shiftright(row_hash, 64 - BUCKET_BITS).alias("bucket"),
        row_hash.alias("ticket"),
        F.col(key).alias("key"),
    )
    bucket_counts = sorted(hashed_df.groupBy(LABEL, "bucket").count().collect())
    sizes_by_label = [
        {bucket: n for row_label, bucket, n in bucket_counts if row_label == label}
        for label in (0, 1)
    ]
    boundary_ranks = get_boundaries(
        ClassCounts(*(sum(bucket_sizes.values()) for bucket_sizes in sizes_by_label))
    )
    boundary_locations = [
        (label, *location)
        for label in (0, 1)
        for rank in boundary_ranks[label]
        if (location := _locate_rank(sizes_by_label[label], rank))
    ]
    group_index = F.lit(0)
    if not boundary_locations:
        return group_index
    candidates_df = filter_in(
        hashed_df, "bucket", [bucket for _, bucket, _ in boundary_locations]
    )
    ranked_df = with_position(
        candidates_df, "rank", ["ticket", "key"], [LABEL, "bucket"], start=0
    )
    locations_df = small_table(
        df.sparkSession, boundary_locations, f"{LABEL} int, bucket bigint, rank bigint"
    )
    for boundary in ranked_df.join(locations_df, locations_df.columns).collect():
        is_at_or_after = (row_hash > boundary.ticket) | (
            (row_hash == boundary.ticket) & (F.col(key) >= boundary.key)
        )
        group_index += flag((F.col(LABEL) == boundary[LABEL]) & is_at_or_after)
    return group_index


def _locate_rank(bucket_sizes: dict[int, int], rank: int) -> tuple[int, int] | None:
    """Return the bucket containing ``rank`` and the offset within it, or None if it is past the last row."""
    for bucket, size in bucket_sizes.items():
        if rank < size:
            return bucket, rank
        rank -= size
    return None
