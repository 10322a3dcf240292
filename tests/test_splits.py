"""Test stratified split sizes, reproducible sampling and class weights."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tillwatch.operators.splits import ClassCounts, stratified_folds, stratified_split


def classes(spark, legit_count: int, fraud_count: int):
    """Build a DataFrame with consecutive IDs: fraud rows, then legitimate rows, then two unlabelled rows."""
    label = F.when(F.col("id") < fraud_count, 1).when(
        F.col("id") < fraud_count + legit_count, 0
    )
    return (
        spark.range(legit_count + fraud_count + 2)
        .select("id", label)
        .toDF("transaction_id", "is_fraud")
    )


@pytest.mark.parametrize(
    "legit, frauds, share, test_legit, test_frauds",
    [
        (90, 10, 0.2, 18, 2),
        (15, 5, 0.1, 1, 1),
        (99_001, 2_002, 0.2, 19_801, 400),
        (100, 0, 0.07, 7, 0),
        (0, 1, 0.2, 0, 1),
        (0, 0, 0.2, 0, 0),
    ],
)
def test_stratified_split_has_exact_class_counts(
    spark, legit, frauds, share, test_legit, test_frauds
):
    split_df = stratified_split(classes(spark, legit, frauds), share)
    sizes = Counter(collect_rows(split_df.select("split", "is_fraud")))
    assert (sizes["test", 0], sizes["test", 1]) == (test_legit, test_frauds)
    assert sizes.total() == legit + frauds


def test_split_depends_on_seed_but_not_partitioning_or_row_order(spark):
    def get_test_ids(df, seed):
        return {
            row[0]
            for row in collect_rows(stratified_split(df, seed=seed))
            if row[2] == "test"
        }

    df = classes(spark, 4_900, 100)
    test_ids = get_test_ids(df, 42)
    assert test_ids == get_test_ids(
        df.repartition(5).sortWithinPartitions(F.desc("transaction_id")), 42
    )
    assert len(test_ids & get_test_ids(df, 43)) == pytest.approx(200, abs=50)
    assert sum(test_ids) / len(test_ids) == pytest.approx(2_500, abs=150)


@pytest.mark.parametrize(
    "legit, frauds, folds", [(90, 10, 5), (20_003, 3, 5), (11, 8, 3)]
)
def test_folds_differ_by_at_most_one_row_per_class(spark, legit, frauds, folds):
    fold_counts = Counter(
        collect_rows(
            stratified_folds(classes(spark, legit, frauds), folds).drop(
                "transaction_id"
            )
        )
    )
    for label, total in enumerate((legit, frauds)):
        sizes = [fold_counts[label, fold] for fold in range(folds)]
        assert sum(sizes) == total and max(sizes) - min(sizes) <= 1


def test_class_weighting_schemes():
    counts = ClassCounts(legit=90, fraud=10)
    assert counts.weights("none") == (1, 1)
    assert counts.weights("ratio") == (1, 9)
    assert counts.weights("0.5*ratio") == (1, 4.5)
    assert counts.weights("balanced") == (100 / 180, 5)
    assert counts.weights("0.3/0.7") == (0.3, 0.7)
    assert ClassCounts(5, 0).ratio == 1
    with pytest.raises(ValueError, match="unknown weighting"):
        counts.weights("heavy")
