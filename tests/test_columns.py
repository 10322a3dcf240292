"""Tests for column validation and row selection."""

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tillwatch.operators import columns, selection
from tillwatch.runtime import small_table


def test_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="absent: amount, country"):
        columns.check_columns(spark.range(1), ["amount", "id", "country"])


def test_casts_target_column_to_binary_label(spark):
    df = small_table(spark, zip(["1", "0.0", "2", "yes", None]), "`charge.back` string")
    labels_df = columns.with_label(df, "charge.back").select("is_fraud")
    assert collect_rows(labels_df) == [(1,), (0,), (None,), (None,), (None,)]


def test_infers_column_roles_from_types_unless_overridden(spark):
    df = small_table(spark, [], "a double, b string, c boolean, d int")
    assert columns.infer_column_roles(df) == (["a", "c", "d"], ["b"])
    assert columns.infer_column_roles(df, ["d"]) == (["a", "c"], ["b", "d"])


def test_preview_and_top_k(spark):
    df = spark.range(50).repartition(5)
    assert collect_rows(selection.preview(df, 2, key="id")) == [(0,), (1,)]
    assert collect_rows(selection.top_k(df, [F.desc("id")], 2)) == [(1, 49), (2, 48)]


def test_sampling_depends_on_seed_not_partitioning(spark):
    def collect_sample(df, seed):
        return collect_rows(selection.sample_rows(df, 10, seed, key="id"))

    df = spark.range(1_000)
    assert (
        collect_sample(df, 1)
        == collect_sample(df.repartition(7), 1)
        != collect_sample(df, 2)
    )
    assert [row_number for row_number, _ in collect_sample(spark.range(3), 1)] == [
        1,
        2,
        3,
    ]
