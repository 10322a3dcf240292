"""Test running sums, row numbers and quantiles in groups that are too large for one task."""

import random
from itertools import groupby

import numpy as np
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import setting
from tillwatch.operators.ordering import (
    CHUNK,
    CHUNK_ROWS_SETTING,
    Cuts,
    look_back,
    with_position,
)
from tillwatch.operators.quantiles import exact_quantiles, medians, value_counts
from tillwatch.runtime import small_table


def test_look_back_matches_sequential_scan(spark, any_chunks):
    rng = random.Random(1)
    names = [None, 'big "é"', 'big "é"', "small"]
    rows = [
        (
            rng.choice(names[: 3 + (n % 30 == 0)]),
            rng.randrange(9) / 7,
            n,
            rng.choice([None, 1, 5]),
        )
        for n in range(400)
    ]
    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1:3])), lambda row: row[0]
    ):
        group_rows = list(group_rows)
        values = [row[3] for row in group_rows]
        for index, row in enumerate(group_rows):
            prefix_sum = sum(filter(None, values[:index]))
            group_total = sum(filter(None, values))
            expected.append(
                (*row, prefix_sum, values[index - 1] if index else None, group_total)
            )
    df = small_table(spark, rows, "name string, at double, n int, value int")
    value_col = F.col("value")
    result_df = look_back(
        df,
        ["name"],
        ["at", "n"],
        {"before": value_col},
        {"last": value_col},
        {"all": value_col},
    )
    assert_same_rows(result_df, expected)


def test_skewed_group_is_chunked_evenly_and_small_groups_are_not_split(spark):
    df = spark.range(60_000).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id") % 997).alias("key")
    )
    with setting(spark, CHUNK_ROWS_SETTING, 1_000):
        chunk_sizes = (
            Cuts.find(df, ["key"], ["id"])
            .with_chunk(df)
            .groupBy("key", CHUNK)
            .count()
            .collect()
        )
    assert max(row["count"] for row in chunk_sizes) < 2_000
    assert sorted(row.key for row in chunk_sizes if row.key is not None) == list(
        range(997)
    )


def test_query_plan_stays_small_with_thousands_of_chunks(spark):
    with setting(spark, CHUNK_ROWS_SETTING, 40):
        numbered_df = with_position(spark.range(200_000), "place", ["id"])
    mismatched_df = numbered_df.filter("place <> id + 1")
    plan = mismatched_df._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" not in plan and plan.count("CASE WHEN") < 40
    assert mismatched_df.count() == 0


def test_global_row_numbers_order_nulls_first(spark, any_chunks):
    rows = [(None if n < 60 else n // 4, n) for n in range(200)]
    df = small_table(spark, reversed(rows), "at int, n int")
    assert_same_rows(
        with_position(df, "place", ["at", "n"]),
        [(sort_key, n, n + 1) for sort_key, n in rows],
    )
    assert with_position(df.limit(0), "place", ["at", "n"]).count() == 0


def test_quantiles_interpolate_like_numpy(spark, any_chunks):
    rng = np.random.default_rng(0)
    groups = {
        "tied": rng.integers(0, 4, 300) * 1.0,
        "wide": rng.lognormal(0, 5, 202),
        "one": [3.0],
    }
    probabilities = {"low": 0, "tenth": 0.1, "middle": 0.5, "high": 1}
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    counts_df = value_counts(
        small_table(spark, rows, "name string, value double"), ["name"]
    )
    expected = [
        (name, len(values), *np.quantile(values, list(probabilities.values())).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(exact_quantiles(counts_df, ["name"], probabilities), expected)


def test_median_is_zero_when_all_values_are_missing(spark):
    df = small_table(
        spark, [(1, None), (2, None), (3, None), (4, float("nan"))], "a int, b double"
    )
    assert medians(df, ["a", "b"]) == {"a": 2.5, "b": 0.0}
