"""Tests for point-in-time features: worked examples, dirty input data and the physical query plan."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.conftest import setting
from tests.samples import messy_rows, payments
from tillwatch.functions.times import COUNTRY_ZONES
from tillwatch.operators.features import (
    FeatureSettings,
    align_features,
    research_features,
    serving_features,
)
from tillwatch.operators.history import no_history, rolling_counts
from tillwatch.operators.ordering import CHUNK_ROWS_SETTING
from tillwatch.plans import features as plans
from tillwatch.runtime import small_table
from tillwatch.sources.tables import read_with_row_index, write_table

INPUT_COLUMNS = "user_id transaction_time amount country bin_country channel avs_match account_age_days is_fraud"
EDGE_CASES = [
    (1, "2024-03-30T21:30:00Z", 100.0, "FR", "FR", "web", 1, 29, 0),
    (1, "2024-03-31T04:00:00Z", 50.0, "FR", "US", "web", 0, 30, 1),
    (1, "2024-03-31T21:30:00Z", 30.0, "FR", "FR", "app", 0, 30, 0),
    (1, "2024-03-31T21:30:00Z", 20.0, "FR", "FR", "app", 1, 30, 1),
    (1, "2024-04-29T21:30:00Z", -1.0, "FR", "FR", "web", 1, 59, 0),
    (2, "2024-01-01T03:00:00Z", 10.0, "US", "US", "web", 1, 400, 0),
    (2, "2024-01-01T10:00:00Z", None, "US", None, None, None, None, 0),
    (2, "2024-01-08T03:00:01Z", 40.0, "BR", "BR", None, 1, 407, 0),
    (3, "not-a-time", 9.0, None, None, "web", 0, 5, 0),
]
EXPECTED = {
    "hour_local": [22, 6, 23, 23, 23, 22, 5, 3, None],
    "dayofweek_local": [5, 6, 6, 6, 0, 6, 0, 0, None],
    "day_local": [30, 31, 31, 31, 29, 31, 1, 8, None],
    "is_night": [1, 0, 1, 1, 1, 1, 1, 1, 0],
    "is_new_account": [1, 0, 0, 0, 0, 0, 0, 0, 1],
    "security_mismatch_score": [0, 1, 1, 0, 0, 0, 0, 0, 1],
    "country_bin_mismatch": [0, 1, 0, 0, 0, 0, 1, 0, 1],
    "distance_amount_ratio": [
        42 / 101,
        42 / 51,
        42 / 31,
        2,
        None,
        42 / 11,
        None,
        42 / 41,
        4.2,
    ],
    "avg_amount_user_past": [None, 100, 75, 60, 50, None, 10, 10, None],
    "amount_diff_user_avg": [None, -50, -45, -40, -51, None, None, 30, None],
    "amount_delta_prev": [0, -50, -20, -10, -21, 0, 0, 0, 0],
    "channel_changed": [1, 0, 1, 0, 1, 1, 1, 1, 1],
    "time_since_last": [
        None,
        23_400,
        63_000,
        0,
        2_505_600,
        None,
        25_200,
        579_601,
        None,
    ],
    "tx_last_24h": [0, 1, 2, 2, 0, 0, 1, 0, 0],
    "tx_last_7d": [0, 1, 2, 2, 0, 0, 1, 0, 0],
    "tx_last_30d": [0, 1, 2, 2, 4, 0, 1, 1, 0],
    "user_tx_count": [0, 1, 2, 3, 4, 0, 1, 2, 0],
    "user_fraud_count": [0, 0, 1, 1, 2, 0, 0, 0, 0],
    "user_fraud_rate": [0, 0, 0.5, 1 / 3, 0.5, 0, 0, 0, 0],
}


def test_worked_example(spark):
    df = payments(
        spark, [dict(zip(INPUT_COLUMNS.split(), row)) for row in EDGE_CASES]
    ).repartition(3)
    result_df = research_features(df).orderBy("transaction_id").select(*EXPECTED)
    assert result_df.toArrow().to_pydict() == EXPECTED


def test_messy_history_matches_sql(spark, tmp_path, any_chunks):
    data_dir = str(tmp_path)
    zones_df = small_table(
        spark, COUNTRY_ZONES.items(), "country string, zone_name string"
    )
    write_table(zones_df, data_dir, "country_zones")
    write_table(payments(spark, messy_rows(900)), data_dir, "payments")
    assert_matches_sql(
        plans.research_features(spark, data_dir), plans.RESEARCH_FEATURES_SQL, data_dir
    )


def test_many_duplicate_rows_count_as_successive_payments(
    spark, tmp_path, small_chunks
):
    later_payment = {"transaction_id": 2, "transaction_time": "2025-01-02T12:00:00Z"}
    write_table(
        payments(spark, [{"transaction_id": 1}] * 300 + [later_payment]),
        str(tmp_path),
        "copies",
    )
    result_df = research_features(read_with_row_index(spark, str(tmp_path), "copies"))
    expected = [(n, 0, int(n == 0)) for n in range(300)] + [(300, 300, 0)]
    assert_same_rows(
        result_df.select("user_tx_count", "tx_last_24h", "channel_changed"), expected
    )


def test_missing_user_ids_and_timestamps_do_not_cause_partition_skew(spark):
    df = spark.range(12_000).selectExpr(
        "id AS transaction_id",
        "CASE id % 3 WHEN 1 THEN -1 WHEN 2 THEN id % 100 END AS user_id",
        "if(id % 3 = 1 AND id % 10 > 0, 'soon', string(timestamp_seconds(1.7e9 + id * 600))) AS transaction_time",
        "1d AS amount",
    )
    expected = collect_rows(rolling_counts(df))
    with (
        setting(spark, CHUNK_ROWS_SETTING, 50),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.enabled", False),
    ):
        actual = collect_rows(
            rolling_counts(df).withColumn("task", F.spark_partition_id())
        )
    assert_same_rows([row[:-1] for row in actual], expected)
    assert max(Counter(row[-1] for row in actual).values()) < 2_000


def test_no_leakage_from_future_rows_or_current_label(spark):
    rows = [
        {"transaction_time": f"2025-01-{day:02}T00:00:00Z", "is_fraud": day % 2}
        for day in range(1, 9)
    ]
    relabelled_rows = [*rows[:3], {**rows[3], "is_fraud": 1}]
    baseline_df = research_features(payments(spark, rows)).filter("transaction_id <= 4")
    assert_same_rows(
        baseline_df.drop("is_fraud"),
        research_features(payments(spark, relabelled_rows)).drop("is_fraud"),
    )


def test_no_history_matches_first_payment_features(spark):
    df = payments(spark, messy_rows(50))
    unique_users_df = df.withColumn("user_id", F.col("transaction_id"))
    assert_same_rows(
        serving_features(df, history=no_history), serving_features(unique_users_df)
    )


def test_applies_custom_feature_settings(spark):
    settings = FeatureSettings(
        500, ("90min",), ("channel", "promo_used", "country"), ("amount", "country")
    )
    df = payments(spark, [{}, {"transaction_time": "2025-01-01T13:30:00Z"}]).drop(
        "is_fraud"
    )
    row = (
        serving_features(df, settings=settings)
        .filter("transaction_id = 2")
        .first()
        .asDict()
    )
    assert (row["is_new_account"], row["tx_last_90min"]) == (1, 1)
    assert row["indicators"] == ["channel_web", "promo_used_0"]
    assert not {"amount", "promo_used", "tx_last_24h"} & set(row)


def test_includes_extra_columns_as_features(spark):
    df = payments(spark, [{"user_id": 8}]).withColumn("device_risk", F.lit("0.25"))
    result_df = serving_features(
        df, settings=FeatureSettings(extra_cols=("user_id", "device_risk", "gone"))
    )
    assert collect_rows(
        result_df.select("extra_user_id", "extra_device_risk", "extra_gone")
    ) == [(8, 0.25, 0)]


def test_only_transaction_time_is_required(spark):
    df = payments(spark, [{}])
    assert serving_features(df.select("transaction_time")).first().amount == 0
    with pytest.raises(ValueError, match="transaction_time"):
        serving_features(df.drop("transaction_time"))
    with pytest.raises(ValueError, match="transaction_time"):
        rolling_counts(df.drop("transaction_time"))


def test_alignment_fills_missing_features_with_zero(spark):
    feature_names = [
        "channel_app",
        "amount",
        "retired_feature",
        "transaction_id",
        "channel_web",
    ]
    aligned_df = serving_features(payments(spark, [{}])).select(
        align_features(feature_names, ["amount"])
    )
    assert collect_rows(aligned_df) == [([0.0, 20.0, 0.0, 0.0, 1.0],)]


def test_plan_without_skew_has_one_shuffle_one_sort_and_no_python_udfs(
    spark, small_tables
):
    plan = (
        plans.serving_features(spark, small_tables)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)
    assert "Python" not in plan and "is_fraud" not in plan
