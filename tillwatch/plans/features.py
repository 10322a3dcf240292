"""Feature tables built from the payment history."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import incremental
from tillwatch.operators import features, history
from tillwatch.operators.features import DEFAULT_SETTINGS, LABEL_HISTORY
from tillwatch.plans.sql_parts import (
    UTC_TIME_SQL,
    per_column_sql,
    features_sql,
    rolling_counts_sql,
)
from tillwatch.sources.scratch import output_folder
from tillwatch.sources.tables import read_table, read_zones

_SERVING_COLUMNS = per_column_sql(
    "coalesce({name}, 0) AS {name}", DEFAULT_SETTINGS.serving_columns
)
_LABEL_FREE = [
    name for name in DEFAULT_SETTINGS.research_columns if name not in LABEL_HISTORY
]


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label-free, point-in-time features shared by training and scoring."""
    payments = read_table(spark, data_dir, "payments")
    return features.serving_features(payments, read_zones(spark, data_dir))


SERVING_FEATURES_SQL = f"""
    SELECT transaction_id, {_SERVING_COLUMNS}, indicators FROM {features_sql("payments")}"""


def research_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modelling features, including each user's label history, without imputing missing values."""
    payments = read_table(spark, data_dir, "payments")
    return features.research_features(payments, read_zones(spark, data_dir))


RESEARCH_FEATURES_SQL = f"""
    SELECT transaction_id, {", ".join(_LABEL_FREE)}, indicators, {", ".join(LABEL_HISTORY)}, is_fraud
    FROM {features_sql("payments")}"""


def local_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's UTC timestamp, plus calendar fields in its country's time zone."""
    payments = read_table(spark, data_dir, "payments")
    return features.local_calendar(payments, read_zones(spark, data_dir))


LOCAL_CALENDAR_SQL = f"""
    SELECT transaction_id, utc_time, coalesce(zone_name, 'UTC') AS zone_name,
        strftime(clock, '%Y-%m-%d %H:%M:%S') AS local_time, year(clock)::INT AS year_local,
        month(clock)::INT AS month_local, day_local, hour_local, dayofweek_local,
        dayname(clock) AS day_name, is_night
    FROM {features_sql("payments")}"""


def rolling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user's payments in the 24 hours, 7 days and 30 days before each payment."""
    return history.rolling_counts(read_table(spark, data_dir, "payments"))


ROLLING_COUNTS_SQL = f"""
    SELECT transaction_id, tx_last_24h, tx_last_7d, tx_last_30d
    FROM {rolling_counts_sql("payments")}"""


def ordered_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each payment two global row numbers: one ordered by user and time, and one by time only."""
    return history.order_history(read_table(spark, data_dir, "payments"))


ORDERED_HISTORY_SQL = f"""
    SELECT *,
        row_number() OVER (ORDER BY user_id NULLS LAST, utc_time NULLS LAST, transaction_id)
            AS history_position,
        row_number() OVER (ORDER BY utc_time NULLS LAST, transaction_id) AS time_position
    FROM (SELECT transaction_id, user_id, {UTC_TIME_SQL} AS utc_time FROM payments)"""


def refresh_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Write the historical feature table, upsert the incoming payments and read back the result."""
    return incremental.refresh_feature_table(
        read_table(spark, data_dir, "payments"),
        incremental.split_backlog(
            read_table(spark, data_dir, "incoming_payments"), deliveries
        ),
        output_folder(spark, output_dir, "feature_table"),
        read_zones(spark, data_dir),
    )


REFRESHED_FEATURES_SQL = f"""
    WITH merged AS (
        SELECT *, 'history' AS origin FROM payments ANTI JOIN incoming_payments USING (transaction_id)
        UNION ALL BY NAME
        SELECT DISTINCT *,
            if(transaction_id IN (SELECT transaction_id FROM payments), 'replaced', 'added') AS origin
        FROM incoming_payments)
    SELECT transaction_id, {_SERVING_COLUMNS}, indicators, origin FROM {features_sql("merged")}"""
