"""Streaming queries that process a table's available files and return the cumulative result.

When called again with the same ``output_dir``, each query resumes and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.features import DEFAULT_SETTINGS
from tillwatch.plans.sql_parts import (
    DISTINCT_INCOMING_SQL,
    rolling_counts_sql,
    scores_sql,
)
from tillwatch.sources.bundles import SERVING, load_bundle
from tillwatch.sources.scratch import output_folder
from tillwatch.sources.tables import read_zones, stream_table
from tillwatch.streaming import forms, metrics, payments, uploads


def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one decision per valid form request, deduplicating retries."""
    folder = output_folder(spark, output_dir, "request_stream")
    forms.start_request_scoring(
        stream_table(spark, data_dir, "form_requests"),
        load_bundle(spark, data_dir, SERVING),
        folder,
        zones=read_zones(spark, data_dir),
    ).awaitTermination()
    return forms.read_decisions(spark, folder)


def stream_score_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one summary per upload and write a result CSV for each file that can be scored."""
    folder = output_folder(spark, output_dir, "upload_stream")
    uploads.start_upload_scoring(
        stream_table(spark, data_dir, "upload_files"),
        load_bundle(spark, data_dir, SERVING),
        folder,
        zones=read_zones(spark, data_dir),
    ).awaitTermination()
    return uploads.read_upload_summaries(spark, folder)


def stream_score_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Return the latest score for each payment in ``feed``, which defaults to the incoming payments."""
    folder = output_folder(spark, output_dir, "score_stream")
    payments.start_payment_scoring(
        stream_table(spark, data_dir, "incoming_payments") if feed is None else feed,
        load_bundle(spark, data_dir, SERVING),
        folder,
        zones=read_zones(spark, data_dir),
    ).awaitTermination()
    return payments.read_results(spark, folder)


_UNLABELLED_FEED = f"(SELECT *, NULL::INT AS is_fraud FROM {DISTINCT_INCOMING_SQL})"
FEED_SCORES_SQL = f"""
    SELECT transaction_id, user_id, fraud_proba, (fraud_proba >= threshold)::INT AS fraud_pred
    FROM {scores_sql(_UNLABELLED_FEED, SERVING, DEFAULT_SETTINGS.serving_columns)}"""


def stream_rolling_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Return the latest rolling counts for each payment in ``feed``, which defaults to the incoming payments."""
    folder = output_folder(spark, output_dir, "count_stream")
    feed = stream_table(spark, data_dir, "incoming_payments") if feed is None else feed
    payments.start_rolling_counts(feed, folder).awaitTermination()
    return payments.read_results(spark, folder)


FEED_COUNTS_SQL = f"""
    SELECT transaction_id, tx_last_24h, tx_last_7d, tx_last_30d
    FROM {rolling_counts_sql(DISTINCT_INCOMING_SQL)}"""


def stream_model_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each model's confusion matrix counts and fraud metrics over all scores logged so far."""
    folder = output_folder(spark, output_dir, "metric_stream")
    metrics.start_model_metrics(
        stream_table(spark, data_dir, "score_log"), folder
    ).awaitTermination()
    return metrics.read_model_metrics(spark, folder)
