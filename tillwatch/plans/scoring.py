"""Batch scoring of incoming payments, form requests, uploads and the payment history with stored models."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import scoring as jobs
from tillwatch.operators import scoring
from tillwatch.operators.features import DEFAULT_SETTINGS
from tillwatch.operators.metrics import AUC_METRICS, FRAUD_RATES, OUTCOMES
from tillwatch.plans.intake import COMPLETED_REQUESTS_SQL
from tillwatch.plans.sql_parts import (
    RATES_SQL,
    auc_sql,
    features_sql,
    outcomes_sql,
    scores_sql,
)
from tillwatch.runtime import run_in_parallel
from tillwatch.schema import ID, USER
from tillwatch.sources.bundles import RESEARCH, SERVING, bundle_names, load_bundle
from tillwatch.sources.scratch import materialize, output_folder
from tillwatch.sources.tables import read_table, read_with_row_index, read_zones

_SERVING_COLUMNS = DEFAULT_SETTINGS.serving_columns


def score_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every incoming payment with the serving model's fraud probability and prediction."""
    return scoring.score_payments(
        read_with_row_index(spark, data_dir, "incoming_payments"),
        load_bundle(spark, data_dir, SERVING),
        read_zones(spark, data_dir),
    )


_UNLABELLED_INCOMING = "(SELECT *, NULL::INT AS is_fraud FROM incoming_payments)"
SCORED_PAYMENTS_SQL = f"""
    SELECT * EXCLUDE (is_fraud, threshold) REPLACE (timezone('UTC', received_at) AS received_at),
        (fraud_proba >= threshold)::INT AS fraud_pred
    FROM {scores_sql(_UNLABELLED_INCOMING, SERVING, _SERVING_COLUMNS)}"""


def score_with_label_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score deduplicated incoming payments with the research model, which uses each user's fraud history."""
    scored_df = jobs.score_with_history(
        read_table(spark, data_dir, "incoming_payments"),
        read_table(spark, data_dir, "payments"),
        load_bundle(spark, data_dir, RESEARCH),
        f"{output_folder(spark, output_dir, 'history_scores')}/predictions",
        zones=read_zones(spark, data_dir),
    )
    return scored_df.select(ID, USER, *jobs.HISTORY_SHOWN, "fraud_proba", "fraud_pred")


_COMBINED_HISTORY = """(
    SELECT * FROM payments ANTI JOIN incoming_payments USING (transaction_id)
    UNION ALL BY NAME
    SELECT DISTINCT incoming_payments.*, is_fraud FROM incoming_payments LEFT JOIN payments USING (transaction_id))"""
SCORES_AFTER_HISTORY_SQL = f"""
    SELECT transaction_id, scores.user_id, user_tx_count, user_fraud_count, user_fraud_rate, fraud_proba,
        (fraud_proba >= threshold)::INT AS fraud_pred
    FROM {scores_sql(_COMBINED_HISTORY, RESEARCH, DEFAULT_SETTINGS.research_columns, "NULL")} AS scores
    JOIN {features_sql(_COMBINED_HISTORY)} USING (transaction_id)
    WHERE scores.received_at IS NOT NULL"""


def score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each valid form request without user history and return its decision."""
    return jobs.score_requests(
        read_table(spark, data_dir, "form_requests"),
        load_bundle(spark, data_dir, SERVING),
        output_folder(spark, output_dir, "requests"),
        zones=read_zones(spark, data_dir),
    )


_REQUESTS_WITHOUT_HISTORY = f"""(
    SELECT * REPLACE (NULL::BIGINT AS user_id, transaction_time::VARCHAR AS transaction_time),
        NULL::INT AS is_fraud
    FROM ({COMPLETED_REQUESTS_SQL}))"""
REQUEST_DECISIONS_SQL = f"""
    SELECT request_id, fraud_proba, if(fraud_proba >= 0.7, 'FRAUDE', 'OK') AS decision
    FROM {scores_sql(_REQUESTS_WITHOUT_HISTORY, SERVING, _SERVING_COLUMNS)}"""


def score_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the records of every valid upload, computing user history separately for each file."""
    return jobs.score_uploads(
        read_table(spark, data_dir, "upload_files"),
        load_bundle(spark, data_dir, SERVING),
        output_folder(spark, output_dir, "uploads"),
        zones=read_zones(spark, data_dir),
    )


def feature_rows_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming payment's features as a JSON object aligned to the serving model's inputs."""
    return scoring.feature_rows_json(
        _read_distinct_incoming(spark, data_dir),
        load_bundle(spark, data_dir, SERVING),
        read_zones(spark, data_dir),
    )


def alert_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming payments at or above the analyst review threshold, highest score first, with reasons."""
    return scoring.alert_queue(
        _read_distinct_incoming(spark, data_dir),
        load_bundle(spark, data_dir, SERVING),
        read_zones(spark, data_dir),
    )


def audit_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build audit reports for a random sample of 100 labelled payments."""
    return scoring.audit_transactions(
        read_table(spark, data_dir, "payments"),
        load_bundle(spark, data_dir, RESEARCH),
        read_zones(spark, data_dir),
    )


def backtest_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every stored model on the payment history, evaluating each at its own threshold."""
    model_names = bundle_names(spark, data_dir)
    bundles = run_in_parallel(
        spark, lambda name: load_bundle(spark, data_dir, name), model_names
    )
    payments = read_table(spark, data_dir, "payments")
    metrics_df = scoring.backtest(payments, bundles, read_zones(spark, data_dir))
    return metrics_df.select(
        "model", "threshold", *OUTCOMES, *FRAUD_RATES, *AUC_METRICS
    )


_REPLAYS = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, threshold, is_fraud, fraud_proba AS score
        FROM {scores_sql("payments", model, columns, fill_value)} WHERE is_fraud IN (0, 1)"""
    for model, columns, fill_value in (
        (SERVING, _SERVING_COLUMNS, "0"),
        ("compact", _SERVING_COLUMNS, "0"),
        (RESEARCH, DEFAULT_SETTINGS.research_columns, "NULL"),
    )
)
BACKTEST_SQL = f"""
    WITH replayed AS MATERIALIZED ({_REPLAYS})
    SELECT * EXCLUDE (frauds, legit)
    FROM (
        SELECT model, threshold, {outcomes_sql("threshold")}, {RATES_SQL}
        FROM replayed GROUP BY model, threshold)
    JOIN {auc_sql("replayed", "model")} USING (model)"""


def _read_distinct_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        read_table(spark, data_dir, "incoming_payments").dropDuplicates([ID])
    )
