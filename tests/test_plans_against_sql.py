"""Test that every query with a reference DuckDB statement returns the same rows as that statement."""

import pytest

from tests.compare import assert_matches_sql
from tillwatch.plans import (
    evaluation,
    explanations,
    features,
    intake,
    profiling,
    scoring,
    streams,
)

QUERIES = [
    (features.local_calendar, features.LOCAL_CALENDAR_SQL),
    (features.refresh_feature_table, features.REFRESHED_FEATURES_SQL),
    (intake.complete_requests, intake.COMPLETED_REQUESTS_SQL),
    (profiling.table_overview, profiling.TABLE_OVERVIEW_SQL),
    (profiling.describe_categorical, profiling.TEXT_SUMMARY_SQL),
    (profiling.class_balance, profiling.CLASS_BALANCE_SQL),
    (profiling.class_comparison, profiling.CLASS_COMPARISON_SQL),
    (profiling.mean_age_by_class, profiling.MEAN_AGE_SQL),
    (profiling.fraud_rate_by_check, profiling.FRAUD_RATE_BY_CHECK_SQL),
    (profiling.fraud_value_shares, profiling.FRAUD_VALUE_SHARES_SQL),
    (profiling.fraud_histograms, profiling.FRAUD_HISTOGRAMS_SQL),
    (profiling.fraud_density, profiling.FRAUD_DENSITY_SQL),
    (profiling.correlation_matrix, profiling.CORRELATION_MATRIX_SQL),
    (profiling.feature_correlations, profiling.FEATURE_CORRELATIONS_SQL),
    (profiling.top_label_correlations, profiling.TOP_LABEL_CORRELATIONS_SQL),
    (evaluation.score_verdicts, evaluation.SCORE_DECISIONS_SQL),
    (evaluation.confusion_counts, evaluation.CONFUSION_COUNTS_SQL),
    (evaluation.class_report, evaluation.CLASS_REPORT_SQL),
    (evaluation.roc_area, evaluation.ROC_AUC_SQL),
    (evaluation.average_precision, evaluation.AVERAGE_PRECISION_SQL),
    (evaluation.operating_point, evaluation.OPERATING_POINT_SQL),
    (evaluation.train_test_metrics, evaluation.TRAIN_TEST_METRICS_SQL),
    (evaluation.weighting_impact, evaluation.WEIGHTING_IMPACT_SQL),
    (evaluation.threshold_sweep, evaluation.THRESHOLD_SWEEP_SQL),
    (scoring.score_requests, scoring.REQUEST_DECISIONS_SQL),
    (scoring.score_with_label_history, scoring.SCORES_AFTER_HISTORY_SQL),
    (scoring.backtest_stored_models, scoring.BACKTEST_SQL),
    (explanations.gain_importance, explanations.GAIN_IMPORTANCE_SQL),
    (streams.stream_score_requests, scoring.REQUEST_DECISIONS_SQL),
    (streams.stream_score_payments, streams.FEED_SCORES_SQL),
    (streams.stream_rolling_counts, streams.FEED_COUNTS_SQL),
    (streams.stream_model_metrics, evaluation.MODEL_METRICS_SQL),
]
# These queries compute ranks or running aggregates per group, so they also run with groups split into chunks.
RANKING_QUERIES = [
    (features.serving_features, features.SERVING_FEATURES_SQL),
    (features.research_features, features.RESEARCH_FEATURES_SQL),
    (features.rolling_counts, features.ROLLING_COUNTS_SQL),
    (features.ordered_history, features.ORDERED_HISTORY_SQL),
    (profiling.describe_numeric, profiling.NUMERIC_SUMMARY_SQL),
    (profiling.box_stats, profiling.BOX_STATS_SQL),
    (evaluation.roc_points, evaluation.ROC_POINTS_SQL),
    (evaluation.model_leaderboard, evaluation.MODEL_LEADERBOARD_SQL),
    (scoring.score_payments, scoring.SCORED_PAYMENTS_SQL),
]


def parametrize_queries(pairs):
    return pytest.mark.parametrize(
        "query, statement", pairs, ids=[query.__name__ for query, _ in pairs]
    )


@parametrize_queries(QUERIES)
def test_query_matches_sql(spark, small_tables, query, statement):
    assert_matches_sql(query(spark, small_tables), statement, small_tables)


@parametrize_queries(RANKING_QUERIES)
def test_query_matches_sql_regardless_of_chunk_size(
    spark, small_tables, any_chunks, query, statement
):
    assert_matches_sql(query(spark, small_tables), statement, small_tables)
