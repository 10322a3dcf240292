"""Feature importance and SHAP explanations of the stored models, for incoming and historical payments."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models.ensemble import Ensemble
from tillwatch.operators import explain
from tillwatch.sources.bundles import RESEARCH, SERVING, load_bundle
from tillwatch.sources.tables import (
    read_declared,
    read_table,
    read_with_row_index,
    read_zones,
)


def gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each stored model's features by mean split gain."""
    bundles = read_declared(spark, data_dir, "model_bundles")
    return explain.gain_importance(
        bundles, read_declared(spark, data_dir, "model_trees")
    )


GAIN_IMPORTANCE_SQL = """
    SELECT model, feature, count(gain) AS splits, coalesce(avg(gain), 0) AS mean_gain,
        coalesce(100 * mean_gain / nullif(sum(mean_gain) OVER (PARTITION BY model), 0), 0)
            AS importance_pct,
        (row_number() OVER (PARTITION BY model ORDER BY mean_gain DESC, place))::INT AS rank
    FROM (
        SELECT model, unnest(feature_columns) AS feature,
            generate_subscripts(feature_columns, 1) AS place
        FROM model_bundles)
    LEFT JOIN (SELECT model, unnest(nodes, recursive := true) FROM model_trees) USING (model, feature)
    GROUP BY model, feature, place"""


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-feature SHAP values for each incoming payment using the serving model."""
    return explain.shapley_values(*_load_incoming_inputs(spark, data_dir, SERVING))


def top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten feature contributions to each incoming payment's score, plus the sum of the rest."""
    return explain.top_reasons(*_load_incoming_inputs(spark, data_dir, SERVING))


def shapley_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SHAP main effects and interaction values for each incoming payment using the compact model."""
    return explain.shapley_interactions(
        *_load_incoming_inputs(spark, data_dir, "compact")
    )


def mean_abs_shapley(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the research model's top twenty features by mean absolute SHAP value."""
    return explain.mean_abs_shapley(*_load_history_inputs(spark, data_dir))


def shapley_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the spread and direction of SHAP values for the twenty most important features."""
    return explain.shapley_distribution(*_load_history_inputs(spark, data_dir))


def shapley_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-payment SHAP values for five features, each with its own value and that of a second feature."""
    return explain.shapley_dependence(*_load_history_inputs(spark, data_dir))


def top_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten feature pairs with the strongest interactions in the research model."""
    return explain.top_interactions(*_load_history_inputs(spark, data_dir))


def _load_incoming_inputs(
    spark: SparkSession, data_dir: str, model_name: str
) -> tuple[DataFrame, Ensemble]:
    bundle = load_bundle(spark, data_dir, model_name)
    payments = read_with_row_index(spark, data_dir, "incoming_payments")
    return bundle.inputs(payments, read_zones(spark, data_dir)), bundle.ensemble


def _load_history_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Ensemble]:
    bundle = load_bundle(spark, data_dir, RESEARCH)
    payments = read_table(spark, data_dir, "payments")
    return bundle.inputs(payments, read_zones(spark, data_dir)), bundle.ensemble
