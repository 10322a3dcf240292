"""Model evaluation metrics computed from the score log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.jobs.reports import held_out
from tillwatch.operators import metrics
from tillwatch.operators.metrics import AUC_METRICS, FRAUD_RATES
from tillwatch.operators.selection import filter_in
from tillwatch.plans.sql_parts import RATES_SQL, auc_sql, outcomes_sql, ranking_sql
from tillwatch.sources.tables import read_table

GROUP = ["model", "split"]
COMPARED_FAMILIES = ("logistic", "boosting")

_EVALUABLE_SCORES = "(FROM score_log WHERE is_fraud IN (0, 1) AND isfinite(score))"
_AUC = auc_sql(_EVALUABLE_SCORES, "model, split")
MODEL_METRICS_SQL = f"""
    SELECT model, split, {outcomes_sql("0.5")}, {RATES_SQL} FROM {_EVALUABLE_SCORES} GROUP BY model, split"""
_METRICS = f"(SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy FROM ({MODEL_METRICS_SQL}))"


def score_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged score at a threshold of 0.30 and tag the outcome as TP, FP, TN or FN."""
    return metrics.with_decisions(_read_score_log(spark, data_dir))


SCORE_DECISIONS_SQL = """
    SELECT *, (score >= 0.3::DOUBLE)::INT AS fraud_pred, ['OK', 'FRAUDE'][fraud_pred + 1] AS decision,
        if(is_fraud IN (0, 1), ['TN', 'FP', 'FN', 'TP'][2 * is_fraud + fraud_pred + 1], NULL)
            AS verdict
    FROM (SELECT * REPLACE (if(isfinite(score), score, NULL) AS score) FROM score_log)"""


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, both as counts and normalized by true class."""
    return metrics.confusion_matrix(
        metrics.binary_metrics(_read_score_log(spark, data_dir), GROUP), GROUP
    )


CONFUSION_COUNTS_SQL = f"""
    SELECT *, n / nullif(sum(n) OVER (PARTITION BY model, split, is_fraud), 0) AS share
    FROM (
        SELECT model, split, unnest([0, 0, 1, 1]) AS is_fraud, unnest([0, 1, 0, 1]) AS fraud_pred,
            unnest([tn, fp, fn, tp]) AS n
        FROM {_METRICS})"""


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall, F1 and support, plus accuracy and averages."""
    return metrics.class_report(
        metrics.binary_metrics(_read_score_log(spark, data_dir), GROUP), GROUP
    )


CLASS_REPORT_SQL = f"""
    WITH classes(model, split, entry, "precision", recall, f1, support) AS (
        SELECT model, split, entry, {RATES_SQL}, tp + fn
        FROM (
            SELECT model, split, '1' AS entry, tp, fp, fn FROM {_METRICS}
            UNION ALL SELECT model, split, '0', tn, fn, fp FROM {_METRICS}))
    FROM classes
    UNION ALL
    SELECT model, split, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
    FROM classes GROUP BY ALL
    UNION ALL
    SELECT model, split, 'weighted avg', sum("precision" * support) / sum(support),
        sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
    FROM classes GROUP BY ALL
    UNION ALL
    SELECT model, split, 'accuracy', NULL, NULL, accuracy, tp + fp + fn + tn FROM {_METRICS}"""


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve."""
    return metrics.roc_curve(_read_score_log(spark, data_dir), GROUP)


ROC_POINTS_SQL = f"""
    WITH steps AS {ranking_sql(_EVALUABLE_SCORES, "model, split")},
    corners AS (
        SELECT model, split, place, score, tp, fp, all_frauds, all_legit FROM steps
        WHERE place = 1 OR next_counts IS DISTINCT FROM (frauds, legit)
        UNION ALL
        SELECT model, split, 0, NULL, 0, 0, all_frauds, all_legit FROM steps WHERE place = 1)
    SELECT model, split, row_number() OVER (PARTITION BY model, split ORDER BY place) - 1 AS point_no,
        score AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
        tp / nullif(all_frauds, 0) AS tpr, fp / nullif(all_legit, 0) AS fpr
    FROM corners"""


def roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    summary = metrics.evaluate(_read_score_log(spark, data_dir), GROUP)
    return summary.select(*GROUP, "frauds", "legit", "roc_auc")


ROC_AUC_SQL = f"SELECT model, split, frauds, legit, roc_auc FROM {_AUC}"


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact average precision, the primary metric when fraud is rare."""
    summary = metrics.evaluate(_read_score_log(spark, data_dir), GROUP)
    return summary.select(
        *GROUP, (F.col("frauds") + F.col("legit")).alias("n"), "frauds", "pr_auc"
    )


AVERAGE_PRECISION_SQL = (
    f"SELECT model, split, frauds + legit AS n, frauds, pr_auc FROM {_AUC}"
)


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC to within 0.005 and average precision to within 0.01, without sorting the log."""
    return metrics.approx_auc(_read_score_log(spark, data_dir), GROUP)


def operating_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point on each model's ROC curve closest to the decision threshold of 0.30."""
    return metrics.operating_point(_read_score_log(spark, data_dir), GROUP)


OPERATING_POINT_SQL = f"""
    SELECT * EXCLUDE (point_no) FROM ({ROC_POINTS_SQL}) WHERE point_no > 0
    QUALIFY row_number() OVER (
        PARTITION BY model, split ORDER BY abs(threshold - 0.3::DOUBLE), threshold DESC) = 1"""


def train_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's training and test metrics side by side to help detect overfitting."""
    return metrics.train_test_metrics(_read_score_log(spark, data_dir), ["model"])


TRAIN_TEST_METRICS_SQL = f"""
    PIVOT {_METRICS} ON split IN ('train', 'test')
    USING max(accuracy) AS accuracy, max(precision_fraud) AS "precision", max(recall_fraud) AS recall,
        max(f1_fraud) AS f1, max(0.6 * recall_fraud + 0.4 * f1_fraud) AS objective
    GROUP BY model"""


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the logged models on the test split and include all summary metrics."""
    summary = metrics.evaluate(held_out(_read_score_log(spark, data_dir)), ["model"])
    return metrics.leaderboard(
        summary.select("model", "accuracy", *FRAUD_RATES, *AUC_METRICS)
    )


MODEL_LEADERBOARD_SQL = f"""
    SELECT model, accuracy, precision_fraud, recall_fraud, f1_fraud, roc_auc, pr_auc,
        (row_number() OVER (ORDER BY f1_fraud DESC, model))::INT AS f1_rank,
        (row_number() OVER (ORDER BY recall_fraud DESC, model))::INT AS recall_rank,
        avg(recall_fraud) OVER () AS mean_recall
    FROM {_METRICS} JOIN {_AUC} USING (model, split) WHERE split = 'test'"""


def weighting_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recall and average precision with and without class weights for the logistic and boosted models."""
    models = [
        f"{family}_{variant}"
        for family in COMPARED_FAMILIES
        for variant in ("plain", "weighted")
    ]
    scored_df = filter_in(held_out(_read_score_log(spark, data_dir)), "model", models)
    return metrics.weighting_impact(
        metrics.evaluate(scored_df, ["model"]), COMPARED_FAMILIES
    )


WEIGHTING_IMPACT_SQL = f"""
    WITH tested AS (FROM {_METRICS} JOIN {_AUC} USING (model, split) WHERE split = 'test')
    SELECT "family", plain.recall_fraud AS recall_plain, weighted.recall_fraud AS recall_weighted,
        plain.pr_auc AS pr_auc_plain, weighted.pr_auc AS pr_auc_weighted
    FROM (VALUES ('logistic'), ('boosting')) families("family")
    LEFT JOIN tested plain ON plain.model = "family" || '_plain'
    LEFT JOIN tested weighted ON weighted.model = "family" || '_weighted'"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume and classification metrics at every threshold available to analysts."""
    return metrics.threshold_sweep(_read_score_log(spark, data_dir), GROUP)


THRESHOLD_SWEEP_SQL = f"""
    SELECT model, split, threshold_pct, tp + fp AS alerts, tp, fp, fn, tn,
        (tp + tn) / (tp + fp + fn + tn) AS accuracy, {RATES_SQL}
    FROM (
        SELECT model, split, threshold_pct, {outcomes_sql("threshold_pct / 100")}
        FROM (SELECT *, unnest(range(5, 96))::INT AS threshold_pct FROM {_EVALUABLE_SCORES}) GROUP BY ALL)"""


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")
