"""Model report tables shared by all modelling jobs."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.decisions import DEFAULT_THRESHOLD
from tillwatch.models.data import Classifier, ModelData
from tillwatch.models.ensemble import PROBABILITY_COL, Ensemble
from tillwatch.models.forest import FittedForest
from tillwatch.models.learners import Learner, fit_and_predict
from tillwatch.operators.explain import gain_importance
from tillwatch.operators.metrics import class_report, confusion_matrix, evaluate
from tillwatch.runtime import small_table
from tillwatch.sources.bundles import Bundle
from tillwatch.sources.tables import write_table, write_tables


def as_scores(predictions: DataFrame) -> DataFrame:
    """Rename the probability column to ``score``, as the metric functions expect."""
    return predictions.withColumnRenamed(PROBABILITY_COL, "score")


def held_out(df: DataFrame) -> DataFrame:
    """Filter a dataset or report to the test split."""
    return df.filter(F.col("split") == "test")


def write_evaluation_reports(
    predictions: DataFrame,
    folder: str,
    group_cols: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Write ``metrics``, ``confusion_counts`` and ``class_report``, and return ``metrics``."""
    metrics = write_table(
        evaluate(as_scores(predictions), group_cols, threshold), folder, "metrics"
    )
    reports = {
        "confusion_counts": confusion_matrix(metrics, group_cols),
        "class_report": class_report(metrics, group_cols),
    }
    write_tables(reports, folder)
    return metrics


def feature_importance(
    spark: SparkSession, model_name: str, model: Classifier
) -> DataFrame:
    """Rank features by descending importance: mean split gain, or impurity reduction for a forest.

    The result is empty for models that do not provide feature importances.
    """
    if isinstance(model, Ensemble):
        return gain_importance(*Bundle(model_name, model).tables(spark))
    importances = model.importances() if isinstance(model, FittedForest) else []
    ranked = enumerate(sorted(importances, key=lambda item: -item[1]), start=1)
    rows = [
        (model_name, feature, 100 * importance, rank)
        for rank, (feature, importance) in ranked
    ]
    return small_table(
        spark, rows, "model string, feature string, importance_pct double, rank int"
    )


def fit_and_report(
    data: ModelData, learners: Mapping[str, Learner], folder: str
) -> tuple[DataFrame, DataFrame]:
    """Fit the learners and write their predictions, evaluation reports and feature importances.
    Return the predictions and the metrics per model and split."""
    models, predictions = fit_and_predict(data, learners)
    importances = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (
            feature_importance(data.rows.sparkSession, *named_model)
            for named_model in models.items()
        ),
    )
    written = write_tables(
        {"predictions": predictions, "feature_importance": importances}, folder
    )
    return written["predictions"], write_evaluation_reports(
        written["predictions"], folder, ["model", "split"]
    )
