"""Model experiments on the research features, and training of the final recall-oriented model."""

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.decisions import RECALL_THRESHOLD
from tillwatch.functions.times import COUNTRY_ZONES
from tillwatch.jobs.reports import (
    as_scores,
    feature_importance,
    fit_and_report,
    held_out,
    write_evaluation_reports,
)
from tillwatch.models.boosting import Boosting
from tillwatch.models.data import ENCODED_COL, FeatureLayout, ModelData
from tillwatch.models.ensemble import INPUTS_COL, Ensemble
from tillwatch.models.learners import Learner
from tillwatch.models.presets import (
    FINE_BINS,
    REGULARISED,
    SEARCH_SPACE,
    SEARCH_TRIALS,
    TREE_MODELS,
    TUNED,
)
from tillwatch.models.search import Range, adaptive_search
from tillwatch.operators import correlation, explain
from tillwatch.operators.features import DEFAULT_SETTINGS, research_features
from tillwatch.operators.metrics import (
    AUC_METRICS,
    FRAUD_RATES,
    OUTCOMES,
    leaderboard,
    operating_point,
    roc_curve,
)
from tillwatch.operators.resampling import rebalancing_report, smote_tomek
from tillwatch.operators.scoring import (
    AUDITED_CASES,
    Zones,
    case_reports,
    with_prediction,
)
from tillwatch.operators.selection import sample_rows
from tillwatch.operators.splits import stratified_split
from tillwatch.runtime import run_in_parallel, small_table
from tillwatch.schema import ID, LABEL
from tillwatch.sources.bundles import RESEARCH, Bundle, save_bundle
from tillwatch.sources.csv_files import as_training_data, read_transactions
from tillwatch.sources.files import check_unused
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import read_table, write_table, write_tables

TOP_GAIN_FEATURES = 15


def prepare_research_data(
    transactions_df: DataFrame, zones: Zones = COUNTRY_ZONES
) -> ModelData:
    """Build the research features over all transactions and split the labelled rows into train and test sets."""
    return _split_features(materialize(research_features(transactions_df, zones)))


def compare_models(
    data: ModelData, learners: Mapping[str, Learner], output_dir: str
) -> DataFrame:
    """Fit each learner, write its evaluation reports, and rank the models by test F1."""
    _, metrics_df = fit_and_report(data, learners, output_dir)
    ranking_df = leaderboard(held_out(metrics_df)).select(
        "model",
        (F.col("frauds") + F.col("legit")).alias("test_rows"),
        F.col("frauds").alias("test_frauds"),
        *OUTCOMES,
        "recall_fraud",
        "precision_fraud",
        "f1_fraud",
        F.col("f1_rank").alias("rank"),
    )
    return write_table(ranking_df, output_dir, "ranking")


def rebalance(
    data: ModelData, output_dir: str, reach: float = 1.0
) -> tuple[ModelData, DataFrame]:
    """Impute the training set and apply SMOTE-Tomek; return the result and each sample's resampling status.

    Writes the retained samples as ``training_points``, their feature names as ``input_names``, and
    the class counts before and after as ``rebalancing``. A ``reach`` below 1 makes the nearest-neighbour
    searches approximate. SMOTE interpolates between category levels, so all resulting features are numeric.
    """
    samples_df = data.filled.aligned.train.select(
        F.col(ID).alias("id"), LABEL, F.col(INPUTS_COL).alias("vector")
    )
    status_df = smote_tomek(samples_df, reach=reach)
    retained_df = (
        status_df.filter("kept")
        .select("id", LABEL, "origin", "vector")
        .toDF(ID, LABEL, "origin", INPUTS_COL)
    )
    indexed_names = enumerate(data.layout.names)
    tables = {
        "training_points": retained_df,
        "input_names": small_table(
            retained_df.sparkSession, indexed_names, "position int, feature string"
        ),
        "rebalancing": rebalancing_report(status_df),
    }
    train_df = write_tables(tables, output_dir)["training_points"].withColumn(
        "split", F.lit("train")
    )
    encoded_df = train_df.drop("origin").withColumnRenamed(INPUTS_COL, ENCODED_COL)
    return ModelData(
        encoded_df, FeatureLayout(data.layout.names), data.filled.fills
    ), status_df.drop("vector")


def fit_final_model(
    data: ModelData,
    output_dir: str,
    learner: Boosting = TUNED,
    threshold: float = RECALL_THRESHOLD,
) -> tuple[Ensemble, DataFrame]:
    """Fit a model on the rebalanced training set, save and evaluate it, and return it with its predictions."""
    spark = data.rows.sparkSession
    balanced_data, _ = rebalance(data, output_dir)
    fitted_model = replace(
        learner, fraud_weight=1.0, weighting="ratio", max_bins=FINE_BINS
    ).fit(balanced_data)
    ensemble = fitted_model.with_fills(balanced_data.fills)
    save_bundle(
        spark, Bundle(RESEARCH, ensemble, threshold, reads_labels=True), output_dir
    )
    predictions_df = write_table(
        with_prediction(data.predict(ensemble), threshold), output_dir, "predictions"
    )
    write_evaluation_reports(predictions_df, output_dir, ["split"], threshold)
    test_scores_df = as_scores(held_out(predictions_df))
    importance_df = feature_importance(spark, RESEARCH, ensemble)
    reports = {
        "roc_curve": roc_curve(test_scores_df, ["split"]),
        "operating_point": operating_point(test_scores_df, ["split"], threshold),
        "feature_importance": importance_df.filter(F.col("rank") <= TOP_GAIN_FEATURES),
        "mean_abs_shapley": explain.mean_abs_shapley(data.aligned.test, ensemble),
    }
    write_tables(reports, output_dir)
    return ensemble, predictions_df


def final_model(
    spark: SparkSession,
    data_path: str,
    output_dir: str,
    zones: Zones = COUNTRY_ZONES,
    learner: Boosting = TUNED,
    threshold: float = RECALL_THRESHOLD,
) -> DataFrame:
    """Train the final model from a labelled CSV and return predictions for all labelled transactions."""
    check_unused(spark, output_dir)
    data = prepare_research_data(
        as_training_data(read_transactions(spark, data_path)), zones
    )
    _, predictions_df = fit_final_model(data, output_dir, learner, threshold)
    return predictions_df


def run_research_study(
    transactions_df: DataFrame,
    output_dir: str,
    zones: Zones = COUNTRY_ZONES,
    num_trials: int = SEARCH_TRIALS,
    search_space: Mapping[str, Range] = SEARCH_SPACE,
    baseline_learner: Boosting = REGULARISED,
    candidate_learners: Mapping[str, Learner] = TREE_MODELS,
) -> DataFrame:
    """Run all study stages on a shared feature table and split; return each model's test metrics.

    Each stage writes to its own subdirectory: ``first_model``, ``correlations``, ``tuning``,
    ``comparison``, ``final_model`` and ``explanations``. The final model uses the best
    hyperparameters found during tuning.
    """
    spark = transactions_df.sparkSession
    check_unused(spark, f"{output_dir}/*")
    features_df = materialize(research_features(transactions_df, zones))
    data = _split_features(features_df)
    # Tune before the parallel stages: tuning needs all cores, and its trees should not be in memory with the forests.
    search_result = adaptive_search(data, search_space, num_trials)
    write_table(search_result.trials, f"{output_dir}/tuning", "search")

    def run_exploratory_analysis() -> None:
        fit_and_report(
            data, {"regularised": baseline_learner}, f"{output_dir}/first_model"
        )
        _report_correlations(features_df, f"{output_dir}/correlations")

    def run_model_comparison() -> None:
        compare_models(data, candidate_learners, f"{output_dir}/comparison")

    def fit_and_explain_final_model() -> None:
        ensemble, _ = fit_final_model(
            data, f"{output_dir}/final_model", search_result.best
        )
        _report_explanations(data.aligned.test, ensemble, f"{output_dir}/explanations")

    def read_test_metrics(stage: str) -> DataFrame:
        metrics_df = held_out(read_table(spark, f"{output_dir}/{stage}", "metrics"))
        model_col = (
            F.col("model")
            if "model" in metrics_df.columns
            else F.lit(RESEARCH).alias("model")
        )
        return metrics_df.select(
            F.lit(stage).alias("stage"),
            model_col,
            *OUTCOMES,
            *FRAUD_RATES,
            *AUC_METRICS,
        )

    run_in_parallel(
        spark,
        lambda task: task(),
        [fit_and_explain_final_model, run_model_comparison, run_exploratory_analysis],
    )
    summary_df = reduce(
        DataFrame.union,
        map(read_test_metrics, ["first_model", "comparison", "final_model"]),
    )
    return write_table(summary_df, output_dir, "summary")


def _split_features(features_df: DataFrame) -> ModelData:
    feature_cols = DEFAULT_SETTINGS.research_columns
    categories = DEFAULT_SETTINGS.categories
    return ModelData.from_features(
        stratified_split(features_df), feature_cols, categories
    )


def _report_correlations(features_df: DataFrame, folder: str) -> None:
    feature_cols = DEFAULT_SETTINGS.research_columns
    correlations_df = correlation.feature_correlations(
        features_df, [*feature_cols, LABEL]
    )
    correlations_df = write_table(correlations_df, folder, "feature_correlations")
    reports = {
        "top_label_correlations": correlation.top_label_correlations(
            features_df, feature_cols
        ),
        "feature_clusters": correlation.feature_clusters(correlations_df),
    }
    write_tables(reports, folder)


def _report_explanations(df: DataFrame, ensemble: Ensemble, folder: str) -> None:
    reports = {
        "case_reports": case_reports(
            sample_rows(df, AUDITED_CASES), ensemble, RECALL_THRESHOLD
        ),
        "shapley_distribution": explain.shapley_distribution(df, ensemble),
        "shapley_dependence": explain.shapley_dependence(df, ensemble),
        "top_interactions": explain.top_interactions(df, ensemble),
    }
    write_tables(reports, folder)
