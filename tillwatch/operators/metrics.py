"""Classifier evaluation metrics over a DataFrame with ``is_fraud`` and ``score`` columns.

Metrics are computed for all groups at once, grouped by the ``by`` columns, such as model and split.
Rows without a known label or a finite score are excluded. Fraud is the positive class.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.decisions import (
    DEFAULT_THRESHOLD,
    RECALL_THRESHOLD,
    apply_threshold,
    decision_text,
    verdict,
)
from tillwatch.functions.numbers import finite_or_null, flag, ratio_or_zero
from tillwatch.operators.ordering import look_back, with_position
from tillwatch.operators.selection import filter_labelled
from tillwatch.runtime import small_table
from tillwatch.schema import LABEL
from tillwatch.sources.scratch import materialize

OUTCOMES = ("tp", "fp", "fn", "tn")
FRAUD_RATES = ("precision_fraud", "recall_fraud", "f1_fraud")
AUC_METRICS = ("roc_auc", "pr_auc")
# Weights of recall and F1 in the objective that tuning maximises.
RECALL_WEIGHT, F1_WEIGHT = 0.6, 0.4
# The lowest and highest threshold, in percent, that analysts may choose.
SELECTABLE_PERCENT = (5, 95)
BINS_PER_LOG_ODDS = 1_024

Threshold = float | Column


def filter_evaluable(scored_df: DataFrame) -> DataFrame:
    """Return the rows that have both a known label and a finite score."""
    return filter_labelled(scored_df).filter(
        F.col("score").between(-sys.float_info.max, sys.float_info.max)
    )


def with_decisions(
    scored_df: DataFrame, threshold: float = RECALL_THRESHOLD
) -> DataFrame:
    """Threshold each score into a decision and compare it with the label. No rows are dropped."""
    return (
        scored_df.withColumn("score", finite_or_null(F.col("score")))
        .withColumn("fraud_pred", apply_threshold(F.col("score"), threshold))
        .withColumn("decision", decision_text(F.col("fraud_pred")))
        .withColumn("verdict", verdict(F.col(LABEL), F.col("fraud_pred")))
    )


def binary_metrics(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    threshold: Threshold = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute confusion counts, accuracy, and fraud precision, recall and F1. Supports streaming."""
    outcome_aggs = _outcome_sums(F.col(LABEL), 1 - F.col(LABEL), threshold)
    return _with_rates(filter_evaluable(scored_df).groupBy(*by).agg(*outcome_aggs))


def fraud_objective() -> Column:
    """Return the tuning objective as an expression over the ``binary_metrics`` columns."""
    return RECALL_WEIGHT * F.col("recall_fraud") + F1_WEIGHT * F.col("f1_fraud")


def confusion_matrix(outcomes_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot confusion counts into one row per matrix cell, with its share of the true class."""
    tp, fp, fn, tn = map(F.col, OUTCOMES)
    cells = [
        F.struct(
            F.lit(label).alias(LABEL),
            F.lit(prediction).alias("fraud_pred"),
            count.alias("n"),
            F.try_divide(count, predicted_legit + predicted_fraud).alias("share"),
        )
        for label, (predicted_legit, predicted_fraud) in enumerate([(tn, fp), (fn, tp)])
        for prediction, count in enumerate([predicted_legit, predicted_fraud])
    ]
    return outcomes_df.select(*by, F.inline(F.array(*cells)))


def class_report(outcomes_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and averages, from confusion counts."""
    tp, fp, fn, tn = map(F.col, OUTCOMES)
    legit_support = tn + fp
    fraud_support = tp + fn
    total = tp + fp + fn + tn
    legit_rates = _rates(tn, fn, fp)
    fraud_rates = _rates(tp, fp, fn)
    null_metric = F.lit(None).cast("double")
    weighted_avg = [
        ratio_or_zero(a * legit_support + b * fraud_support, total)
        for a, b in zip(legit_rates, fraud_rates)
    ]
    entries = {
        "0": [*legit_rates, legit_support],
        "1": [*fraud_rates, fraud_support],
        "accuracy": [null_metric, null_metric, ratio_or_zero(tp + tn, total), total],
        "macro avg": [*((a + b) / 2 for a, b in zip(legit_rates, fraud_rates)), total],
        "weighted avg": [*weighted_avg, total],
    }
    stack_args = [
        expr for name, metrics in entries.items() for expr in (F.lit(name), *metrics)
    ]
    report_rows = F.stack(F.lit(len(entries)), *stack_args)
    return outcomes_df.select(
        *by, report_rows.alias("entry", "precision", "recall", "f1", "support")
    )


def train_test_metrics(
    scored_df: DataFrame, by: Sequence[str] = (), threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Pivot train and test metrics into one row per group. A large gap indicates overfitting."""
    metrics = {
        "accuracy": F.col("accuracy"),
        "precision": F.col("precision_fraud"),
        "recall": F.col("recall_fraud"),
        "f1": F.col("f1_fraud"),
        "objective": fraud_objective(),
    }
    pivot_aggs = [
        F.max(F.when(F.col("split") == split, metric)).alias(f"{split}_{name}")
        for split in ("train", "test")
        for name, metric in metrics.items()
    ]
    return (
        binary_metrics(scored_df, [*by, "split"], threshold)
        .groupBy(*by)
        .agg(*pivot_aggs)
    )


def threshold_sweep(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    percent_range: tuple[int, int] = SELECTABLE_PERCENT,
) -> DataFrame:
    """Compute alert counts and metrics at every whole-percent threshold in a range, in one scan."""
    score = F.greatest(F.least("score", F.lit(2.0)), F.lit(-1.0))
    # In floating point 0.29 * 100 is just under 29, so round first, then check against the actual threshold.
    rounded_pct = F.floor(score * 100 + 0.5)
    score_pct = rounded_pct - flag(score < rounded_pct / 100)
    counts_df = (
        filter_evaluable(scored_df)
        .groupBy(*by, score_pct.alias("reached"))
        .agg(*_class_counts())
    )
    outcomes_df = (
        counts_df.withColumnRenamed("reached", "score")
        .withColumn("threshold_pct", F.explode(F.sequence(*map(F.lit, percent_range))))
        .groupBy(*by, "threshold_pct")
        .agg(*_outcome_sums(F.col("frauds"), F.col("legit"), F.col("threshold_pct")))
    )
    alerts = (F.col("tp") + F.col("fp")).alias("alerts")
    return _with_rates(outcomes_df.select(*by, "threshold_pct", alerts, *OUTCOMES))


def evaluate(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    threshold: Threshold = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute class counts, ``binary_metrics``, exact ROC AUC and average precision.

    Average precision is the step sum over the distinct scores. MLlib's ``areaUnderPR`` interpolates
    between them, which overestimates performance when fraud is rare.
    """
    outcome_aggs = _outcome_sums(F.col("frauds"), F.col("legit"), threshold)
    return _with_rates(
        _cumulative_counts_by_score(scored_df, by)
        .groupBy(*by)
        .agg(*outcome_aggs, *_auc_aggregates())
    )


def roc_curve(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the corner points of the exact ROC curve, numbered from the origin by descending threshold."""
    corners_df = materialize(_roc_corners(scored_df, by))
    keyed_df = corners_df.withColumn("falling", -F.col("threshold"))
    origins_df = corners_df.groupBy(*by).agg(
        *((F.min(name) * 0).alias(name) for name in ("tp", "fp", "tpr", "fpr"))
    )
    return (
        with_position(keyed_df, "point_no", ["falling"], by)
        .unionByName(
            origins_df.withColumn("point_no", F.lit(0)), allowMissingColumns=True
        )
        .select(*by, "point_no", "threshold", "tp", "fp", "tpr", "fpr")
    )


def operating_point(
    scored_df: DataFrame, by: Sequence[str] = (), target: float = RECALL_THRESHOLD
) -> DataFrame:
    """Return the ROC corner point whose threshold is nearest ``target``. Ties go to the higher threshold."""
    threshold = F.col("threshold")
    nearest_point = F.min_by(
        F.struct("threshold", "tp", "fp", "tpr", "fpr"),
        F.struct(F.abs(threshold - target), -threshold),
    )
    return (
        _roc_corners(scored_df, by)
        .groupBy(*by)
        .agg(nearest_point.alias("point"))
        .select(*by, "point.*")
    )


def approx_auc(
    scored_df: DataFrame,
    by: Sequence[str],
    roc_tolerance: float = 0.005,
    pr_tolerance: float = 0.01,
) -> DataFrame:
    """Estimate ROC AUC and average precision within guaranteed tolerances, usually in one scan.

    Scores are aggregated into narrow log-odds bins, so only the bin counts are shuffled. The
    worst-case ordering of the rows within each bin bounds the error. Groups whose bound exceeds
    the tolerance fall back to the exact computation.
    """
    score = F.col("score")
    clipped = F.greatest(F.least(score, F.lit(1 - 1e-15)), F.lit(1e-15))
    bin_index = F.floor(F.log(clipped / (1 - clipped)) * BINS_PER_LOG_ODDS)
    bins_df = (
        filter_evaluable(scored_df)
        .groupBy(*by, bin_index.alias("bin"))
        .agg(*_class_counts(), (F.min(score) < F.max(score)).alias("is_blurred"))
        .withColumnRenamed("bin", "score")
    )
    roc_bound, pr_bound = _binning_error_bounds()
    exceeds_tolerance = F.coalesce(
        (roc_bound > roc_tolerance) | (pr_bound > pr_tolerance), F.lit(False)
    )
    estimates_df = (
        _with_cumulative_counts(bins_df, by)
        .groupBy(*by)
        .agg(exceeds_tolerance.alias("is_loose"), *_auc_aggregates())
    )
    estimates_df = materialize(estimates_df)
    within_tolerance_df = estimates_df.filter(~F.col("is_loose")).drop("is_loose")
    fallback_groups_df = estimates_df.filter("is_loose").select(
        F.struct(*by).alias("loose_group")
    )
    if fallback_groups_df.isEmpty():
        return within_tolerance_df
    fallback_df = scored_df.join(
        fallback_groups_df, F.struct(*by) == F.col("loose_group"), "left_semi"
    )
    return within_tolerance_df.unionByName(
        evaluate(fallback_df, by).select(within_tolerance_df.columns)
    )


def leaderboard(summary_df: DataFrame, model_col: str = "model") -> DataFrame:
    """Rank models by F1 and by recall, given one ``binary_metrics`` row per model."""
    f1_window = Window.orderBy(F.desc("f1_fraud"), model_col)
    recall_window = Window.orderBy(F.desc("recall_fraud"), model_col)
    return summary_df.withColumns(
        {
            "f1_rank": F.row_number().over(f1_window),
            "recall_rank": F.row_number().over(recall_window),
            "mean_recall": F.avg("recall_fraud").over(Window.partitionBy()),
        }
    )


def weighting_impact(summary_df: DataFrame, families: Sequence[str]) -> DataFrame:
    """Compare ``<family>_plain`` with ``<family>_weighted``, given ``evaluate`` output grouped by model."""
    pivot_aggs = [
        F.max(F.when(F.col("variant") == variant, F.col(source_col))).alias(
            f"{name}_{variant}"
        )
        for name, source_col in (("recall", "recall_fraud"), ("pr_auc", "pr_auc"))
        for variant in ("plain", "weighted")
    ]
    variants_df = small_table(
        summary_df.sparkSession,
        [
            (f"{family}_{variant}", family, variant)
            for family in families
            for variant in ("plain", "weighted")
        ],
        "model string, family string, variant string",
    )
    metrics_df = summary_df.select("model", "recall_fraud", "pr_auc")
    return (
        variants_df.join(metrics_df, "model", "left").groupBy("family").agg(*pivot_aggs)
    )


def _class_counts() -> list[Column]:
    return [F.sum(LABEL).alias("frauds"), F.sum(1 - F.col(LABEL)).alias("legit")]


def _outcome_sums(frauds: Column, legit: Column, threshold: Threshold) -> list[Column]:
    flagged = flag(F.col("score") >= threshold)
    cells = (
        frauds * flagged,
        legit * flagged,
        frauds * (1 - flagged),
        legit * (1 - flagged),
    )
    return [
        F.coalesce(F.sum(cell), F.lit(0)).alias(name)
        for name, cell in zip(OUTCOMES, cells)
    ]


def _rates(tp: Column, fp: Column, fn: Column) -> list[Column]:
    """Return the precision, recall and F1 expressions."""
    return [
        ratio_or_zero(tp, tp + fp),
        ratio_or_zero(tp, tp + fn),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    ]


def _with_rates(outcomes_df: DataFrame) -> DataFrame:
    tp, fp, fn, tn = map(F.col, OUTCOMES)
    accuracy = ratio_or_zero(tp + tn, tp + fp + fn + tn)
    return outcomes_df.withColumns(
        {"accuracy": accuracy} | dict(zip(FRAUD_RATES, _rates(tp, fp, fn)))
    )


def _cumulative_counts_by_score(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return _with_cumulative_counts(
        filter_evaluable(scored_df).groupBy(*by, "score").agg(*_class_counts()), by
    )


def _with_cumulative_counts(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add cumulative ``tp`` and ``fp`` (rows at or above each score) to class counts per distinct score."""
    frauds, legit = F.col("frauds"), F.col("legit")
    return look_back(
        materialize(counts_df),
        by,
        ["score"],
        sums={"frauds_below": frauds, "legit_below": legit},
        previous={"next_frauds": frauds, "next_legit": legit},
        totals={"all_frauds": frauds, "all_legit": legit},
    ).withColumns(
        {
            "tp": F.col("all_frauds") - F.col("frauds_below"),
            "fp": F.col("all_legit") - F.col("legit_below"),
        }
    )


def _mean_over_frauds(value: Column) -> Column:
    return F.try_divide(F.sum(F.col("frauds") * value), F.sum("frauds"))


def _auc_aggregates() -> list[Column]:
    """Build class count and AUC aggregates over cumulative counts. Both AUCs are means over fraud rows."""
    mean_legit_below = _mean_over_frauds(F.col("legit_below") + F.col("legit") / 2)
    return [
        F.sum("frauds").alias("frauds"),
        F.sum("legit").alias("legit"),
        F.try_divide(mean_legit_below, F.sum("legit")).alias("roc_auc"),
        _mean_over_frauds(F.col("tp") / (F.col("tp") + F.col("fp"))).alias("pr_auc"),
    ]


def _binning_error_bounds() -> tuple[Column, Column]:
    """Return upper bounds on the ROC AUC and PR AUC errors caused by binning distinct scores together."""
    tp, fp, frauds, legit = map(F.col, ("tp", "fp", "frauds", "legit"))
    has_mixed_scores = flag(F.col("is_blurred"))
    best_precision = F.try_divide(tp, tp + fp - legit)
    worst_precision = (tp - frauds + 1) / (tp - frauds + 1 + fp)
    return (
        F.try_divide(_mean_over_frauds(has_mixed_scores * legit / 2), F.sum(legit)),
        _mean_over_frauds(has_mixed_scores * (best_precision - worst_precision)),
    )


def _roc_corners(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ROC points, dropping intermediate ones that lie midway between their two neighbours."""
    tp, fp, frauds, legit = map(F.col, ("tp", "fp", "frauds", "legit"))
    is_max_score = tp + fp == frauds + legit
    is_midpoint = frauds.eqNullSafe(F.col("next_frauds")) & legit.eqNullSafe(
        F.col("next_legit")
    )
    return (
        _cumulative_counts_by_score(scored_df, by)
        .filter(is_max_score | ~is_midpoint)
        .select(
            *by,
            F.col("score").alias("threshold"),
            tp,
            fp,
            F.try_divide(tp, "all_frauds").alias("tpr"),
            F.try_divide(fp, "all_legit").alias("fpr"),
        )
    )
