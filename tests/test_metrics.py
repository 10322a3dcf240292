"""Test classification metrics on scores that can be checked by hand."""

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.samples import INF, NAN
from tillwatch.operators import metrics
from tillwatch.plans import evaluation as plans
from tillwatch.runtime import small_table

EXAMPLE = [
    (0.9, 1),
    (0.8, 0),
    (0.8, 1),
    (0.5, 1),
    (0.4, 0),
    (0.3, 0),
    (0.2, 1),
    (0.1, 0),
]
INVALID_ROWS = [(None, 1), (NAN, 1), (INF, 0), (0.9, None), (0.9, 2)]


def scored(spark, rows):
    return small_table(
        spark, [("m", *row) for row in rows], "model string, score double, is_fraud int"
    )


def test_metrics_match_hand_computed_values(spark):
    summary_df = metrics.evaluate(scored(spark, EXAMPLE + INVALID_ROWS))
    row = summary_df.withColumn("objective", metrics.fraud_objective()).first()
    assert (row.tp, row.fp, row.fn, row.tn) == (3, 1, 1, 3)
    assert [
        row.accuracy,
        row.precision_fraud,
        row.f1_fraud,
        row.objective,
    ] == pytest.approx([0.75] * 4)
    assert row.roc_auc == 0.71875
    assert row.pr_auc == pytest.approx((1 + 2 / 3 + 3 / 4 + 4 / 7) / 4)


def test_missing_class_gives_zero_rates_and_null_auc(spark):
    metric_cols = ["recall_fraud", "f1_fraud", "roc_auc", "pr_auc"]
    assert collect_rows(
        metrics.evaluate(scored(spark, [(0.1, 0)])).select(metric_cols)
    ) == [(0, 0, None, None)]
    assert collect_rows(
        metrics.evaluate(scored(spark, [(0.9, 1)])).select(metric_cols)
    ) == [(1, 1, None, 1)]


def test_roc_curve_drops_collinear_points(spark):
    scores_df = scored(
        spark, [(0.875, 1), (0.75, 1), (0.625, 1), (0.5, 0), (0.25, 0), (0.125, 0)]
    )
    expected = [
        (0, None, 0, 0, 0.0, 0.0),
        (1, 0.875, 1, 0, 1 / 3, 0.0),
        (2, 0.625, 3, 0, 1.0, 0.0),
        (3, 0.125, 3, 3, 1.0, 1.0),
    ]
    assert_same_rows(metrics.roc_curve(scores_df), expected)
    assert metrics.operating_point(scores_df, target=0.375).first().threshold == 0.625


def test_threshold_sweep_flags_scores_equal_to_threshold(spark):
    scores_df = scored(
        spark, [(percent / 100, 1) for percent in range(101)] + [(1e300, 0), (-3.0, 0)]
    )
    sweep_df = metrics.threshold_sweep(scores_df).select("threshold_pct", "tp", "fp")
    assert_same_rows(
        sweep_df, [(percent, 101 - percent, 1) for percent in range(5, 96)]
    )


def test_approx_auc_is_within_tolerance(spark, medium_tables):
    exact_df = plans.roc_area(spark, medium_tables).join(
        plans.average_precision(spark, medium_tables).drop("n", "frauds"), plans.GROUP
    )
    estimates = sorted(collect_rows(plans.approx_ranking_metrics(spark, medium_tables)))
    for estimate, expected in zip(
        estimates, sorted(collect_rows(exact_df)), strict=True
    ):
        assert estimate[:4] == expected[:4]
        assert estimate[4:] == (
            pytest.approx(expected[4], abs=0.005),
            pytest.approx(expected[5], abs=0.01),
        )


def test_approx_auc_is_exact_when_scores_fall_in_one_bin(spark):
    scores_df = scored(spark, [(0.3 + n * 1e-12, int(n >= 90)) for n in range(100)])
    assert_same_rows(
        metrics.approx_auc(scores_df, ["model"]), [("m", 10, 90, 1.0, 1.0)]
    )


def test_weighting_impact_returns_null_metrics_for_family_without_models(spark):
    impact_df = metrics.weighting_impact(
        metrics.evaluate(scored(spark, EXAMPLE), ["model"]), ["forest"]
    )
    assert collect_rows(impact_df) == [("forest", None, None, None, None)]
