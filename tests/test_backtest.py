"""Tests for backtesting multiple saved models on the same payment history."""

from tests.compare import assert_same_rows, collect_rows
from tests.samples import messy_rows, payments
from tillwatch.jobs.reports import as_scores
from tillwatch.models.ensemble import Ensemble, Node
from tillwatch.operators import features
from tillwatch.operators.metrics import evaluate
from tillwatch.operators.scoring import backtest, score_payments
from tillwatch.sources.bundles import Bundle


def make_stump_ensemble(**thresholds: float) -> Ensemble:
    trees = [
        [
            Node(feature, threshold, 1, 2, 2),
            Node(leaf_value=-1 / divisor),
            Node(leaf_value=1 / divisor),
        ]
        for divisor, (feature, threshold) in enumerate(thresholds.items(), start=2)
    ]
    return Ensemble(tuple(thresholds), 0.0, trees)


def test_models_with_and_without_label_history_share_one_feature_pass(
    spark, monkeypatch
):
    history_df = payments(spark, messy_rows(200))
    original_derive = features._derive
    derive_calls = []
    bundles = [
        Bundle(
            "serving",
            make_stump_ensemble(channel_web=0.5, time_since_last=3_600, unknown=0.5),
        ),
        Bundle(
            "research",
            make_stump_ensemble(
                user_fraud_count=1, time_since_last=3_600, channel_web=0.5
            ),
            reads_labels=True,
        ),
    ]
    monkeypatch.setattr(
        features,
        "_derive",
        lambda *args: derive_calls.append(1) or original_derive(*args),
    )
    result_df = backtest(history_df, bundles)
    assert len(derive_calls) == 1
    expected = [
        (
            model.name,
            0.5,
            *collect_rows(evaluate(as_scores(score_payments(history_df, model))))[0],
        )
        for model in bundles
    ]
    assert_same_rows(result_df, expected)
