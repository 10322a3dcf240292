"""Test preset hyperparameters, and the modelling queries with only tree and trial counts overridden."""

from dataclasses import asdict, replace

import pytest
from tillwatch.models import presets
from tillwatch.operators.scoring import score_payments

# Trees, max depth, learning rate, row and column subsample, min gain, min child weight, regularisation, weighting,
# fraud weight, symmetric, bins and seed.
BOOSTERS = [
    (presets.PRODUCTION, (450, 4, 0.05, 0.9, 0.9, 0, 1, 1, "ratio", 1, False, 255, 42)),
    (
        presets.BASELINES["boosting"]["plain"],
        (500, 5, 0.05, 0.9, 0.9, 0, 1, 1, "none", 1, False, 32, 42),
    ),
    (
        presets.BASELINES["boosting"]["weighted"],
        (500, 5, 0.05, 0.9, 0.9, 0, 1, 1, "ratio", 1, False, 32, 42),
    ),
    (
        presets.REGULARISED,
        (400, 4, 0.05, 0.7, 0.7, 3, 12, 1, "none", 12, False, 32, 42),
    ),
    (
        presets.TUNED,
        (360, 3, 0.0899, 0.999, 0.542, 6.83, 16, 1, "none", 5.004, False, 32, 42),
    ),
    (
        presets.TREE_MODELS["hist_boosting"],
        (100, 10, 0.1, 1, 1, 0, 1, 1, "none", 1, False, 255, 42),
    ),
    (
        presets.TREE_MODELS["symmetric_boosting"],
        (400, 6, 0.05, 1, 1, 0, 0, 3, "none", 1, True, 32, 42),
    ),
]
# Trees, max depth, min rows to split, min rows per leaf, weighting, bootstrap, bins, max rows and seed.
FORESTS = [
    (presets.BASELINES["forest"]["plain"], (400, 0, 2, 1, "none", True, 32, None, 42)),
    (
        presets.BASELINES["forest"]["weighted"],
        (400, 0, 2, 1, "0.3/0.7", True, 32, None, 42),
    ),
    (
        presets.TREE_MODELS["random_forest"],
        (300, 12, 2, 1, "balanced", True, 32, None, 42),
    ),
    (
        presets.TREE_MODELS["extra_trees"],
        (300, 0, 2, 1, "balanced", False, 32, None, 42),
    ),
]
LOGISTICS = [
    (presets.BASELINES["logistic"]["plain"], (1, "none", 3_000)),
    (presets.BASELINES["logistic"]["weighted"], (1, "0.3/0.7", 3_000)),
]
PREDICTION_COLUMNS = ["transaction_id", "is_fraud", "split", "fraud_proba"]


def test_presets_have_expected_hyperparameters():
    for estimator, expected_params in BOOSTERS + FORESTS + LOGISTICS:
        assert tuple(asdict(estimator).values()) == expected_params
    assert (
        presets.TREE_MODELS["boosted_trees"] == presets.TUNED
        and len(presets.TREE_MODELS) == 5
    )
