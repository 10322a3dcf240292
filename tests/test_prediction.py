"""Test that predictions from index-encoded rows match those from one-hot encoded inputs."""

from dataclasses import replace

import numpy as np

from tests.compare import collect_rows
from tests.samples import random_ensemble, training_data
from tillwatch.models.data import FeatureLayout
from tillwatch.models.ensemble import Node


def test_encoded_rows_are_scored_without_one_hot_expansion_in_plan(spark, capsys):
    rng = np.random.default_rng(0)
    model = random_ensemble("ab", trees=6, depth=3)
    encoded_features = np.column_stack(
        [rng.choice([0, 1, 2, 3, np.nan], (60, 2)), rng.integers(0, 3, 60)]
    )
    data = training_data(
        spark,
        FeatureLayout(("a", "b"), (("kind_x", "kind_y"),)),
        encoded_features,
        np.zeros(60),
    )
    categorical_tree = [
        Node("kind_y", 0.5, 1, 2, 1),
        Node(leaf_value=-1.0),
        Node(leaf_value=2.0),
    ]
    model = replace(
        model, feature_columns=data.layout.names, trees=[*model.trees, categorical_tree]
    )
    predictions_df = data.predict(model)
    assert collect_rows(predictions_df) == collect_rows(
        model.score(data.aligned.rows).select(predictions_df.columns)
    )
    predictions_df.explain(True)
    assert "zip_with" not in capsys.readouterr().out
