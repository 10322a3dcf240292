"""Test random forests against a recursive reference tree, independent fits, and held-out payments."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from tests.compare import collect_rows
from tests.samples import training_data
from tillwatch.jobs.reports import as_scores, feature_importance
from tillwatch.models import forest
from tillwatch.models.data import FeatureLayout, ModelData
from tillwatch.models.forest import Forest, fit_forests
from tillwatch.operators.metrics import evaluate
from tillwatch.operators.splits import stratified_split
from tillwatch.sources.scratch import scratch_scope
from tillwatch.sources.tables import read_table

RNG = np.random.default_rng(0)
ENCODED_FEATURES = np.column_stack(
    [RNG.normal(size=(1_200, 2)).round(2), RNG.integers(0, 4, 1_200)]
)
LABELS = (
    RNG.random(1_200)
    < 1
    / (1 + np.exp(2 - 2 * ENCODED_FEATURES[:, 0] - 2 * (ENCODED_FEATURES[:, 2] == 2)))
).astype(int)


@pytest.fixture(scope="module")
def data(spark) -> ModelData:
    return training_data(
        spark,
        FeatureLayout(("size", "noise"), (("kind_a", "kind_b", "kind_c"),)),
        ENCODED_FEATURES,
        LABELS,
    )


def scores(model, data: ModelData) -> np.ndarray:
    """Return a score matrix with one row per payment and one column per member forest."""
    return np.array(
        [row[-1] for row in sorted(collect_rows(model.score_members(data.rows)))]
    )


def test_tree_splits_minimize_weighted_impurity(spark):
    single_feature_data = training_data(
        spark, FeatureLayout(("size",)), ENCODED_FEATURES[:, :1], LABELS
    )
    model = Forest(
        1, max_depth=4, min_leaf=20, weighting="0.3/0.7", bootstrap=False
    ).fit(single_feature_data)
    weights = np.where(LABELS, 0.7, 0.3)
    expected = np.zeros(len(LABELS))

    def weighted_impurity(mask: np.ndarray) -> float:
        fraud_rate = np.average(LABELS[mask], weights=weights[mask])
        return weights[mask].sum() * fraud_rate * (1 - fraud_rate)

    def grow_tree(mask: np.ndarray, remaining_depth: int) -> None:
        expected[mask] = np.average(LABELS[mask], weights=weights[mask])
        splits = [
            (
                mask & (ENCODED_FEATURES[:, 0] < edge),
                mask & (ENCODED_FEATURES[:, 0] >= edge),
            )
            for edge in model.bins.edges[0]
        ]
        valid_splits = [
            split
            for split in splits
            if remaining_depth and min(map(np.sum, split)) >= 20
        ]
        for child_mask in min(
            valid_splits,
            key=lambda split: sum(map(weighted_impurity, split)),
            default=(),
        ):
            grow_tree(child_mask, remaining_depth - 1)

    grow_tree(np.ones(len(LABELS), bool), 4)
    np.testing.assert_allclose(scores(model, single_feature_data)[:, 0], expected)


def test_subforests_match_independent_fits(data):
    full_config = Forest(trees=6, weighting="balanced")
    members = [
        full_config,
        replace(full_config, trees=2, max_depth=3),
        replace(full_config, min_split=40),
    ]
    [shared_model] = fit_forests(data, members)
    member_scores = scores(shared_model, data)
    for index, member in enumerate(members[1:], start=1):
        np.testing.assert_allclose(
            member_scores[:, index], scores(member.fit(data), data)[:, 0]
        )
        assert not np.allclose(member_scores[:, index], member_scores[:, 0])


def test_scores_are_unaffected_by_partitioning_tree_batching_and_cache_eviction(
    spark, data, monkeypatch
):
    config = Forest(trees=4, max_depth=4)
    original_best_splits = forest._best_splits
    expected = scores(config.fit(data), data)

    def evict_cache_and_split(*args):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return original_best_splits(*args)

    monkeypatch.setattr("tillwatch.models.data.MAX_PARTITION_ROWS", 200)
    monkeypatch.setattr(forest, "GROVE_ROWS", 2 * len(LABELS))
    monkeypatch.setattr(forest, "_best_splits", evict_cache_and_split)
    batched_model = config.fit(data)
    assert len(batched_model.groves) == 2
    np.testing.assert_allclose(scores(batched_model, data), expected)


def test_leaf_can_isolate_single_row_in_large_dataset(spark):
    columns = (
        "id AS transaction_id",
        "int(id = 499999) AS is_fraud",
        "'train' AS split",
        "array(double(id)) AS coded",
    )
    large_data = ModelData(
        spark.range(500_000).selectExpr(*columns), FeatureLayout(("number",))
    )
    flagged_df = large_data.predict(
        Forest(trees=1, bootstrap=False).fit(large_data)
    ).filter("fraud_proba > 0")
    assert collect_rows(flagged_df) == [(499_999, 1, "train", 1.0)]


def test_root_sizes_match_bootstrap_sample_or_max_rows(data):
    def get_root_sizes(**params) -> np.ndarray:
        return (
            Forest(trees=40, max_depth=1, **params)
            .fit(data)
            .groves[0]
            .value.levels[0]
            .counts.sum(axis=1)
        )

    bootstrap_sizes = get_root_sizes()
    assert (
        bootstrap_sizes.mean() == pytest.approx(1_200, rel=0.02)
        and bootstrap_sizes.std() > 20
    )
    assert set(get_root_sizes(bootstrap=False, max_rows=300)) == {300}


def test_holdout_auc_and_feature_importances_on_payment_history(spark, medium_tables):
    history = ModelData.baseline(
        stratified_split(read_table(spark, medium_tables, "payments"))
    )
    bagged_config = Forest(trees=20, max_depth=8, weighting="balanced")
    for model in fit_forests(
        history, [bagged_config, replace(bagged_config, bootstrap=False)]
    ):
        assert evaluate(as_scores(model.score(history.test))).first().roc_auc > 0.85
        importances = [
            row.importance_pct
            for row in feature_importance(spark, "forest", model).collect()
        ]
        assert importances == sorted(importances, reverse=True) and sum(
            importances
        ) == pytest.approx(100)


def test_splitting_wide_levels_on_executors_gives_same_scores(data, monkeypatch):
    config = Forest(trees=4, max_depth=5)
    original_best_splits = forest._best_splits
    node_counts = []
    expected = scores(config.fit(data), data)

    def spy_best_splits(node, candidate_features, counts, *limits):
        node_counts.append(len(counts))
        return original_best_splits(node, candidate_features, counts, *limits)

    monkeypatch.setattr(forest, "TALLY_CELLS", 300)
    monkeypatch.setattr(forest, "_best_splits", spy_best_splits)
    np.testing.assert_array_equal(scores(config.fit(data), data), expected)
    assert node_counts == [4]


def test_tree_batches_are_broadcast_one_at_a_time_during_scoring(data, monkeypatch):
    original_share, broadcasts = forest.share, []

    def spy_share(spark, value):
        assert not any(broadcast._jbroadcast.isValid() for broadcast in broadcasts)
        broadcasts.append(original_share(spark, value))
        return broadcasts[-1]

    monkeypatch.setattr(forest, "GROVE_ROWS", len(LABELS))
    monkeypatch.setattr(forest, "share", spy_share)
    model = Forest(trees=2, max_depth=1).fit(data)
    assert not broadcasts
    assert len(scores(model, data)) == len(LABELS) and len(broadcasts) == 2


def test_scoring_multiple_tree_batches_leaves_one_scratch_table_without_features(
    spark, data, monkeypatch
):
    monkeypatch.setattr(forest, "GROVE_ROWS", len(LABELS))
    model = Forest(trees=3, max_depth=1).fit(data)
    with scratch_scope(spark):
        scored_df = model.score_members(data.rows, keep=["transaction_id"])
        table_path = Path(urlparse(scored_df.inputFiles()[0]).path).parent
        assert list(table_path.parent.iterdir()) == [table_path]
        assert "coded" not in spark.read.parquet(str(table_path)).columns
        np.testing.assert_array_equal(
            [row[-1] for row in sorted(collect_rows(scored_df))], scores(model, data)
        )


def test_forests_with_different_weights_and_leaf_sizes_share_passes_and_match_independent_fits(
    data, monkeypatch
):
    base_config = Forest(trees=3, max_depth=5)
    original_split_level = forest._split_level
    level_widths = []
    candidates = [
        base_config,
        replace(base_config, min_leaf=30, max_depth=3),
        replace(base_config, weighting="balanced"),
    ]

    def spy_split_level(node_assignments, split_candidates, keys, *args):
        level_widths.append(len(keys))
        return original_split_level(node_assignments, split_candidates, keys, *args)

    monkeypatch.setattr(forest, "_split_level", spy_split_level)
    monkeypatch.setattr(forest, "TALLY_CELLS", 1_000)
    joint_models = fit_forests(data, candidates)
    assert (
        len(level_widths) == base_config.max_depth
        and level_widths[0] == base_config.trees
    )
    for model, config in zip(joint_models, candidates, strict=True):
        independent_model = config.fit(data)
        assert (
            model.members == [config]
            and model.importances() == independent_model.importances()
        )
        np.testing.assert_equal(
            model.groves[0].value.levels, independent_model.groves[0].value.levels
        )
