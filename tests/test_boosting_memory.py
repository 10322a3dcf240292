"""Tests for driver memory usage during long training runs and large hyperparameter searches."""

import gc
import weakref

import numpy as np
import pytest

from tests.compare import collect_rows
from tests.samples import training_data
from tillwatch.models import boosting, growth, shelf
from tillwatch.models.boosting import Boosting, fit_boosters, score_boosters
from tillwatch.models.data import FeatureLayout, ModelData


@pytest.fixture(scope="module")
def data(spark) -> ModelData:
    features = np.random.default_rng(0).normal(size=(200, 2))
    return training_data(
        spark, FeatureLayout(("a", "b")), features, features.sum(axis=1) > 1
    )


def test_tree_batches_are_released_after_margin_update(data, monkeypatch):
    original_hand_over = growth.BoostingState.hand_over_trees
    tree_batches = []
    referrer_counts = []

    def spy_hand_over_trees(state):
        gc.collect()
        referrer_counts.append(
            sum(
                isinstance(referrer, dict)
                for referrer in gc.get_referrers(*tree_batches[:-1])
            )
        )
        tree_batches.append(original_hand_over(state))
        return tree_batches[-1]

    monkeypatch.setattr(boosting, "MIN_PASSES_PER_UPDATE", 1)
    monkeypatch.setattr(boosting, "MAX_PASSES_PER_UPDATE", 1)
    monkeypatch.setattr(boosting, "UPDATES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(growth.BoostingState, "hand_over_trees", spy_hand_over_trees)
    Boosting(7, max_depth=1).fit(data)
    assert referrer_counts == [0] * 7


def test_scores_in_batches_when_leaves_exceed_broadcast_limit(data, monkeypatch):
    boosters = fit_boosters(
        data, [Boosting(num_trees, max_depth=2) for num_trees in (1, 2, 3)]
    )
    expected = sorted(collect_rows(score_boosters(data.rows, boosters)))
    monkeypatch.setattr(boosting, "MAX_SCORED_LEAVES", 6)
    assert sorted(collect_rows(score_boosters(data.rows, boosters))) == expected


def test_spilling_finished_trees_frees_memory_and_produces_same_models(
    data, monkeypatch
):
    candidates = [Boosting(num_trees, max_depth=2) for num_trees in (4, 11)]
    in_memory = fit_boosters(data, candidates)
    original_append = shelf.Shelf.append
    tree_refs = []
    live_leaf_counts = []

    def spy_append(tree_store, tree):
        live_leaf_counts.append(
            sum(len(ref()) for ref in tree_refs if ref() is not None)
        )
        tree_refs.append(weakref.ref(tree))
        original_append(tree_store, tree)

    monkeypatch.setattr(shelf, "MAX_HELD_LEAVES", 10)
    monkeypatch.setattr(shelf.Shelf, "append", spy_append)
    spilled = fit_boosters(data, candidates)
    assert len(live_leaf_counts) == 11 and max(live_leaf_counts) < 10
    assert [booster.as_ensemble() for booster in spilled] == [
        booster.as_ensemble() for booster in in_memory
    ]
    assert sorted(collect_rows(score_boosters(data.rows, spilled))) == sorted(
        collect_rows(score_boosters(data.rows, in_memory))
    )
