"""Tests for gradient-boosted trees: correctness against reference calculations and quality on held-out payments."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from tests import brute_force
from tests.compare import collect_rows
from tests.conftest import setting
from tests.samples import training_data
from tillwatch.jobs.reports import as_scores, held_out
from tillwatch.jobs.research import prepare_research_data
from tillwatch.models import boosting, gradients, growth
from tillwatch.models.bins import Bins, Block
from tillwatch.models.boosting import Boosting, fit_boosters, score_boosters
from tillwatch.models.data import FeatureLayout, ModelData
from tillwatch.operators.metrics import evaluate
from tillwatch.sources.tables import read_table

LAYOUT = FeatureLayout(("size", "gappy", "noise"), (("kind_a", "kind_b", "kind_c"),))
RNG = np.random.default_rng(0)
INPUTS = np.hstack(
    [RNG.normal(size=(1_500, 3)).round(2), np.eye(4)[RNG.integers(0, 4, 1_500), :3]]
)
INPUTS[RNG.random(1_500) < 0.2, 1] = np.nan
LOG_ODDS = 2 * INPUTS[:, 0] + 2 * ~(INPUTS[:, 1] < 1) + 2 * INPUTS[:, 4] - 3
LABELS = (RNG.random(1_500) < 1 / (1 + np.exp(-LOG_ODDS))).astype(int)


@pytest.fixture(scope="module")
def data(spark) -> ModelData:
    features = np.column_stack([INPUTS[:, :3], INPUTS[:, 3:] @ [1, 2, 3]])
    return training_data(spark, LAYOUT, features, LABELS)


def gradients_and_hessians(
    ensemble, num_trees: int, fraud_weight: float
) -> tuple[np.ndarray, np.ndarray]:
    probability = 1 / (
        1 + np.exp(-replace(ensemble, trees=ensemble.trees[:num_trees]).margins(INPUTS))
    )
    weight = np.where(LABELS, fraud_weight, 1)
    return weight * (probability - LABELS), weight * probability * (1 - probability)


def members(tree) -> dict[int, tuple[int, np.ndarray]]:
    """Map each node ID to its depth and a boolean mask of the rows routed to it."""
    by_node = {0: (0, np.ones(len(INPUTS), bool))}
    for node_id, node in enumerate(tree):
        if node.feature:
            (depth, mask), values = (
                by_node[node_id],
                INPUTS[:, LAYOUT.names.index(node.feature)],
            )
            yes_mask = np.where(
                np.isnan(values),
                node.missing_child == node.yes_child,
                values < node.split_value,
            )
            by_node |= {
                node.yes_child: (depth + 1, mask & yes_mask),
                node.no_child: (depth + 1, mask & ~yes_mask),
            }
    return by_node


def candidate_split_masks(data: ModelData, max_bins: int) -> list[np.ndarray]:
    """Return a row mask for one side of each candidate split allowed by the bins."""
    return [INPUTS[:, col_index] == 1 for col_index in (3, 4, 5)] + [
        mask
        for values, edges in zip(INPUTS.T, Bins.fit(data, max_bins).edges)
        for edge in edges
        for mask in (values < edge, values >= edge)
    ]


def test_leaf_values_are_newton_steps_given_previous_trees(data):
    settings = Boosting(
        30,
        max_depth=4,
        learning_rate=0.3,
        min_child_weight=5,
        l2_penalty=2,
        fraud_weight=3,
    )
    ensemble = settings.fit(data)
    assert len(ensemble.trees) == 30
    for tree_index, tree in enumerate(ensemble.trees):
        gradient, hessian = gradients_and_hessians(ensemble, tree_index, fraud_weight=3)
        for node_id, (depth, mask) in members(tree).items():
            node, cover = tree[node_id], hessian[mask].sum()
            assert (
                depth <= 4
                and cover > 3
                and node.cover == pytest.approx(cover, rel=1e-4)
            )
            if node.feature is None:
                assert node.leaf_value == pytest.approx(
                    -0.3 * gradient[mask].sum() / (cover + 2), abs=1e-4
                )


@pytest.mark.parametrize("max_bins", [32, 255])
def test_first_tree_selects_best_split_at_every_node(data, max_bins):
    ensemble = Boosting(
        1, max_depth=3, min_split_gain=4, min_child_weight=2, max_bins=max_bins
    ).fit(data)
    (gradient, hessian), splits = gradients_and_hessians(
        ensemble, 0, fraud_weight=1
    ), candidate_split_masks(data, max_bins)

    def score_node(mask: np.ndarray) -> float:
        cover = hessian[mask].sum()
        return gradient[mask].sum() ** 2 / (cover + 1) if cover >= 2 else -np.inf

    for node_id, (depth, mask) in members(ensemble.trees[0]).items():
        best_gain = max(
            score_node(mask & split) + score_node(mask & ~split) for split in splits
        ) - score_node(mask)
        expected = (
            pytest.approx(best_gain, rel=1e-4) if depth < 3 and best_gain > 4 else None
        )
        assert ensemble.trees[0][node_id].gain == expected


@pytest.mark.parametrize("depth", [3, 8])
def test_early_split_loss_is_within_tolerance_of_level_wise_growth(data, depth):
    is_train = np.arange(len(LABELS)) < 900
    train_data = replace(data, rows=data.rows.filter("transaction_id < 900"))
    settings = Boosting(50, depth, min_child_weight=3)
    reference = brute_force.boosted_margins(
        np.array(candidate_split_masks(train_data, settings.max_bins)),
        LABELS,
        is_train,
        settings,
    )

    def compute_held_out_loss(margins: np.ndarray) -> float:
        return np.logaddexp(0, np.where(LABELS, -margins, margins))[~is_train].mean()

    assert compute_held_out_loss(
        settings.fit(train_data).margins(INPUTS)
    ) < 1.03 * compute_held_out_loss(reference)


def test_bins_are_fitted_on_all_rows(spark):
    features_expr = "array(if(id = 77777, NULL, double(id))) AS coded"
    df = spark.range(126_000).selectExpr(
        "id AS transaction_id", "0 AS is_fraud", "'train' AS split", features_expr
    )
    bins = Bins.fit(ModelData(df, FeatureLayout(("number",))), max_bins=255)
    assert bins.has_gaps == [True]
    np.testing.assert_allclose(bins.edges[0], np.linspace(0, 125_999, 126), atol=1)


def test_symmetric_trees_use_one_split_condition_per_level(data):
    for tree in (
        Boosting(5, max_depth=4, min_child_weight=0, symmetric=True).fit(data).trees
    ):
        splits = {
            (depth, tree[node_id].test)
            for node_id, (depth, _) in members(tree).items()
            if tree[node_id].feature
        }
        assert sorted(depth for depth, _ in splits) == [0, 1, 2, 3]


def test_sampling_limits_rows_and_columns(data):
    ensemble = Boosting(8, max_depth=4, row_sample=0.5, column_sample=0.34).fit(data)
    features_by_tree = [
        frozenset(node.feature for node in tree if node.feature)
        for tree in ensemble.trees
    ]
    assert max(map(len, features_by_tree)) == 2 and len(set(features_by_tree)) > 3
    for tree_index, tree in enumerate(ensemble.trees):
        assert tree[0].cover / gradients_and_hessians(ensemble, tree_index, 1)[
            1
        ].sum() == pytest.approx(0.5, abs=0.06)


def test_batch_training_matches_individual_training(data, monkeypatch):
    monkeypatch.setattr(boosting, "MODELS_PER_JOB", 1)
    candidates = [
        Boosting(6, 3, row_sample=0.8),
        Boosting(3, 3, row_sample=0.8),
        Boosting(4, 2, max_bins=8),
    ]
    candidates.append(Boosting(5, 2, weighting="ratio"))
    batch_scores = np.array(
        collect_rows(
            score_boosters(data.rows.coalesce(1), fit_boosters(data, candidates))
        )
    )
    repartitioned_data = replace(data, rows=data.rows.repartition(5))
    for model_index, settings in enumerate(candidates):
        expected = 1 / (1 + np.exp(-settings.fit(repartitioned_data).margins(INPUTS)))
        np.testing.assert_allclose(
            batch_scores[batch_scores[:, 0] == model_index, 2], expected, atol=1e-6
        )


def test_multiple_blocks_and_merge_stages_produce_same_model(spark, data, monkeypatch):
    settings = Boosting(6, max_depth=2, row_sample=0.8)
    expected = settings.fit(data).margins(INPUTS)
    monkeypatch.setattr("tillwatch.models.data.MAX_PARTITION_ROWS", 100)
    monkeypatch.setattr("tillwatch.runtime.MAX_MERGED_SUMS", 3)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 33):
        np.testing.assert_allclose(
            settings.fit(data).margins(INPUTS), expected, atol=1e-5
        )


def test_cache_eviction_does_not_change_model(spark, data, monkeypatch):
    monkeypatch.setattr(boosting, "MAX_PASSES_PER_UPDATE", 4)
    monkeypatch.setattr(boosting, "UPDATES_PER_CHECKPOINT", 2)
    settings = Boosting(18, 2, row_sample=0.7)
    original_advance = growth.BoostingState.advance
    expected = settings.fit(data)

    def evict_cache_and_advance(state, *args):
        if len(state.finished) in (5, 16):
            for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                rdd.unpersist(True)
        original_advance(state, *args)

    monkeypatch.setattr(growth.BoostingState, "advance", evict_cache_and_advance)
    assert settings.fit(data) == expected
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_single_class_produces_constant_model_and_empty_input_raises(data):
    ensemble = Boosting(2, weighting="ratio").fit(
        replace(data, rows=data.rows.filter("is_fraud = 0"))
    )
    assert np.ptp(ensemble.margins(INPUTS)) == 0 and ensemble.base_margin < -10
    with pytest.raises(ValueError, match="no labelled rows"):
        Boosting(2).fit(replace(data, rows=data.rows.limit(0)))


def test_held_out_auc_on_payment_history(spark, medium_tables):
    research_data = prepare_research_data(read_table(spark, medium_tables, "payments"))
    ensemble = Boosting(60, max_depth=4, learning_rate=0.15, weighting="ratio").fit(
        research_data
    )
    metrics = evaluate(as_scores(held_out(research_data.predict(ensemble)))).first()
    assert metrics.roc_auc > 0.95 and metrics.pr_auc > 0.55


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_large_block_histograms_are_exact_without_upcasting_bin_codes():
    rng = np.random.default_rng(1)
    num_rows = 200_000
    bin_counts = [255, 32, 8, *[3, 4] * 14]
    codes = np.uint8([rng.integers(0, n, num_rows) for n in bin_counts])
    offsets = np.cumsum([0, *bin_counts])
    block = Block(
        codes, rng.random(num_rows) < 0.1, np.arange(num_rows, dtype=np.uint32)
    )
    request = gradients.Request(
        0, 1.0, 1, num_rows, [], [([(0, (1, 3, 9))], [0, 1]), ([], [0])]
    )
    sums, peak_bytes = measure_peak_memory(
        lambda: gradients.sum_gradients((block, {}), [request], offsets)
    )
    split_mask = (codes[1] >= 3) & (codes[1] <= 9)
    for histogram, rows in zip(
        sums.histograms, [~split_mask, split_mask, slice(None)], strict=True
    ):
        for actual, values in [
            (histogram.real, 0.5 - block.is_fraud),
            (histogram.imag, np.full(num_rows, 0.25)),
        ]:
            expected = [
                np.bincount(column[rows], values[rows], n)
                for column, n in zip(codes, bin_counts)
            ]
            np.testing.assert_array_equal(actual, np.concatenate(expected))
    assert peak_bytes < 2 * codes.nbytes


def test_deep_tree_split_search_uses_bounded_memory():
    feature_names = tuple(f"number_{i}" for i in range(12))
    search = growth.SplitSearch(
        Bins(FeatureLayout(feature_names), [np.arange(250.0)] * 12, [False] * 12)
    )
    histograms = np.complex64(
        np.random.default_rng(1).normal(size=(512, search.offsets[-1])) + 1j
    )
    frontier = growth.Frontier(
        Boosting(max_depth=10), np.ones(len(search.tests), bool), 512
    )
    splits, peak_bytes = measure_peak_memory(
        lambda: search.choose([frontier], histograms)
    )
    assert splits == [
        search.choose([frontier._replace(leaves=1)], histogram[None])[0]
        for histogram in histograms
    ]
    assert peak_bytes < histograms.nbytes


def test_executor_side_split_selection_produces_same_model(data, monkeypatch):
    settings = Boosting(4, max_depth=3, column_sample=0.7)
    expected = settings.fit(data)
    monkeypatch.setattr("tillwatch.runtime.MAX_COLLECTED_BYTES", 0)
    assert settings.fit(data) == expected


def test_large_blocks_limit_trees_reevaluated_per_pass(data, monkeypatch):
    settings = Boosting(9, max_depth=1)
    original_request = growth.BoostingState.request
    backlogs = []
    expected = settings.fit(data).margins(INPUTS)
    monkeypatch.setattr(boosting, "LARGE_BLOCK_ROWS", 100)
    monkeypatch.setattr(
        growth.BoostingState,
        "request",
        lambda state: backlogs.append(len(state.unapplied)) or original_request(state),
    )
    np.testing.assert_allclose(settings.fit(data).margins(INPUTS), expected, atol=1e-5)
    assert max(backlogs) < boosting.MIN_PASSES_PER_UPDATE


def test_models_train_in_batches_even_when_blocks_saturate_all_cores(data, monkeypatch):
    candidates = [Boosting(2, 2, fraud_weight=weight) for weight in (1, 2, 3, 4)]
    batch_sizes = []
    monkeypatch.setattr("tillwatch.models.bins.MIN_PARTITION_ROWS", 1)
    expected = [booster.as_ensemble() for booster in fit_boosters(data, candidates)]

    def spy_grow(models, make_pass):
        batch_sizes.append(len(models))
        growth.grow(models, make_pass)

    monkeypatch.setattr(boosting, "MODELS_PER_JOB", 2)
    monkeypatch.setattr(boosting, "grow", spy_grow)
    assert [
        booster.as_ensemble() for booster in fit_boosters(data, candidates)
    ] == expected
    assert max(batch_sizes) == 2
