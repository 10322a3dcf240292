"""Random forests (Breiman, 2001) trained with one Spark aggregation per level for each batch of trees.

The rows stay partitioned. Tasks build histograms per node and bin, Spark groups them by node, and downstream
tasks select splits by Gini impurity. Every random draw is a hash of the tree and the node path, so a forest with
fewer trees, a lower depth or a larger ``min_split`` is an exact sub-forest of the full one and needs no separate fit.
Forests that differ in class weights or ``min_leaf`` are trained together and share nodes until their splits diverge.

MLlib's forest supports neither this nesting nor ``min_split``, and holds all trees on the driver at once.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.batches import take_unchecked, to_list_array, to_matrix
from tillwatch.functions.draws import DEFAULT_SEED
from tillwatch.models.bins import Bins, binned_blocks
from tillwatch.models.data import ENCODED_COL, ModelData
from tillwatch.models.ensemble import PROBABILITY_COL
from tillwatch.models.seating import Menu, Seating, Tally, Tests, scramble
from tillwatch.operators.splits import stratified_split
from tillwatch.runtime import (
    SpilledObject,
    available_cores,
    run_in_parallel,
    share,
    tree_sum,
)
from tillwatch.sources.scratch import RollingCheckpoint

# Approximate size (rows x trees) of a tree batch for training and scoring.
GROVE_ROWS = 20_000_000
MAX_TREE_BATCH_NODES = 10_000_000
# Where jointly trained forests diverge, a row needs a separate node assignment for each forest.
MAX_CONCURRENT_FORESTS = 6
# Approximate number of histogram cells per split search batch.
TALLY_CELLS = 1 << 16
TRAVERSAL_BATCH_SIZE = 1 << 18
# Traversals that have reached a leaf are removed from the active set at this step interval.
TRAVERSAL_STEPS_PER_ROUND = 6


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters. Each split considers sqrt(number of features) features.

    ``max_depth=0`` means unlimited depth. Splitting a node requires ``min_split`` rows, and a leaf needs ``min_leaf``.
    Without ``bootstrap`` every tree uses all rows, as in extremely randomised trees; split thresholds are quantiles.
    Unlimited trees grow with the dataset. Set ``max_rows`` (off by default) to fit on a stratified sample of that size.
    """

    trees: int = 400
    max_depth: int = 0
    min_split: int = 2
    min_leaf: int = 1
    weighting: str = "none"
    bootstrap: bool = True
    max_bins: int = 32
    max_rows: int | None = None
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if min(self.trees, self.min_leaf) < 1 or self.max_bins < 8:
            raise ValueError(
                "a forest needs at least one tree, one row per leaf and eight bins"
            )

    def fit(self, data: ModelData) -> "FittedForest":
        """Fit the forest on the training rows."""
        [forest] = fit_forests(data, [self])
        return forest

    def stops(self, depth: int, counts: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes in a level that meet a stopping criterion, given their class counts."""
        return (counts.sum(axis=1) < self.min_split) | (0 < self.max_depth <= depth)


class Level(NamedTuple):
    """Class counts and split candidate indices (-1 for leaves) of the nodes at one depth of a tree batch.

    The next level lists the left children (rows matching the split condition) in order, then the right children.
    """

    counts: np.ndarray
    splits: np.ndarray

    def narrowed(self) -> "Level":
        """Return a copy downcast to the smallest integer types that fit its values."""
        counts = self.counts.astype(np.min_scalar_type(self.counts.max(initial=0)))
        return Level(
            counts,
            self.splits.astype(np.min_scalar_type(-1 - self.splits.max(initial=0))),
        )


class TreeBatch(NamedTuple):
    """A batch of consecutive trees from one forest."""

    numbers: range
    tests: Tests
    class_weights: tuple[float, float]
    levels: list[Level]

    def scorer(self, members: Sequence[Forest]) -> Callable[[np.ndarray], np.ndarray]:
        """Build a function that maps bin codes to these trees' probability contribution per row and member."""
        splits = np.concatenate([level.splits for level in self.levels])
        (column, low, high), (children, values) = self.tests.take(splits), self._unfold(
            members
        )
        num_trees = len(self.numbers)
        is_split = splits >= 0
        span = high - low
        children = np.where(
            is_split[:, None], children, np.arange(len(splits))[:, None]
        ).ravel()

        def find_leaves(roots: np.ndarray, rows: np.ndarray) -> np.ndarray:
            leaf_ids = np.repeat(roots, len(rows))
            codes = rows.ravel()
            active, nodes = np.arange(len(leaf_ids)), leaf_ids
            offsets = np.tile(np.arange(len(rows)) * rows.shape[1], len(roots))
            while len(pending := np.flatnonzero(take_unchecked(is_split, nodes))):
                active = take_unchecked(active, pending)
                nodes = take_unchecked(nodes, pending)
                offsets = take_unchecked(offsets, pending)
                for _ in range(TRAVERSAL_STEPS_PER_ROUND):
                    code = take_unchecked(
                        codes, offsets + take_unchecked(column, nodes)
                    )
                    nodes += nodes + (
                        code - take_unchecked(low, nodes) > take_unchecked(span, nodes)
                    )
                    nodes = take_unchecked(children, nodes)
                leaf_ids[active] = nodes
            return leaf_ids

        def score_batch(codes: np.ndarray) -> np.ndarray:
            rows = np.ascontiguousarray(codes.T)
            totals = np.zeros((codes.shape[1], len(members)))
            for roots in np.array_split(
                np.arange(num_trees),
                min(num_trees, 1 + num_trees * len(rows) // TRAVERSAL_BATCH_SIZE),
            ):
                totals += (
                    take_unchecked(values, find_leaves(roots, rows))
                    .reshape(len(roots), *totals.shape)
                    .sum(axis=0)
                )
            return totals

        return score_batch

    def _unfold(self, members: Sequence[Forest]) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's child indices and per-member values, inherited from the node where the member stops."""
        tree_weights = np.array(
            [
                [(tree < member.trees) / member.trees for member in members]
                for tree in self.numbers
            ]
        )
        children = []
        values = []
        inherited = np.full(tree_weights.shape, np.nan)
        end = 0
        for depth, (counts, splits) in enumerate(self.levels):
            weighted, is_split, end = (
                counts * self.class_weights,
                splits >= 0,
                end + len(splits),
            )
            node_proba = weighted[:, 1:] / np.maximum(
                weighted.sum(axis=1, keepdims=True), np.finfo(float).tiny
            )
            values.append(
                np.where(np.isnan(inherited), node_proba * tree_weights, inherited)
            )
            children.append(
                end + np.cumsum(is_split)[:, None] - 1 + [0, is_split.sum()]
            )
            is_terminal = np.column_stack(
                [member.stops(depth, counts) for member in members]
            )
            inherited, tree_weights = (
                np.tile(array[is_split], (2, 1))
                for array in (np.where(is_terminal, values[-1], np.nan), tree_weights)
            )
        return np.concatenate(children), np.concatenate(values)


@dataclass(frozen=True)
class FittedForest:
    """A fitted forest's tree batches, its sub-forests (``members``), and the impurity reduction per feature."""

    bins: Bins
    groves: Sequence[SpilledObject]
    members: Sequence[Forest]
    gains: np.ndarray

    def score(self, rows: DataFrame, keep: Sequence[str] = ("*",)) -> DataFrame:
        """Score encoded rows, returning the ``keep`` columns and the first member's ``fraud_proba``."""
        return (
            self.score_members(rows, keep)
            .withColumn(PROBABILITY_COL, F.col("scores")[0])
            .drop("scores")
        )

    def score_members(self, rows: DataFrame, keep: Sequence[str] = ("*",)) -> DataFrame:
        """Add a ``scores`` array with each member's probability.

        Scores are accumulated one tree batch at a time, so a task never holds more than one batch.
        The ``keep`` columns are rewritten for every batch, so list only the ones you need.
        """
        initial_scores = F.array_repeat(F.lit(0.0), len(self.members))
        checkpoint = RollingCheckpoint()
        rows = rows.select(*keep, _packed_codes(self.bins).alias("_codes")).withColumn(
            "scores", initial_scores
        )
        for tree_batch in self.groves:
            broadcast_trees = share(rows.sparkSession, tree_batch.value)
            rows = checkpoint.materialize(
                rows.withColumn(
                    "scores",
                    _add_forest_scores(broadcast_trees, self.bins, self.members),
                )
            )
            broadcast_trees.destroy()
        return rows.drop("_codes")

    def importances(self) -> list[tuple[str, float]]:
        """Return each feature's fraction of the total impurity reduction."""
        return list(
            zip(self.bins.layout.names, (self.gains / (self.gains.sum() or 1)).tolist())
        )


def fit_forests(data: ModelData, candidates: Sequence[Forest]) -> list[FittedForest]:
    """Fit the fewest forests that cover all candidates, which must have the same ``max_bins`` and ``max_rows``."""
    spark = data.rows.sparkSession
    candidate_groups = defaultdict(list)
    for settings in candidates:
        candidate_groups[replace(settings, trees=1, max_depth=0, min_split=2)].append(
            settings
        )
    [(max_bins, max_rows)] = {
        (settings.max_bins, settings.max_rows) for settings in candidates
    }
    if max_rows and max_rows < data.counts.total:
        data = replace(
            data, rows=stratified_split(data.train, 1 - max_rows / data.counts.total)
        )
    bins = Bins.fit(data, max_bins)
    menu = Menu(bins)
    batch_size = math.ceil(GROVE_ROWS / data.counts.total)

    def fit_batch(forests: Sequence[Forest]) -> dict[Forest, FittedForest]:
        weights = [data.counts.weights(settings.weighting) for settings in forests]
        all_tree_ids = range(forests[0].trees)
        tree_batches = [[] for _ in forests]
        gains = np.zeros((len(forests), menu.inputs))
        for tree_ids in (
            all_tree_ids[start : start + batch_size]
            for start in all_tree_ids[::batch_size]
        ):
            levels = [[] for _ in forests]
            for forest_id, level, level_gains in _grow_trees(
                blocks, menu, forests, tree_ids, weights
            ):
                levels[forest_id].append(level.narrowed())
                gains[forest_id] += level_gains
                if (
                    sum(len(level.splits) for level in levels[forest_id])
                    > MAX_TREE_BATCH_NODES
                ):
                    raise ValueError(
                        "the trees outgrow memory; set max_depth, min_leaf or max_rows"
                    )
            for forest_id, spilled_batches in enumerate(tree_batches):
                spilled_batches.append(
                    SpilledObject(
                        spark,
                        TreeBatch(
                            tree_ids, menu.tests, weights[forest_id], levels[forest_id]
                        ),
                    )
                )
        return {
            settings: FittedForest(bins, tree_batches[i], members[settings], gains[i])
            for i, settings in enumerate(forests)
        }

    members = {_covering_forest(group): group for group in candidate_groups.values()}
    compatible_forests = defaultdict(list)
    for covering in members:
        compatible_forests[covering.trees, covering.bootstrap, covering.seed].append(
            covering
        )
    batches = [
        batch
        for forests in compatible_forests.values()
        for batch in batched(forests, MAX_CONCURRENT_FORESTS)
    ]
    with binned_blocks(data, bins) as blocks:
        results = run_in_parallel(
            spark,
            fit_batch,
            batches,
            1 + available_cores(spark) // blocks.getNumPartitions(),
        )
    fitted = {
        covering: forest for batch in results for covering, forest in batch.items()
    }
    return [fitted[covering] for covering in members]


def _covering_forest(members: Sequence[Forest]) -> Forest:
    """Return the smallest forest that contains every member as a sub-forest."""
    depths = [member.max_depth for member in members]
    num_trees = max(member.trees for member in members)
    min_split = min(member.min_split for member in members)
    return replace(
        members[0],
        trees=num_trees,
        max_depth=all(depths) * max(depths),
        min_split=min_split,
    )


def _grow_trees(
    blocks: RDD,
    menu: Menu,
    forests: Sequence[Forest],
    tree_ids: range,
    weights: Sequence[tuple[float, float]],
) -> Iterator[tuple[int, Level, np.ndarray]]:
    """Grow the given trees level by level, yielding (forest index, level, impurity reduction per feature).

    The forests use the same samples, so row assignments and counts are computed once for a node that several
    reach by the same splits. ``has_node`` and ``is_open`` are masks of shape (forests, nodes).
    """
    keys = scramble(scramble(np.array(tree_ids, np.uint64), forests[0].seed), 0)
    assignment_rdds = [
        blocks.map(partial(Seating.at_roots, keys=keys, bootstrap=forests[0].bootstrap))
    ]
    counts = tree_sum(
        assignment_rdds[-1].persist(StorageLevel.MEMORY_AND_DISK),
        Seating.class_counts,
        keys.nbytes,
    )
    has_node = is_open = np.ones((len(forests), len(keys)), bool)
    rules = [
        (class_weights, settings.min_leaf)
        for class_weights, settings in zip(weights, forests)
    ]
    try:
        while len(open_nodes := np.flatnonzero(is_open.any(axis=0))):
            forest_ids, nodes, candidates, left_counts, gains = _split_level(
                assignment_rdds[-1],
                menu,
                keys[open_nodes],
                counts[open_nodes],
                is_open[:, open_nodes],
                rules,
            )
            for forest_id in np.flatnonzero(has_node.any(axis=1)):
                splits, in_forest = (
                    np.full(len(keys), -1, np.int32),
                    forest_ids == forest_id,
                )
                splits[open_nodes[nodes[in_forest]]] = candidates[in_forest]
                feature_gains = np.bincount(
                    menu.places[candidates[in_forest]], gains[in_forest], menu.inputs
                )
                yield forest_id, Level(
                    counts[has_node[forest_id]], splits[has_node[forest_id]]
                ), feature_gains

            _, unique_idx, inverse_idx = np.unique(
                nodes * len(menu.places) + candidates,
                return_index=True,
                return_inverse=True,
            )
            nodes, conditions, left_counts = (
                nodes[unique_idx],
                menu.tests.take(candidates[unique_idx]),
                left_counts[unique_idx],
            )
            keys = np.concatenate(
                [scramble(keys[open_nodes[nodes]], side) for side in (1, 2)]
            )
            counts = np.concatenate(
                [left_counts, counts[open_nodes[nodes]] - left_counts]
            )
            has_node = np.zeros((len(forests), len(keys)), bool)
            has_node[forest_ids, inverse_idx] = has_node[
                forest_ids, inverse_idx + len(nodes)
            ] = True
            row_counts = counts.sum(axis=1)
            can_split = [
                (row_counts >= 2 * settings.min_leaf)
                & ~settings.stops(len(assignment_rdds), counts)
                for settings in forests
            ]
            is_open = has_node & counts.all(axis=1) & np.array(can_split)
            for stale_rdd in assignment_rdds[-2:-1]:
                stale_rdd.unpersist()
            splits_per_node = np.bincount(nodes, minlength=len(open_nodes)).astype(
                np.min_scalar_type(len(forests))
            )
            stays_open = is_open.any(axis=0).reshape(2, len(nodes))
            descend = partial(
                Seating.descend,
                splits=splits_per_node,
                tests=conditions,
                stays_open=stays_open,
            )
            assignment_rdds.append(
                assignment_rdds[-1].map(descend).persist(StorageLevel.MEMORY_AND_DISK)
            )
        for forest_id in np.flatnonzero(has_node.any(axis=1)):
            leaf_counts = counts[has_node[forest_id]]
            yield forest_id, Level(
                leaf_counts, np.full(len(leaf_counts), -1, np.int32)
            ), np.zeros(menu.inputs)
    finally:
        for rdd in assignment_rdds[-3:]:
            rdd.unpersist()


def _split_level(
    seatings: RDD,
    menu: Menu,
    keys: np.ndarray,
    counts: np.ndarray,
    is_open: np.ndarray,
    rules: Sequence[tuple],
) -> Sequence[np.ndarray]:
    """Find the best split for each (forest, open node) pair that can be split.

    Returns parallel arrays of forest indices, node indices, split candidates, left-child class counts and gains.
    ``rules`` holds each forest's class weights and ``min_leaf``. For wide levels, histograms are shuffled
    by node so that only the selected splits are collected to the driver.
    """
    batch_size = max(TALLY_CELLS // menu.cells_per_node, 1)

    def select_splits(start: int, histogram: np.ndarray) -> list[np.ndarray]:
        batch = slice(start, start + batch_size)
        results = []
        nodes, candidates, left_counts = menu.offer(keys[batch], histogram)
        for forest_id, rule in enumerate(rules):
            eligible = np.flatnonzero(take_unchecked(is_open[forest_id, batch], nodes))
            best, gains = _best_splits(
                take_unchecked(nodes, eligible),
                take_unchecked(left_counts, eligible),
                counts[batch],
                *rule,
            )
            best, forest_ids = eligible[best], np.full(len(best), forest_id, np.int16)
            results.append(
                (
                    forest_ids,
                    start + nodes[best],
                    candidates[best],
                    left_counts[best],
                    gains,
                )
            )
        return [np.concatenate(field) for field in zip(*results)]

    def select_batch_splits(
        batch: tuple[int, Iterable[Tally]],
    ) -> tuple[int, list[np.ndarray]]:
        batch_id, histograms = batch
        return batch_id, select_splits(batch_id * batch_size, Tally.total(histograms))

    if len(keys) <= batch_size:
        size_bytes = len(keys) * menu.cells_per_node * counts.itemsize
        return select_splits(
            0,
            tree_sum(
                seatings, partial(Seating.code_counts, menu=menu, keys=keys), size_bytes
            ),
        )
    num_batches = math.ceil(len(keys) / batch_size)
    histograms_rdd = seatings.flatMap(
        partial(Seating.tallies, menu=menu, keys=keys, step=batch_size)
    )
    grouped_rdd = histograms_rdd.groupByKey(
        min(num_batches, seatings.getNumPartitions())
    )
    splits_rdd = grouped_rdd.map(select_batch_splits)
    splits_by_batch = splits_rdd.collectAsMap()
    splits_rdd.cleanShuffleDependencies()
    return [
        np.concatenate(field)
        for field in zip(
            *(splits_by_batch[batch_id] for batch_id in range(num_batches))
        )
    ]


def _best_splits(
    node: np.ndarray,
    admitted: np.ndarray,
    counts: np.ndarray,
    weights: tuple[float, float],
    min_leaf: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best candidate's index and gain for each node with a valid split that reduces impurity."""

    def gini_impurity(legit: np.ndarray, fraud: np.ndarray) -> np.ndarray:
        total_weight = np.maximum(
            legit * weights[0] + fraud * weights[1], np.finfo(float).tiny
        )
        return np.where(
            legit + fraud >= min_leaf,
            2 * math.prod(weights) * legit * fraud / total_weight,
            np.nan,
        )

    parent_impurity = gini_impurity(*counts.T)
    gains = (
        parent_impurity[node]
        - gini_impurity(*admitted.T)
        - gini_impurity(*(counts.take(node, 0) - admitted).T)
    )
    # Gains below this tolerance are floating-point error.
    max_gains = np.maximum(parent_impurity * 1e-12, np.finfo(float).tiny)
    np.fmax.at(max_gains, node, gains)
    max_indices = np.flatnonzero(gains == max_gains[node])
    best = max_indices[np.diff(node[max_indices], prepend=-1) > 0]
    return best, gains[best]


def _packed_codes(bins: Bins) -> Column:
    @F.arrow_udf("binary")
    def pack_codes(features: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in bins.encode(to_matrix(features)).T], pa.binary()
        )

    return pack_codes(ENCODED_COL)


def _add_forest_scores(
    broadcast_trees: Broadcast, bins: Bins, members: Sequence[Forest]
) -> Column:
    row_dtype = np.dtype((bins.code_type, (len(bins.offsets) - 1,)))

    @F.arrow_udf("array<double>")
    def accumulate_scores(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        score_batch = broadcast_trees.value.scorer(members)
        for packed, scores in batches:
            codes = np.frombuffer(
                b"".join(packed.to_numpy(zero_copy_only=False)), row_dtype
            )
            yield to_list_array(to_matrix(scores) + score_batch(codes.T))

    return accumulate_scores("_codes", "scores")
