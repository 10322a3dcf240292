"""Boosting logic that runs between data passes: select splits from aggregated gradients."""

import math
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import islice
from typing import TYPE_CHECKING, NamedTuple

import numpy as np

from tillwatch.batches import slice_by_size
from tillwatch.models.bins import Bins
from tillwatch.models.gradients import Request, Split, Sums, ValuedTree
from tillwatch.models.shelf import Shelf
from tillwatch.operators.splits import ClassCounts

if TYPE_CHECKING:
    from tillwatch.models.boosting import Boosting

EPSILON = 1e-6
# Approximate number of histogram cells per split search batch.
CELLS_PER_SEARCH = 1 << 15
# A finished tree stores one record per leaf: the split that created it, its value and its cover (Hessian sum).
LEAF_RECORD = np.dtype(
    [
        ("parent", "i4"),
        ("candidate", "i4"),
        ("gain", "f8"),
        ("value", "f8"),
        ("cover", "f8"),
    ]
)

# A leaf's best split: candidate index, gain, and gradient sums of the unmatched and matched rows.
# Rows that match the split condition move to the new leaf.
BestSplit = tuple[int, float, complex, complex]


@dataclass
class GrowingTree:
    """A tree under construction. ``usable`` marks the split candidates on its sampled features."""

    settings: "Boosting"
    usable: np.ndarray
    depth: int = 0
    open_leaves: list[int] = field(default_factory=lambda: [0])
    splits: list[Split] = field(default_factory=list)
    records: list[tuple] = field(default_factory=lambda: [(0, 0, 0.0, 0.0, 0.0)])


class Frontier(NamedTuple):
    """The split search parameters for a group of open leaves in one tree."""

    settings: "Boosting"
    usable: np.ndarray
    leaves: int


class SplitSearch:
    """Finds the best split for each leaf in a batch from its gradient histogram."""

    def __init__(self, bins: Bins):
        self.tests = np.array(
            [candidate[:3] for candidate in bins.candidates], np.int32
        )
        self.offsets = bins.offsets
        self.inputs = len(bins.layout.names)
        column, low, high, self.places, _ = map(np.array, zip(*bins.candidates))
        self.columns = column
        self.bounds = (bins.offsets[column] + low, bins.offsets[column] + high + 1)
        self.sorts_gaps_lowest = (low == 0) | (column >= len(bins.edges))

    def choose(
        self, frontiers: Sequence[Frontier], histograms: np.ndarray
    ) -> list[BestSplit]:
        """Return the best split for each open leaf, in order. Leaves are evaluated jointly only in symmetric trees."""
        max_leaves, chunks, best_splits = (
            max(CELLS_PER_SEARCH // int(self.offsets[-1]), 1),
            [],
            [],
        )
        for frontier in frontiers:
            step = (
                max(frontier.leaves, 1) if frontier.settings.symmetric else max_leaves
            )
            chunks += [
                frontier._replace(leaves=min(step, frontier.leaves - start))
                for start in range(0, frontier.leaves, step)
            ]
        for batch in slice_by_size(
            np.array([chunk.leaves for chunk in chunks], int), max_leaves
        ):
            best_splits += self._choose(chunks[batch], histograms[len(best_splits) :])
        return best_splits

    def _choose(
        self, frontiers: Sequence[Frontier], histograms: np.ndarray
    ) -> Iterator[BestSplit]:
        leaf_counts = [frontier.leaves for frontier in frontiers]
        leaves = np.arange(sum(leaf_counts))

        def get_leaf_setting(name: str) -> np.ndarray:
            return np.repeat(
                [getattr(frontier.settings, name) for frontier in frontiers],
                leaf_counts,
            )[:, None]

        prefix_sums = np.zeros((len(leaves), self.offsets[-1] + 1), complex)
        np.cumsum(
            histograms[: len(leaves)], axis=1, dtype=complex, out=prefix_sums[:, 1:]
        )
        matched_sums = prefix_sums.take(self.bounds[1], axis=1) - prefix_sums.take(
            self.bounds[0], axis=1
        )
        parent_sums = np.diff(prefix_sums.take(self.offsets, axis=1))
        unmatched_sums = parent_sums.take(self.columns, axis=1) - matched_sums
        penalty = get_leaf_setting("l2_penalty") + EPSILON
        gains = _loss_reduction(matched_sums, penalty) + _loss_reduction(
            unmatched_sums, penalty
        )
        gains -= _loss_reduction(parent_sums[:, :1], penalty)
        meets_min_weight = np.minimum(
            matched_sums.imag, unmatched_sums.imag
        ) >= np.maximum(get_leaf_setting("min_child_weight"), EPSILON)
        gains *= meets_min_weight & np.repeat(
            [frontier.usable for frontier in frontiers], leaf_counts, axis=0
        )
        best = gains.argmax(axis=1)
        for frontier, end, count in zip(frontiers, np.cumsum(leaf_counts), leaf_counts):
            if frontier.settings.symmetric:
                best[end - count : end] = gains[end - count : end].sum(axis=0).argmax()
        return zip(
            best.tolist(),
            *(
                values[leaves, best].tolist()
                for values in (gains, unmatched_sums, matched_sums)
            )
        )


class BoostingState:
    """The training state of one boosted model.

    Training is pipelined: each pass starts a tree, adds a level to each unfinished tree and completes the oldest.
    Splits near the root are therefore selected from gradients that lag by a few trees, but leaf values always
    come from gradients that include all earlier trees.
    """

    def __init__(
        self,
        model_id: int,
        settings: "Boosting",
        counts: ClassCounts,
        search: SplitSearch,
        tree_store: Shelf,
    ):
        self.number = model_id
        self.settings = settings
        self.search = search
        self.finished = tree_store
        legit_weight, fraud_weight = counts.weights(settings.weighting)
        self.fraud_weight = settings.fraud_weight * fraud_weight / legit_weight
        odds = max(counts.fraud * self.fraud_weight, EPSILON) / max(
            counts.legit, EPSILON
        )
        self.base_margin = math.log(odds)
        # Separate RNG streams make a model with fewer trees an exact prefix of a larger one.
        self.row_draws, self.column_draws = np.random.default_rng(settings.seed).spawn(
            2
        )
        self.unapplied: list[ValuedTree] = [([], [self.base_margin])]
        self.growing: deque[GrowingTree] = deque()

    @property
    def is_complete(self) -> bool:
        """Whether all of the model's trees have been trained."""
        return len(self.finished) >= self.settings.trees

    def hand_over_trees(self) -> list[ValuedTree]:
        """Return and clear the unapplied trees. The caller must then add them to the stored margins."""
        trees, self.unapplied = self.unapplied, []
        return trees

    def request(self) -> Request:
        """Start a new tree if more are needed, and build the aggregation request for the next pass."""
        if len(self.finished) + len(self.growing) < self.settings.trees:
            self.growing.append(GrowingTree(self.settings, self._sample_candidates()))
        return Request(
            self.number,
            self.fraud_weight,
            salt=int(self.row_draws.integers(1 << 32)) | 1,
            sample_limit=int(self.settings.row_sample * ((1 << 32) - 1)),
            unapplied=self.unapplied,
            growing=[(tree.splits, tree.open_leaves) for tree in self.growing],
        )

    def advance(
        self, best_splits: Iterator[BestSplit], leaf_sums: Iterator[complex]
    ) -> None:
        """Apply the results of one pass, consuming this model's entries from the shared iterators."""
        oldest = self.growing[0]
        sums = list(islice(leaf_sums, len(oldest.records)))
        min_gain = self.settings.min_split_gain + EPSILON
        min_cover = 2 * self.settings.min_child_weight
        for tree in self.growing:
            children = []
            for leaf, (candidate, gain, unmatched_sum, matched_sum) in zip(
                tree.open_leaves, best_splits
            ):
                if gain <= min_gain:
                    continue
                if unmatched_sum.imag >= min_cover:
                    children.append(leaf)
                if matched_sum.imag >= min_cover:
                    children.append(len(tree.records))
                tree.splits.append((leaf, tuple(self.search.tests[candidate].tolist())))
                tree.records.append((leaf, candidate, gain, 0.0, 0.0))
                if tree is oldest:
                    sums[leaf] -= matched_sum
                    sums.append(matched_sum)
            tree.depth += 1
            tree.open_leaves = children if tree.depth < self.settings.max_depth else []
        if not oldest.open_leaves:
            self._finish(self.growing.popleft(), np.array(sums))

    def _sample_candidates(self) -> np.ndarray:
        sample_size = max(1, int(self.settings.column_sample * self.search.inputs))
        is_usable = (self.column_draws.permutation(self.search.inputs) < sample_size)[
            self.search.places
        ]
        return (
            is_usable & self.search.sorts_gaps_lowest
            if self.settings.symmetric
            else is_usable
        )

    def _finish(self, tree: GrowingTree, sums: np.ndarray) -> None:
        """Compute each leaf value as a damped Newton step and store the finished tree."""
        leaves = np.array(tree.records, LEAF_RECORD)
        leaves["cover"] = cover = np.maximum(sums.imag, EPSILON)
        leaves["value"] = (
            -self.settings.learning_rate
            * sums.real
            / (cover + self.settings.l2_penalty)
        )
        self.finished.append(leaves)
        self.unapplied.append((tree.splits, leaves["value"].tolist()))


def grow(
    models: Sequence[BoostingState],
    run_pass: Callable[[Sequence[Request], Callable], tuple],
) -> None:
    """Advance all models by one pass. The models must share the same bins.

    ``run_pass`` receives the aggregation requests and a callback that selects splits from the resulting sums.
    """
    requests = [model.request() for model in models]
    search = models[0].search
    frontiers = [
        Frontier(tree.settings, tree.usable, len(tree.open_leaves))
        for model in models
        for tree in model.growing
    ]

    def select_splits(sums: Sums) -> tuple[list[BestSplit], list[complex]]:
        return search.choose(frontiers, sums.histograms), sums.leaves.tolist()

    best_splits, leaf_sums = map(iter, run_pass(requests, select_splits))
    for model in models:
        model.advance(best_splits, leaf_sums)


def _loss_reduction(sums: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Return twice the loss reduction of a Newton step for the given gradient and Hessian sums."""
    return sums.real**2 / (sums.imag + penalty)
