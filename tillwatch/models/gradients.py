"""Executor-side boosting logic: aggregate the loss gradients of a block of rows.

Each row's gradient and Hessian are stored as the real and imaginary parts of a complex number, so a
single scatter-add accumulates both.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np

from tillwatch.batches import take_unchecked
from tillwatch.models.bins import Block
from tillwatch.models.routing import reached_leaves, to_bitset

# (leaf, (column, low, high)): split n (1-based) moves rows from ``leaf`` to the new leaf n
# if their bin code in ``column`` is between ``low`` and ``high``, inclusive.
Split = tuple[int, tuple[int, int, int]]
# A finished tree's splits and leaf values.
ValuedTree = tuple[Sequence[Split], Sequence[float]]
# A block and its rows' current margins, keyed by model ID.
ScoredBlock = tuple[Block, Mapping[int, np.ndarray]]

# These limits keep a scatter-add's accumulators and input rows within the CPU cache.
MAX_JOINT_CELLS = 1 << 15
MAX_PACKED_CODES = 256
ROWS_PER_RUN = 1 << 14
# One larger scatter-add is faster than an extra one as long as it has this many rows per histogram cell.
MIN_ROWS_PER_CELL = 6
MAX_COMBINATIONS = 1 << 12


class Request(NamedTuple):
    """One model's aggregation request for a pass over the data.

    ``unapplied`` trees are not yet included in the stored margins. ``growing`` pairs each tree with its
    open leaves. A row is sampled if its sampling key, hashed with ``salt``, is at most ``sample_limit``.
    """

    model: int
    fraud_weight: float
    salt: int
    sample_limit: int
    unapplied: Sequence[ValuedTree]
    growing: Sequence[tuple[Sequence[Split], Sequence[int]]]


@dataclass(frozen=True)
class Sums:
    """Gradient aggregates: a histogram per open leaf, and a sum per leaf of each request's oldest growing tree."""

    histograms: np.ndarray
    leaves: np.ndarray

    def __add__(self, other: "Sums") -> "Sums":
        return Sums(self.histograms + other.histograms, self.leaves + other.leaves)


class Router:
    """Routes a block's rows to tree leaves, representing row sets as bitsets."""

    def __init__(self, codes: np.ndarray):
        self.height = codes.shape[1]

        @cache
        def match_rows(column: int, low: int, high: int) -> int:
            return to_bitset(
                (codes[column] - low if low else codes[column]) <= high - low
            )

        self.passing = match_rows

    def leaves(self, splits: Sequence[Split]) -> np.ndarray:
        """Return the leaf index of each row."""
        return reached_leaves(self.height, splits, self.passing)

    def margins(
        self, start: float | np.ndarray, trees: Iterable[ValuedTree]
    ) -> np.ndarray:
        """Return the ``start`` margins plus the predictions of ``trees``."""
        margins = np.full(self.height, start, float)
        bias = 0.0
        for splits, values in trees:
            if splits:
                leaf_values = np.array(values)
                leaf_ids = self.leaves(splits)
                for chunk in _runs(self.height):
                    margins[chunk] += take_unchecked(leaf_values, leaf_ids[chunk])
            else:
                bias += values[0]
        return margins + bias if bias else margins


def apply_trees(
    scored: ScoredBlock, updates: Mapping[int, Sequence[ValuedTree]]
) -> ScoredBlock:
    """Add tree predictions to the stored margins, dropping models that are not in ``updates``."""
    block, margins = scored
    router = Router(block.codes)
    return block, {
        model_id: np.float32(router.margins(margins.get(model_id, 0.0), trees))
        for model_id, trees in updates.items()
    }


def sum_gradients(
    scored: ScoredBlock, requests: Sequence[Request], offsets: np.ndarray
) -> Sums:
    """Sum one block's gradients for all requests, accumulating in double precision and returning single precision."""
    (block, margins), histograms, leaf_sums = scored, [], []
    router = Router(block.codes)
    packs = _pack_columns(block.codes, offsets)
    for request in requests:
        is_sampled = block.tickets * np.uint32(request.salt) <= request.sample_limit
        current_margins = router.margins(
            margins.get(request.model, 0.0), request.unapplied
        )
        gradients = _compute_gradients(
            current_margins, block.is_fraud, is_sampled, request.fraud_weight
        )
        (oldest_splits, oldest_open_leaves), *newer_trees = request.growing
        routed_trees = [
            _RoutedTree(
                router.leaves(oldest_splits), len(oldest_splits) + 1, oldest_open_leaves
            )
        ]
        routed_trees += [
            _RoutedTree(router.leaves(splits), len(splits) + 1, leaves)
            for splits, leaves in newer_trees
            if leaves
        ]
        leaf_sums.append(np.zeros(routed_trees[0].size, complex))
        for chunk in _runs(router.height):
            np.add.at(
                leaf_sums[-1],
                routed_trees[0].leaves[chunk].astype(np.intp),
                gradients[chunk],
            )
        histograms += _build_histograms(
            [tree for tree in routed_trees if tree.open_leaves],
            packs,
            gradients,
            is_sampled,
        )
    stacked = np.concatenate(
        [np.empty((0, offsets[-1])), *histograms], dtype=np.complex64
    )
    return Sums(stacked, np.concatenate(leaf_sums, dtype=np.complex64))


class _RoutedTree(NamedTuple):
    """A growing tree's leaf index per row, leaf count, and leaves that can still be split."""

    leaves: np.ndarray
    size: int
    open_leaves: Sequence[int]


class _PackedColumns(NamedTuple):
    """Columns packed into one code per row, with each column's range of histogram cells."""

    codes: np.ndarray
    cells: Sequence[range]

    @property
    def width(self) -> int:
        return math.prod(map(len, self.cells))


def _pack_columns(codes: np.ndarray, offsets: np.ndarray) -> list[_PackedColumns]:
    """Pack low-cardinality columns together so that they share one scatter-add."""
    widths, groups = np.diff(offsets), []
    max_width = min(MAX_PACKED_CODES, codes.shape[1] // MAX_PACKED_CODES)
    for column in np.argsort(-widths, kind="stable"):
        group = next(
            (
                group
                for group in groups
                if widths[group].prod() * widths[column] <= max_width
            ),
            None,
        )
        if group is None:
            groups.append([column])
        else:
            group.append(column)
    packs = []
    for group in groups:
        packed_codes = codes[group[0]]
        for column in group[1:]:
            packed_codes = packed_codes * int(widths[column]) + codes[column]
        packs.append(
            _PackedColumns(
                packed_codes,
                [range(offsets[column], offsets[column + 1]) for column in group],
            )
        )
    return packs


def _build_histograms(
    routed_trees: list[_RoutedTree],
    packs: list[_PackedColumns],
    gradients: np.ndarray,
    is_sampled: np.ndarray,
) -> list[np.ndarray]:
    """Build a histogram per open leaf for each tree, oldest tree first.

    The newest trees have few enough leaves to share one scatter-add keyed by leaf combination. Consecutive trees
    are similar, so most combinations are empty; indexing only the non-empty ones lets older trees be included too.
    """
    if not routed_trees:
        return []
    num_rows = len(gradients)
    widths = [pack.width for pack in packs]
    max_dense_slots = max(min(num_rows // 4, MAX_JOINT_CELLS) // max(widths), 1)
    max_slots = min(
        num_rows * len(packs) // (MIN_ROWS_PER_CELL * sum(widths)), MAX_COMBINATIONS
    )
    slots = np.zeros(num_rows, np.uint16)
    num_slots = 1
    remaining_trees = list(routed_trees)
    joint_trees = []
    for tree in reversed(routed_trees):
        if num_slots * tree.size <= max_dense_slots:
            occupied = np.arange(num_slots * tree.size)
            if tree.size > 1:
                slots += tree.leaves * np.uint16(num_slots)
        elif (
            2 * num_slots > max_slots
            or (occupied := _refine_slots(slots, num_slots, tree, max_slots)) is None
        ):
            break
        joint_trees.append((remaining_trees.pop(), occupied, num_slots))
        num_slots = len(occupied)
    joint, histograms = _scatter(packs, slots, gradients, num_slots), []
    for tree, occupied, num_slots in reversed(joint_trees):
        by_leaf, joint = _marginalize_histograms(joint, occupied, tree.size, num_slots)
        histograms.append(by_leaf[tree.open_leaves])
    return [
        _build_tree_histograms(tree, joint.ravel(), packs, gradients, is_sampled)
        for tree in remaining_trees
    ] + histograms


def _refine_slots(
    slots: np.ndarray, size: int, tree: _RoutedTree, most: int
) -> np.ndarray | None:
    """Reindex ``slots`` in place by the non-empty ``leaf * size + slot`` pairs and return those pairs.

    If there are more than ``most`` pairs, return None and leave ``slots`` unchanged.
    """
    pairs = tree.leaves * np.min_scalar_type(size * tree.size).type(size) + slots
    is_occupied = np.zeros(size * tree.size, bool)
    for chunk in _runs(len(slots)):
        is_occupied[pairs[chunk].astype(np.intp)] = True
    if len(occupied := np.flatnonzero(is_occupied)) > most:
        return None
    slot_by_pair = np.zeros(len(is_occupied), slots.dtype)
    slot_by_pair[occupied] = np.arange(len(occupied))
    for chunk in _runs(len(slots)):
        slots[chunk] = take_unchecked(slot_by_pair, pairs[chunk])
    return occupied


def _marginalize_histograms(
    joint: np.ndarray, occupied: np.ndarray, leaves: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the histograms of the occupied (leaf, slot) pairs into per-leaf and per-slot histograms."""
    if len(occupied) == leaves * size:
        joint = joint.reshape(leaves, size, -1)
        return joint.sum(axis=1), joint.sum(axis=0)
    by_leaf, by_slot = (
        np.zeros((count, joint.shape[1]), complex) for count in (leaves, size)
    )
    for pair, histogram in zip(occupied.tolist(), joint):
        by_leaf[pair // size] += histogram
        by_slot[pair % size] += histogram
    return by_leaf, by_slot


def _build_tree_histograms(
    tree: _RoutedTree,
    total_histogram: np.ndarray,
    packs: list[_PackedColumns],
    gradients: np.ndarray,
    is_sampled: np.ndarray,
) -> np.ndarray:
    """Build one tree's histograms, using a slot per open leaf and a single slot for all closed leaves.

    The largest slot is not aggregated; its histogram is derived by subtracting the others from the total.
    """
    num_open = len(tree.open_leaves)
    slot_by_leaf = np.full(tree.size, num_open, np.min_scalar_type(num_open))
    slot_by_leaf[tree.open_leaves] = np.arange(num_open)
    slots = np.concatenate(
        [
            take_unchecked(slot_by_leaf, tree.leaves[chunk])
            for chunk in _runs(len(gradients))
        ]
    )
    largest_slot = int(np.bincount(slots[::16]).argmax())
    row_indices = np.flatnonzero(is_sampled & (slots != largest_slot))
    filtered_packs = [
        pack._replace(codes=take_unchecked(pack.codes, row_indices)) for pack in packs
    ]
    histograms = _scatter(
        filtered_packs,
        take_unchecked(slots, row_indices),
        take_unchecked(gradients, row_indices),
        num_open + 1,
    )
    histograms[largest_slot] = total_histogram - histograms.sum(axis=0)
    return histograms[:num_open]


def _scatter(
    packs: list[_PackedColumns], slots: np.ndarray, gradients: np.ndarray, size: int
) -> np.ndarray:
    """Scatter-add gradients into a histogram per slot. All packs process each chunk while it is in the CPU cache."""
    totals = [np.zeros(size * pack.width, complex) for pack in packs]
    strides = [np.min_scalar_type(size * pack.width).type(pack.width) for pack in packs]
    for chunk in _runs(len(gradients)):
        for pack, sums, stride in zip(packs, totals, strides):
            np.add.at(
                sums,
                (slots[chunk] * stride + pack.codes[chunk]).astype(np.intp),
                gradients[chunk],
            )
    histograms = np.empty(
        (size, sum(len(cells) for pack in packs for cells in pack.cells)), complex
    )
    for pack, by_slot in zip(packs, totals):
        sums = np.ascontiguousarray(by_slot.reshape(size, -1).T)
        for cells in pack.cells[:-1]:
            sums = sums.reshape(len(cells), -1, size)
            histograms[:, cells.start : cells.stop] = sums.sum(axis=1).T
            sums = sums.sum(axis=0)
        histograms[:, pack.cells[-1].start : pack.cells[-1].stop] = sums.reshape(
            -1, size
        ).T
    return histograms


def _compute_gradients(
    margins: np.ndarray,
    is_fraud: np.ndarray,
    is_sampled: np.ndarray,
    fraud_weight: float,
) -> np.ndarray:
    """Compute the gradient and Hessian of the weighted logistic loss for each sampled row."""
    gradients = np.empty(len(margins), complex)
    for chunk in _runs(len(margins)):
        labels = is_fraud[chunk].astype(np.float32)
        weights = is_sampled[chunk] * (1 + labels * np.float32(fraud_weight - 1))
        probability = 1 / (
            1 + np.exp(np.minimum(-margins[chunk].astype(np.float32), 30))
        )
        gradients.real[chunk] = weights * (probability - labels)
        gradients.imag[chunk] = weights * probability * (1 - probability)
    return gradients


def _runs(height: int) -> Iterator[slice]:
    return (
        slice(start, start + ROWS_PER_RUN) for start in range(0, height, ROWS_PER_RUN)
    )
