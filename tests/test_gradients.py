"""Test gradient histograms against reference sums per leaf and bin."""

import numpy as np
import pytest

from tillwatch.models import gradients
from tillwatch.models.bins import Block

HEIGHT, WIDTHS = 60_000, [255, *[32] * 15, 3, 4]
RNG = np.random.default_rng(2)
CODES = np.uint8([RNG.integers(0, num_bins, HEIGHT) for num_bins in WIDTHS])
BLOCK = Block(CODES, RNG.random(HEIGHT) < 0.1, np.arange(HEIGHT, dtype=np.uint32))


def check_histograms(trees: list[range]) -> None:
    """Assert that histograms match NumPy sums. Each tree is specified by one split column per level."""
    partial_trees, expected = [], []
    for columns in trees:
        splits = [
            (leaf, (column, 0, 15))
            for level, column in enumerate(columns)
            for leaf in range(1 << level)
        ]
        partial_trees.append((splits, list(range(len(splits) + 1))))
        leaf_ids = sum(
            ((CODES[column] < 16) << level for level, column in enumerate(columns)),
            np.zeros(HEIGHT, int),
        )
        for leaf in range(len(splits) + 1):
            rows = np.flatnonzero(leaf_ids == leaf)
            sums = [
                np.bincount(bin_ids[rows], 0.5 - BLOCK.is_fraud[rows], num_bins)
                for bin_ids, num_bins in zip(CODES, WIDTHS)
            ]
            expected.append(np.concatenate(sums))
    request = gradients.Request(0, 1.0, 1, HEIGHT, [], partial_trees)
    actual = gradients.sum_gradients((BLOCK, {}), [request], np.cumsum([0, *WIDTHS]))
    np.testing.assert_array_equal(actual.histograms.real, expected)


@pytest.mark.parametrize(
    "starts, scatters",
    [([1] * 6, 1), ([11, 7, 4, 2, 1, 1], 3)],
    ids=["alike", "unrelated"],
)
def test_deep_trees_with_common_splits_share_a_scatter_add(
    monkeypatch, starts, scatters
):
    original_scatter, calls = gradients._scatter, []
    monkeypatch.setattr(
        gradients, "_scatter", lambda *args: calls.append(1) or original_scatter(*args)
    )
    check_histograms(
        [range(start, start + 5 - index) for index, start in enumerate(starts)]
    )
    assert len(calls) == scatters


def test_scatter_add_scans_gradients_once_for_all_columns(monkeypatch):
    original_runs, scan_sizes = gradients._runs, []
    monkeypatch.setattr(
        gradients,
        "_runs",
        lambda num_rows: scan_sizes.append(num_rows) or original_runs(num_rows),
    )
    packed_columns = gradients._pack_columns(CODES, np.cumsum([0, *WIDTHS]))
    actual = gradients._scatter(packed_columns, CODES[0], np.ones(HEIGHT, complex), 255)
    expected = [
        np.histogram2d(CODES[0], bin_ids, [range(256), range(n + 1)])[0]
        for bin_ids, n in zip(CODES, WIDTHS)
    ]
    np.testing.assert_array_equal(actual, np.hstack(expected))
    assert scan_sizes == [HEIGHT]
