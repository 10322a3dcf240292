"""Test batched tree traversal against a row-by-row reference implementation."""

import numpy as np
import pytest

from tests.samples import random_ensemble
from tillwatch.models.ensemble import Node


def traverse_tree(tree: list[Node], row: dict[str, float]) -> float:
    node = tree[0]
    while node.feature:
        value = row[node.feature]
        child = node.yes_child if value < node.split_value else node.no_child
        node = tree[node.missing_child if np.isnan(value) else child]
    return node.leaf_value


@pytest.mark.parametrize("depth", [3, 12])
def test_subsequent_batches_get_exact_margins_without_rereading_nodes(
    monkeypatch, depth
):
    model = random_ensemble("abcdefgh", trees=6, depth=depth)
    inputs = np.random.default_rng(0).choice([0, 1, 2, 3, np.nan], (101, 9))
    rows = [dict(zip(model.feature_columns, row)) for row in inputs]
    expected = [
        np.cumsum(
            [model.base_margin, *(traverse_tree(tree, row) for tree in model.trees)]
        )[-1]
        for row in rows
    ]
    assert model.margins(inputs[:0]).tolist() == []
    monkeypatch.delattr(Node, "test")
    assert model.margins(inputs).tolist() == expected
