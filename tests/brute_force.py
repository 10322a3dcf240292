"""Brute-force reference implementations of the library's algorithms, written directly from their definitions."""

import csv
import io
import math
import re
from datetime import UTC, datetime
from decimal import Decimal
from itertools import combinations

import numpy as np

from tillwatch.models.ensemble import Ensemble
from tillwatch.schema import LABELLED_FIELDS, TIME

DECIMAL = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)
TIMESTAMP = re.compile(
    r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?", re.ASCII
)


def expected_tree_output(
    tree, row: dict, known_features=None, node_index: int = 0
) -> float:
    """Return the tree's expected output conditioned on ``known_features`` (all features by default)."""
    node = tree[node_index]
    if node.feature is None:
        return node.leaf_value
    if known_features is not None and node.feature not in known_features:
        children = (node.yes_child, node.no_child)
        return (
            sum(
                tree[c].cover * expected_tree_output(tree, row, known_features, c)
                for c in children
            )
            / node.cover
        )
    if (value := row[node.feature]) is None:
        return expected_tree_output(tree, row, known_features, node.missing_child)
    return expected_tree_output(
        tree,
        row,
        known_features,
        node.yes_child if value < node.split_value else node.no_child,
    )


def margin(ensemble: Ensemble, row: dict, known_features=None) -> float:
    return ensemble.base_margin + sum(
        expected_tree_output(tree, row, known_features) for tree in ensemble.trees
    )


def probability(ensemble: Ensemble, row: dict) -> float:
    return 1 / (1 + math.exp(-margin(ensemble, row)))


def shapley_value(ensemble: Ensemble, row: dict, *features: str) -> float:
    """Compute one feature's Shapley value, or half the interaction index of two, by enumerating all coalitions."""
    total = 0.0
    for tree in ensemble.trees:
        tree_features = {node.feature for node in tree} - {None}
        if not tree_features.issuperset(features):
            continue
        other_features = sorted(tree_features.difference(features))
        for coalition in _subsets(other_features):
            weight = 1 / (
                (len(other_features) + 1)
                * math.comb(len(other_features), len(coalition))
            )
            for subset in _subsets(features):
                sign = (-1) ** (len(features) - len(subset))
                total += (
                    sign
                    * weight
                    * expected_tree_output(tree, row, {*coalition, *subset})
                )
    return total / len(features)


def nearest(
    ids, vectors, k: int, categories=None, mismatch_cost: float = 0.0
) -> dict[int, list[tuple]]:
    """Map each id to its k nearest neighbours as (id, distance), excluding itself and breaking ties by smallest id."""
    ids, vectors, neighbours = np.array(ids), np.array(vectors, float), {}
    for i, point_id in enumerate(ids.tolist()):
        sq_distances = ((vectors - vectors[i]) ** 2).sum(axis=1)
        if categories is not None:
            sq_distances += mismatch_cost * (
                np.array(categories, object) != np.array(categories[i], object)
            ).sum(axis=1)
        top_k = [j for j in np.lexsort((ids, sq_distances))[: k + 1] if j != i][:k]
        neighbours[point_id] = [
            (int(ids[j]), math.sqrt(sq_distances[j])) for j in top_k
        ]
    return neighbours


def tomek_links(ids, labels, vectors) -> list[tuple]:
    label_by_id = dict(zip(ids, labels))
    neighbours = nearest(ids, vectors, 1)
    return [
        (point_id, neighbour_id, distance)
        for point_id, [(neighbour_id, distance)] in neighbours.items()
        if (label_by_id[point_id], label_by_id[neighbour_id]) == (1, 0)
        and neighbours[neighbour_id][0][0] == point_id
    ]


def parse_csv_records(content: str | None) -> list[list[str]]:
    csv.field_size_limit(1 << 30)
    stream = io.StringIO((content or "").removeprefix("\ufeff"), newline="")
    return [record for record in csv.reader(stream) if record]


def parse_upload_rows(upload_id: int, content: str | None) -> list[tuple]:
    header, *records = parse_csv_records(content) or [[]]
    rows = []
    for row_number, record in enumerate(records, start=1):
        if len(record) <= len(header):
            fields = dict(reversed(list(zip(header, record + [""] * len(header)))))
            rows.append(
                (
                    upload_id,
                    row_number,
                    *(
                        _cast_field(name, fields.get(name, ""))
                        for name in LABELLED_FIELDS
                    ),
                )
            )
    return rows


def parse_timestamp(text: str | None) -> datetime | None:
    try:
        parsed = datetime.fromisoformat(TIMESTAMP.fullmatch(text)[0])
    except (TypeError, ValueError):
        return None
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def _cast_field(name: str, text: str):
    data_type = LABELLED_FIELDS[name]
    if data_type == "string":
        return parse_timestamp(text) if name == TIME else text or None
    if not DECIMAL.fullmatch(text) or not math.isfinite(float(text)):
        return None
    if data_type == "double":
        return float(text)
    number = Decimal(text.strip())
    limit = 2 ** (31 if data_type == "int" else 63)
    return int(number) if number == int(number) and -limit <= number < limit else None


def _subsets(items):
    return (
        subset for size in range(len(items) + 1) for subset in combinations(items, size)
    )


def boosted_margins(
    split_masks: np.ndarray, labels: np.ndarray, is_train: np.ndarray, params
) -> np.ndarray:
    """Return margins from standard gradient boosting, growing each tree depth-wise on the current gradients."""

    def node_score(mask: np.ndarray) -> np.ndarray:
        cover = mask @ hessian
        return np.where(
            cover >= params.min_child_weight,
            (mask @ gradient) ** 2 / (cover + 1),
            -np.inf,
        )

    def grow_leaves(mask: np.ndarray, remaining_depth: int) -> list[np.ndarray]:
        gains = (
            node_score(mask & split_masks)
            + node_score(mask & ~split_masks)
            - node_score(mask)
        )
        if not remaining_depth or gains.max() <= 0:
            return [mask]
        split = split_masks[gains.argmax()]
        return grow_leaves(mask & split, remaining_depth - 1) + grow_leaves(
            mask & ~split, remaining_depth - 1
        )

    positive_rate = labels[is_train].mean()
    margins = np.full(len(labels), np.log(positive_rate / (1 - positive_rate)))
    for _ in range(params.trees):
        probabilities = 1 / (1 + np.exp(-margins))
        gradient, hessian = is_train * (
            probabilities - labels
        ), is_train * probabilities * (1 - probabilities)
        for mask in grow_leaves(np.ones(len(labels), bool), params.max_depth):
            margins[mask] -= (
                params.learning_rate * gradient[mask].sum() / (hessian[mask].sum() + 1)
            )
    return margins
