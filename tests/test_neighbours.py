"""Test the k-nearest-neighbour join and the resampling built on it against a brute-force search."""

import tracemalloc
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force
from tests.compare import assert_same_rows
from tillwatch.operators import neighbours
from tillwatch.operators.neighbours import NeighbourSearch
from tillwatch.runtime import small_table

RNG = np.random.default_rng(0)
POINT_CLOUDS = {
    "heavy tails": RNG.lognormal(0, 3, (700, 5)),
    "ties on a grid": RNG.integers(0, 6, (700, 3)).astype(float),
    "a third are copies": np.vstack([np.ones((300, 4)), RNG.normal(1, 1, (600, 4))]),
    "far from the origin": RNG.integers(0, 2, (400, 1)) * 1e9
    + RNG.normal(size=(400, 30)),
    "fewer than k": RNG.normal(size=(3, 2)),
    "alone": np.zeros((1, 2)),
}


def make_points_df(spark, vectors, labels=None):
    rows = zip(
        range(len(vectors)),
        labels or [0] * len(vectors),
        np.array(vectors, float).tolist(),
    )
    return small_table(spark, rows, "id bigint, is_fraud int, vector array<double>")


def to_ranked_rows(matches_by_id: dict) -> list[tuple]:
    return [
        (point_id, rank, *match)
        for point_id in matches_by_id
        for rank, match in enumerate(matches_by_id[point_id], start=1)
    ]


@pytest.mark.parametrize("name", POINT_CLOUDS)
def test_neighbour_search_is_exact_across_cells(spark, small_cells, monkeypatch, name):
    monkeypatch.setattr(neighbours, "LEVELS_PER_SCAN", 3)
    points = POINT_CLOUDS[name]
    points_df = make_points_df(spark, points)
    expected = brute_force.nearest(range(len(points)), points, 5)
    assert_same_rows(
        NeighbourSearch(points_df, 5).nearest(points_df), to_ranked_rows(expected)
    )


def assert_lie_between_neighbours(synthetic_rows, vectors: dict, matches_by_id: dict):
    for base_id, neighbour_id, fraction, vector in synthetic_rows:
        assert neighbour_id in dict(matches_by_id[base_id]) and 0 <= fraction < 1
        start = np.array(vectors[base_id])
        end = np.array(vectors[neighbour_id])
        np.testing.assert_allclose(vector, start + fraction * (end - start), rtol=1e-12)
