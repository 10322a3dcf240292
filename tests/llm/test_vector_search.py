"""Tests for projection forest vector search against a brute-force top-k reference."""

import math

import numpy as np
import pytest

from tests.compare import collect_rows
from tests.conftest import setting
from tests.llm.samples import with_conflicting_columns
from tillwatch.llm.projection_forest import Forest
from tillwatch.llm.vector_search import build_index, search
from tillwatch.runtime import small_table

RNG = np.random.default_rng(0)
VARIED_NORM_VECTORS = RNG.normal(size=(3_000, 16)) * RNG.lognormal(size=(3_000, 1))
CLUSTERED_VECTORS = RNG.normal(size=(40, 16))[
    RNG.integers(40, size=3_000)
] + 0.2 * RNG.normal(size=(3_000, 16))
CLUSTERED_VECTORS /= np.linalg.norm(CLUSTERED_VECTORS, axis=1, keepdims=True)


def make_embeddings_df(spark, rows):
    return small_table(spark, rows, "vec_id long, embedding array<double>")


def brute_force_top_k(vectors: np.ndarray, k: int) -> list[tuple]:
    results = []
    for query_id in range(0, len(vectors), 20):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1].tolist()
        ranked_ids = sorted(
            set(range(len(vectors))) - {query_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], start=1)
        ]
    return results


@pytest.mark.parametrize(
    "vectors",
    [VARIED_NORM_VECTORS, CLUSTERED_VECTORS],
    ids=["uneven lengths", "clustered"],
)
def test_recall_generalizes_beyond_trial_queries(spark, vectors):
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = build_index(df, leaf_rows=32, sample_rows=1_000)
    actual = collect_rows(
        search(index, df.filter("vec_id % 20 = 0"), trial_queries=50, cell_rows=500)
    )
    expected = {
        (query_id, vec_id) for query_id, _, vec_id, _ in brute_force_top_k(vectors, 20)
    }
    assert index.leaf_sizes.sum() == 8 * len(vectors) and len(actual) == len(expected)
    assert sum(
        (query_id, vec_id) in expected for query_id, _, vec_id, _ in actual
    ) >= 0.9 * len(expected)
    assert all(
        score == pytest.approx(vectors[query_id] @ vectors[vec_id])
        for query_id, _, vec_id, score in actual
    )


def test_splits_many_duplicate_vectors_and_breaks_ties_by_lowest_id(spark):
    vectors = CLUSTERED_VECTORS[:900].copy()
    vectors[::3] = vectors[0]
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 70):
        result_df = search(
            build_index(df, leaf_rows=16),
            df.filter("vec_id % 20 = 0"),
            5,
            recall=1,
            cell_rows=40,
        )
        assert sorted(collect_rows(result_df)) == brute_force_top_k(vectors, 5)


def test_visits_each_leaf_once_starting_with_query_leaves():
    forest = Forest.grow(CLUSTERED_VECTORS, 1.0, trees=3, depth=4, seed=0)
    visit_order = list(forest.visit(5 * CLUSTERED_VECTORS[7]))
    assert sorted(visit_order) == list(range(48))
    assert visit_order[:3] == forest.leaves_of(CLUSTERED_VECTORS[7:8])[0].tolist()


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [2.0, 1.0]),
        (1, [0.5, 9.0]),
        (2, [-1.0]),
    ]
    invalid_rows = [
        (None, [1.0, 1.0]),
        (3, None),
        (4, []),
        (5, [0.0, 0.0]),
        (6, [1.0, None]),
    ]
    invalid_rows += [(7, [math.nan, 1.0]), (8, [math.inf, 1.0])]
    df = with_conflicting_columns(make_embeddings_df(spark, valid_rows + invalid_rows))
    result_df = search(build_index(df), df.filter("vec_id IS NULL OR vec_id <> 1"))
    assert sorted(collect_rows(result_df)) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, -1.0),
        (2, 1, 1, -0.5),
        (2, 2, 0, -1.0),
    ]


def test_empty_tables_or_single_vector_return_no_rows(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(0, [1.0, 2.0])])
    for indexed_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert search(build_index(indexed_df), queries_df).collect() == []
