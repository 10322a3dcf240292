"""Test the quality classifier against a reference regularized discriminant analysis and on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, random_text
from tillwatch.llm.quality import (
    VARIANCE_FLOOR,
    fit_quality,
    filter_by_quality,
    score_quality,
    text_statistics,
)
from tillwatch.runtime import small_table

# Synthetic corruptions used to generate low-quality examples.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: f"{text.split()[0]} " * 60,
]
TEXTS = [
    (
        random_text(30 + n % 170, n)
        if n % 4
        else TEXT_CORRUPTIONS[n % 3](random_text(80, n))
    )
    for n in range(400)
]
LABELS = np.array([int(n % 4 > 0) for n in range(400)])


def labels(spark, rows):
    return small_table(spark, rows, "doc_id long, quality int")


def test_scores_match_regularized_gaussian_posterior(spark):
    noisy_labels = np.where(np.arange(400) % 5, LABELS, 1 - LABELS)
    features = text_statistics(pa.array(TEXTS))
    densities = []
    covariances = [
        np.cov(features[noisy_labels == label].T, bias=True) for label in (0, 1)
    ]
    for label, class_cov in enumerate(covariances):
        blended_cov = 0.7 * class_cov + 0.3 * np.average(
            covariances, 0, np.bincount(noisy_labels)
        )
        shrunk_cov = 0.9 * blended_cov + np.diag(
            0.1 * blended_cov.diagonal() + VARIANCE_FLOOR
        )
        deviations = features - features[noisy_labels == label].mean(axis=0)
        sq_distances = (deviations @ np.linalg.inv(shrunk_cov) * deviations).sum(axis=1)
        densities.append(
            (noisy_labels == label).mean()
            * np.exp(-sq_distances / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )
    docs = documents(spark, list(enumerate(TEXTS))).repartition(3)
    model = fit_quality(
        docs,
        labels(spark, [*enumerate(noisy_labels.tolist())] * 2),
        pooling=0.3,
        shrinkage=0.1,
    )
    scored_rows = score_quality(docs, model).orderBy("doc_id").collect()
    np.testing.assert_allclose(
        [row.score for row in scored_rows], densities[1] / sum(densities), atol=1e-8
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)


def test_filter_drops_only_low_quality_held_out_texts(spark):
    docs = documents(spark, list(enumerate(TEXTS)))
    model = fit_quality(docs, labels(spark, enumerate(LABELS[:200].tolist())))
    assert_same_rows(
        filter_by_quality(docs.filter("doc_id >= 200"), model),
        docs.filter("doc_id >= 200 AND doc_id % 4 > 0"),
    )


def test_sampling_labels_changes_model_but_not_predictions(spark):
    docs = documents(spark, list(enumerate(TEXTS)))
    labels_df = labels(spark, enumerate(LABELS.tolist()))
    full_model = fit_quality(docs, labels_df)
    sampled_model = fit_quality(docs, labels_df, sample_rows=200)
    assert not np.allclose(full_model.classes[0].mean, sampled_model.classes[0].mean)
    assert_same_rows(
        filter_by_quality(docs, sampled_model), filter_by_quality(docs, full_model)
    )


@pytest.mark.parametrize(
    "known, constant",
    [
        ([], 0.5),
        ([(1, 1), (2, None), (None, 0), (3, 7)], 1.0),
        ([(1, 1), (3, 0)], None),
    ],
)
def test_scores_edge_case_rows_with_any_training_labels(
    spark, odd_docs, known, constant
):
    scores = [
        row.score
        for row in score_quality(
            odd_docs, fit_quality(odd_docs, labels(spark, known))
        ).collect()
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )
    assert constant is None or set(scores) == {constant}


def test_empty_input_produces_no_scores(spark, no_docs):
    assert (
        score_quality(no_docs, fit_quality(no_docs, labels(spark, [(1, 1)]))).collect()
        == []
    )
