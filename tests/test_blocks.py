"""Tests for the storage of binned rows between training passes."""

import pickle
from pathlib import Path

import numpy as np
import pytest

from tests.compare import collect_rows
from tests.samples import training_data
from tillwatch.models.bins import Bins, binned_blocks
from tillwatch.models.boosting import Boosting
from tillwatch.models.data import FeatureLayout, ModelData
from tillwatch.models.forest import Forest

NUM_ROWS = 4_000


@pytest.fixture(scope="module")
def data(spark) -> ModelData:
    features = np.random.default_rng(0).normal(size=(NUM_ROWS, 4))
    return training_data(
        spark, FeatureLayout(tuple("abcd")), features, features.sum(axis=1) > 1
    )


def test_blocks_serialize_without_row_data_and_files_are_cleaned_up(data):
    with binned_blocks(data, Bins.fit(data, 32)) as blocks:
        row_counts, pickle_sizes = zip(
            *blocks.map(
                lambda block: (block.codes.shape[1], len(pickle.dumps(block)))
            ).collect()
        )
        assert sum(row_counts) == NUM_ROWS and max(pickle_sizes) < 1_000
        block_dir = Path(blocks.first().path).parent
        assert any(block_dir.iterdir())
    assert not block_dir.exists()


@pytest.mark.parametrize(
    "learner",
    [Boosting(3, 2, row_sample=0.8), Forest(2, 3)],
    ids=["boosting", "forest"],
)
def test_unmounted_storage_produces_same_model(data, monkeypatch, learner):
    expected = sorted(collect_rows(data.predict(learner.fit(data))))
    monkeypatch.setattr("tillwatch.models.bins.mounted_path", lambda spark, path: None)
    assert sorted(collect_rows(data.predict(learner.fit(data)))) == expected
