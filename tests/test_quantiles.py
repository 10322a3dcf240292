"""Test bucketed quantile computation against a full sort of the values."""

import numpy as np
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.samples import training_data
from tillwatch.models.bins import Bins
from tillwatch.models.data import FeatureLayout
from tillwatch.operators import quantiles

RNG = np.random.default_rng(0)
VALUES = np.column_stack(
    [
        RNG.normal(-1_000, 5, 3_000),
        RNG.choice([-0.0, 0.0, 5e-324, -1e300, 2.5, np.nan], 3_000),
        RNG.lognormal(0, 3, 3_000) * RNG.choice([-1, 1], 3_000),
    ]
)
LABELS = (RNG.random(3_000) < 0.1).astype(int)
LAYOUT = FeatureLayout(("dense", "tied", "spread"))


def test_bucketing_gives_same_bins_as_full_value_counts(spark, monkeypatch):
    data = training_data(spark, LAYOUT, VALUES, LABELS)
    expected = Bins.fit(data, 32)
    monkeypatch.setattr(quantiles, "MAX_PLAIN_ROWS", 0)
    actual = Bins.fit(data, 32)
    assert actual.has_gaps == expected.has_gaps == [False, True, False]
    assert [edges.tolist() for edges in actual.edges] == [
        edges.tolist() for edges in expected.edges
    ]


def test_bucketed_quantiles_are_exact_without_counting_every_distinct_value(
    spark, monkeypatch
):
    monkeypatch.setattr(quantiles, "MAX_PLAIN_ROWS", 0)
    df = training_data(spark, LAYOUT, VALUES, LABELS).rows
    probabilities = {"least": 0, **quantiles.QUARTILES, "most": 1}
    actual = sorted(
        collect_rows(quantiles.vector_quantiles(df, F.col("coded"), probabilities))
    )
    np.testing.assert_allclose(
        np.array(actual)[:, 2:].T,
        np.nanquantile(VALUES, [*probabilities.values()], 0),
        rtol=1e-14,
    )
    counts_df = quantiles.counts_near_ranks(
        df, F.slice("coded", 1, 1), F.lit(0), F.col("below") == 0
    )
    assert counts_df.count() < 100
