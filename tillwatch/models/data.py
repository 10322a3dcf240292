"""The common input format for all models: labelled, encoded payments with a train/test split."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import chain
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.batches import to_list_array, to_matrix
from tillwatch.models.ensemble import INPUTS_COL, MAX_NODES, PROBABILITY_COL, Ensemble
from tillwatch.operators.encoding import (
    BASELINE_CATEGORICAL,
    BASELINE_NUMERIC,
    fit_baseline_preprocessor,
)
from tillwatch.operators.features import INDICATORS, active_indicators
from tillwatch.operators.quantiles import medians
from tillwatch.operators.splits import ClassCounts, class_counts
from tillwatch.runtime import (
    collect_bounded,
    collection_literal,
    partition_count,
    share,
)
from tillwatch.schema import ID, LABEL
from tillwatch.sources.scratch import materialize

ENCODED_COL = "coded"
MAX_PARTITION_ROWS = 2_000_000


class Classifier(Protocol):
    """A fitted model."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``fraud_proba`` column."""


@dataclass(frozen=True)
class FeatureLayout:
    """The order of a model's inputs: numeric features, then one-hot indicators grouped by categorical feature.

    The ``coded`` column stores the numeric features followed by one 1-based level index per categorical
    feature, or 0 if missing. Row size is therefore independent of cardinality.
    """

    numeric: tuple[str, ...]
    indicators: tuple[tuple[str, ...], ...] = ()

    @cached_property
    def names(self) -> tuple[str, ...]:
        """All feature names, in order."""
        return (*self.numeric, *chain(*self.indicators))

    @property
    def places(self) -> dict[str, tuple[int, int]]:
        """A mapping from feature name to its position in an encoded row and its level code (0 if numeric)."""
        return {name: (position, 0) for position, name in enumerate(self.numeric)} | {
            name: (position, code)
            for position, levels in enumerate(self.indicators, start=len(self.numeric))
            for code, name in enumerate(levels, start=1)
        }

    def coded(self, spark: SparkSession) -> Column:
        """Build the encoded array column for a feature table. Unseen levels are treated as missing."""
        numeric_values = F.array(*self.numeric).cast("array<double>")
        num_categorical = len(self.indicators)
        if not num_categorical:
            return numeric_values
        cardinalities = list(map(len, self.indicators))
        offsets = np.cumsum(cardinalities) - cardinalities
        levels_bc = share(spark, pa.array(chain(*self.indicators)))

        @F.arrow_udf("array<double>")
        def encode_levels(batch: pa.Array) -> pa.Array:
            matches = pc.index_in(batch.flatten(), levels_bc.value)
            row_idx = pc.list_parent_indices(batch).filter(matches.is_valid())
            level_idx = matches.drop_null().to_numpy()
            col_idx = np.searchsorted(offsets, level_idx, "right") - 1
            codes = np.zeros((len(batch), num_categorical))
            codes[row_idx.to_numpy(), col_idx] = 1 + level_idx - offsets[col_idx]
            return to_list_array(codes)

        return F.concat(numeric_values, encode_levels(INDICATORS))

    def inputs(self, names: Sequence[str] | None = None) -> Column:
        """Expand an encoded row into a dense array of the named features (all features by default)."""
        places, names = self.places, names or self.names
        selected_slots = collection_literal(
            [places[name] for name in names], "array<array<int>>"
        )

        def get_feature_value(row: Column, slot: Column) -> Column:
            return F.when(slot[1] == 0, row[slot[0]]).otherwise(
                (row[slot[0]] == slot[1]).cast("double")
            )

        # Pass the row as a lambda argument; otherwise Catalyst recomputes it for every feature.
        return F.zip_with(
            F.array_repeat(ENCODED_COL, len(names)), selected_slots, get_feature_value
        )


@dataclass(frozen=True)
class ModelData:
    """A dataset with ID, label, ``split`` and ``coded`` columns. All fitting uses only the training rows.

    ``fills`` holds the imputed values, or None if the rows may still contain missing values.
    """

    rows: DataFrame
    layout: FeatureLayout
    fills: Mapping[str, float] | None = None

    @classmethod
    def from_features(
        cls,
        features_df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
    ) -> "ModelData":
        """Encode a feature table using its numeric columns and all categorical levels in its training split."""
        train_df = features_df.filter(F.col("split") == "train")
        levels_df = train_df.select(F.explode(INDICATORS)).distinct()
        levels_by_col: dict[str, list[str]] = {
            col_name: [] for col_name in categorical_cols
        }
        for (name,) in sorted(
            collect_bounded(
                levels_df, MAX_NODES, "inputs, which no stored model can list"
            )
        ):
            levels_by_col[
                max((c for c in categorical_cols if name.startswith(f"{c}_")), key=len)
            ].append(name)
        layout = FeatureLayout(
            tuple(numeric_cols),
            tuple(tuple(names) for names in levels_by_col.values() if names),
        )
        encoded = layout.coded(features_df.sparkSession).alias(ENCODED_COL)
        return cls(materialize(features_df.select(ID, LABEL, "split", encoded)), layout)

    @classmethod
    def baseline(cls, payments_df: DataFrame) -> "ModelData":
        """Encode payments without historical features, fitting the preprocessor on the training split."""
        imputed_df = fit_baseline_preprocessor(
            payments_df.filter(F.col("split") == "train")
        ).transform(payments_df)
        indicators = active_indicators(BASELINE_CATEGORICAL).alias(INDICATORS)
        features_df = imputed_df.select(
            ID, LABEL, "split", *BASELINE_NUMERIC, indicators
        )
        return replace(
            cls.from_features(features_df, BASELINE_NUMERIC, BASELINE_CATEGORICAL),
            fills={},
        )

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.rows.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        """The held-out test rows."""
        return self.rows.filter(F.col("split") == "test")

    @property
    def aligned(self) -> "ModelData":
        """The dataset with a dense ``inputs`` column, as required for explanations and distance calculations."""
        return replace(
            self, rows=self.rows.withColumn(INPUTS_COL, self.layout.inputs())
        )

    @cached_property
    def counts(self) -> ClassCounts:
        """The number of training rows in each class."""
        counts = class_counts(self.train)
        if not counts.total:
            raise ValueError("there are no labelled rows to train on")
        return counts

    @cached_property
    def filled(self) -> "ModelData":
        """The dataset with missing values imputed using the exact training medians."""
        if self.fills is not None:
            return self
        numeric_cols = self.layout.numeric
        encoded = F.col(ENCODED_COL)
        values = {name: encoded[position] for position, name in enumerate(numeric_cols)}
        fill_values = medians(
            self.train.select(*(values[name].alias(name) for name in numeric_cols)),
            numeric_cols,
        )
        imputed = F.concat(
            F.array(
                *(
                    F.coalesce(values[name], F.lit(fill_values[name]))
                    for name in numeric_cols
                )
            ),
            F.slice(encoded, len(numeric_cols) + 1, len(self.layout.indicators)),
        )
        return ModelData(
            self.rows.withColumn(ENCODED_COL, imputed), self.layout, fill_values
        )

    def training_partitions(self, min_partition_rows: int) -> DataFrame:
        """Repartition the training rows by ID and sort within partitions, so that training is independent
        of the storage layout and a lost partition is recomputed deterministically."""
        spark = self.rows.sparkSession
        num_partitions = partition_count(
            spark, self.counts.total, min_partition_rows, MAX_PARTITION_ROWS
        )
        return self.train.repartition(max(num_partitions, 2), ID).sortWithinPartitions(
            ID
        )

    def predict(self, model: Classifier) -> DataFrame:
        """Score every row and return its ID, label, split and ``fraud_proba``."""
        if not isinstance(model, Ensemble):
            return model.score(self.rows).select(ID, LABEL, "split", PROBABILITY_COL)
        model, places = model.trimmed(), self.layout.places
        align = partial(
            _expand_encoded, places=[places[name] for name in model.feature_columns]
        )
        probability = model.probability(
            self.rows.sparkSession, F.col(ENCODED_COL), align=align
        )
        return self.rows.select(ID, LABEL, "split", probability.alias(PROBABILITY_COL))


def _expand_encoded(coded: pa.Array, places: Sequence[tuple[int, int]]) -> np.ndarray:
    """Expand encoded rows into the features at ``places``. Executor-side equivalent of ``FeatureLayout.inputs``."""
    columns = np.ascontiguousarray(to_matrix(coded).T)
    return np.array(
        [
            columns[position] == code if code else columns[position]
            for position, code in places
        ],
        float,
    ).T
