"""Data structures and DataFrame scoring for boosted tree ensembles.

A single SQL expression for hundreds of trees is too large for Spark to compile. The trees are
broadcast instead, and each task evaluates them on whole Arrow batches.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.batches import to_matrix
from tillwatch.models.routing import reached_leaves, to_bitset
from tillwatch.runtime import share

INPUTS_COL = "inputs"
PROBABILITY_COL = "fraud_proba"
MAX_NODES = 4_000_000


class Node(NamedTuple):
    """A split node, or a leaf if ``feature`` is None. Children are indices into the tree's node list.

    A row goes to ``yes_child`` if its value is below ``split_value`` and to ``missing_child`` if the
    value is missing. ``cover`` is the total training weight that reached the node.
    """

    feature: str | None = None
    split_value: float | None = None
    yes_child: int | None = None
    no_child: int | None = None
    missing_child: int | None = None
    gain: float | None = None
    cover: float = 1.0
    leaf_value: float | None = None

    @property
    def test(self) -> tuple[str, float, bool]:
        """The split condition: feature, split value, and whether missing values go to ``yes_child``."""
        return self.feature, self.split_value, self.missing_child == self.yes_child


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble that predicts the log-odds of fraud as the base margin plus one leaf value per tree."""

    feature_columns: tuple[str, ...]
    base_margin: float
    trees: Sequence[Sequence[Node]]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``fraud_proba`` to a batch or streaming DataFrame with ``inputs`` in ``feature_columns`` order."""
        return df.withColumn(
            PROBABILITY_COL, self.probability(df.sparkSession, F.col(INPUTS_COL))
        )

    def probability(
        self,
        spark: SparkSession,
        inputs: Column,
        align: Callable[[pa.Array], np.ndarray] = to_matrix,
    ) -> Column:
        """Return the fraud probability. ``align`` converts each batch to a matrix in ``feature_columns`` order.

        Aligning inside the task avoids materializing and transferring a zero for every inactive one-hot level.
        """
        ensemble_bc = self.shared(spark)

        @F.arrow_udf("double")
        def predict_margin(batch: pa.Array) -> pa.Array:
            return pa.array(ensemble_bc.value.margins(align(batch)))

        return 1 / (1 + F.exp(-predict_margin(inputs)))

    def shared(self, spark: SparkSession) -> Broadcast:
        """Broadcast the ensemble after checking its size."""
        if sum(map(len, self.trees)) > MAX_NODES:
            raise ValueError(f"an ensemble may have at most {MAX_NODES} nodes")
        return share(spark, self)

    def trimmed(self) -> "Ensemble":
        """Return a copy without unused features, to make scoring cheaper. The first feature is always kept."""
        used_features = {
            self.feature_columns[0],
            *(node.feature for tree in self.trees for node in tree),
        }
        return replace(
            self,
            feature_columns=tuple(
                name for name in self.feature_columns if name in used_features
            ),
        )

    def with_fills(self, fill_values: Mapping[str, float]) -> "Ensemble":
        """Return a copy that routes missing values as if they had been imputed with ``fill_values``."""

        def reroute_missing(node: Node) -> Node:
            if node.feature not in fill_values:
                return node
            is_below = fill_values[node.feature] < node.split_value
            return node._replace(
                missing_child=node.yes_child if is_below else node.no_child
            )

        return replace(
            self,
            trees=[[reroute_missing(node) for node in tree] for tree in self.trees],
        )

    def tester(self, inputs: np.ndarray) -> Callable[[tuple], np.ndarray]:
        """Return a function mapping a split condition to a 0/1 row mask, cached because trees share many conditions."""
        columns = dict(
            zip(self.feature_columns, np.ascontiguousarray(inputs.T), strict=True)
        )

        @cache
        def evaluate_split(condition: tuple[str, float, bool]) -> np.ndarray:
            feature, split_value, include_missing = condition
            values = columns[feature]
            mask = ~(values >= split_value) if include_missing else values < split_value
            return mask.view(np.uint8)

        return evaluate_split

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        """Compute the log-odds for each row in a batch, treating NaN as missing."""
        evaluate_split = self.tester(inputs)
        get_split_bitset = cache(
            lambda *condition: to_bitset(evaluate_split(condition))
        )
        margins = np.full(len(inputs), self.base_margin)
        for splits, leaf_values in self._routes:
            margins += leaf_values.take(
                reached_leaves(len(inputs), splits, get_split_bitset)
            )
        return margins

    @cached_property
    def _routes(self) -> list[tuple[list, np.ndarray]]:
        return list(map(_compile_tree, self.trees))


def _compile_tree(tree: Sequence[Node]) -> tuple[list, np.ndarray]:
    """Convert a tree to the split list expected by ``reached_leaves`` and an array of leaf values."""
    splits, leaf_values = [], {}

    def visit(node: Node, leaf_idx: int) -> None:
        if node.feature is None:
            leaf_values[leaf_idx] = node.leaf_value or 0.0
            return
        splits.append((leaf_idx, node.test))
        visit(tree[node.yes_child], len(splits))
        visit(tree[node.no_child], leaf_idx)

    visit(tree[0], 0)
    return splits, np.array(
        [leaf_values[leaf_idx] for leaf_idx in range(len(leaf_values))]
    )
