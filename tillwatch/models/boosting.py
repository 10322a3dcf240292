"""Second-order gradient boosting (Chen and Guestrin, 2016) implemented as iterative Spark aggregations.

The training rows stay partitioned and cached as compact bin codes. In each pass, tasks build gradient
histograms per leaf, Spark merges them with a tree aggregation, and splits are chosen from the merged
histograms, whose size is independent of the row count.

MLlib's ``GBTClassifier`` is not used for two reasons. First, it lacks the hyperparameters we tune:
minimum loss reduction, minimum child weight, leaf regularization, per-tree column sampling and a
default branch for missing values. Second, it needs one pass per level of every tree of every model,
whereas a single pass here completes a tree for each of many models.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.batches import slice_by_size, to_list_array, to_matrix
from tillwatch.functions.draws import DEFAULT_SEED
from tillwatch.models.bins import Bins, binned_blocks
from tillwatch.models.data import ENCODED_COL, ModelData
from tillwatch.models.ensemble import Ensemble, Node
from tillwatch.models.gradients import Request, Router, Sums, apply_trees, sum_gradients
from tillwatch.models.growth import BoostingState, SplitSearch, grow
from tillwatch.models.shelf import Shelf
from tillwatch.runtime import available_cores, run_in_parallel, share, tree_sum
from tillwatch.schema import LABEL
from tillwatch.sources.scratch import materialize, release

MODELS_PER_JOB = 16
# Cached margins are updated every few passes and checkpointed every few updates.
MIN_PASSES_PER_UPDATE = 4
MAX_PASSES_PER_UPDATE = 24
UPDATES_PER_CHECKPOINT = 8
# For blocks at least this large, persisting margins is cheaper than re-evaluating a dozen trees on every pass.
LARGE_BLOCK_ROWS = 500_000
# Models are broadcast for scoring in batches of about this many leaves.
MAX_SCORED_LEAVES = 2_000_000


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted trees with logistic loss.

    ``fraud_weight`` multiplies the fraud class weight given by the ``weighting`` scheme. In ``symmetric``
    trees, all leaves at the same depth share one split, and missing values sort below all others.
    """

    trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.1
    row_sample: float = 1.0
    column_sample: float = 1.0
    min_split_gain: float = 0.0
    min_child_weight: float = 1.0
    l2_penalty: float = 1.0
    weighting: str = "none"
    fraud_weight: float = 1.0
    symmetric: bool = False
    max_bins: int = 32
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not (0 < self.row_sample <= 1 and 0 < self.column_sample <= 1):
            raise ValueError("row and column samples must lie in (0, 1]")
        if self.trees < 1 or self.max_depth < 1 or self.max_bins < 8:
            raise ValueError(
                "boosting needs at least one tree, one level and eight bins"
            )

    def fit(self, data: ModelData) -> Ensemble:
        """Fit an ensemble on the training rows."""
        return fit_boosters(data, [self])[0].as_ensemble()


@dataclass(frozen=True)
class Booster:
    """A fitted model in its compact training representation: one array of leaf records per tree."""

    bins: Bins
    base_margin: float
    trees: Shelf | Sequence[np.ndarray]

    def as_ensemble(self) -> Ensemble:
        """Convert to an ``Ensemble`` with feature names and split values, for storage and explanation."""
        return Ensemble(
            self.bins.layout.names, self.base_margin, list(map(self._nodes, self.trees))
        )

    def margins(self, router: Router) -> np.ndarray:
        """Compute the log-odds for a batch of binned rows."""
        conditions = [candidate[:3] for candidate in self.bins.candidates]
        compiled_trees = (
            (
                [(leaf[0], conditions[leaf[1]]) for leaf in tree[1:].tolist()],
                tree["value"],
            )
            for tree in self.trees
        )
        return router.margins(self.base_margin, compiled_trees)

    def _nodes(self, tree: np.ndarray) -> list[Node]:
        """Convert leaf records to nodes. Split n puts the existing leaf at index 2n - 1 and the new leaf at 2n."""
        layout, records = self.bins.layout, tree.tolist()
        names = layout.names
        nodes = [Node()] * (2 * len(records) - 1)
        leaf_positions, split_positions = [0], [None]
        for split_idx, (parent, *_) in enumerate(records[1:], start=1):
            split_positions.append(leaf_positions[parent])
            leaf_positions[parent] = 2 * split_idx - 1
            leaf_positions.append(2 * split_idx)
        for position, (*_, value, cover) in zip(leaf_positions, records):
            nodes[position] = Node(cover=cover, leaf_value=value)
        for split_idx in reversed(range(1, len(records))):
            _, candidate_idx, gain, *_ = records[split_idx]
            split = self.bins.candidates[candidate_idx]
            left = 2 * split_idx - 1
            right = 2 * split_idx
            yes_child, no_child = (
                (right, left) if split.place < len(layout.numeric) else (left, right)
            )
            missing_child = left if split.low else right
            cover = nodes[left].cover + nodes[right].cover
            node = Node(
                names[split.place],
                split.split_value,
                yes_child,
                no_child,
                missing_child,
                gain,
                cover,
            )
            nodes[split_positions[split_idx]] = node
        return nodes


def fit_boosters(data: ModelData, configs: Sequence[Boosting]) -> list[Booster]:
    """Fit multiple models in shared passes over the data. Models that differ only in tree count share trees."""
    largest_configs: dict[Boosting, Boosting] = {}
    for config in sorted(configs, key=lambda config: config.trees):
        largest_configs[replace(config, trees=1)] = config
    boosters_by_config: dict[Boosting, Booster] = {}
    for max_bins in {config.max_bins for config in configs}:
        config_group = [
            config for config in largest_configs.values() if config.max_bins == max_bins
        ]
        with binned(data, max_bins) as fit:
            boosters_by_config |= zip(config_group, fit(config_group))
    full_boosters = [
        boosters_by_config[largest_configs[replace(config, trees=1)]]
        for config in configs
    ]
    return [
        replace(b, trees=b.trees.first(config.trees))
        for b, config in zip(full_boosters, configs)
    ]


def score_boosters(rows: DataFrame, boosters: Sequence[Booster]) -> DataFrame:
    """Return the label and ``score`` for each row and booster. ``candidate`` is the index into ``boosters``."""
    leaf_counts = np.array([sum(booster.trees.sizes) for booster in boosters])
    batches = slice_by_size(leaf_counts, MAX_SCORED_LEAVES)
    return reduce(
        DataFrame.union,
        (_score_batch(rows, boosters[batch], batch.start) for batch in batches),
    )


def _score_batch(
    rows: DataFrame, boosters: Sequence[Booster], start_idx: int
) -> DataFrame:
    boosters_bc = share(
        rows.sparkSession,
        [replace(booster, trees=list(booster.trees)) for booster in boosters],
    )

    @F.arrow_udf("array<double>")
    def predict_margins(batch: pa.Array) -> pa.Array:
        bins_by_id = {id(booster.bins): booster.bins for booster in boosters_bc.value}
        routers = {
            key: Router(bins.encode(to_matrix(batch)))
            for key, bins in bins_by_id.items()
        }
        return to_list_array(
            np.array([b.margins(routers[id(b.bins)]) for b in boosters_bc.value]).T
        )

    margins_df = rows.select(
        LABEL,
        F.posexplode_outer(predict_margins(ENCODED_COL)).alias("candidate", "margin"),
    )
    candidate = (F.col("candidate") + start_idx).alias("candidate")
    scored_df = materialize(
        margins_df.select(
            candidate, LABEL, (1 / (1 + F.exp(-F.col("margin")))).alias("score")
        )
    )
    boosters_bc.destroy()
    return scored_df


@contextmanager
def binned(
    data: ModelData, max_bins: int
) -> Iterator[Callable[[Sequence[Boosting]], list[Booster]]]:
    """Bin and cache the training rows, then yield a function that fits a list of models on them."""
    spark = data.rows.sparkSession
    bins = Bins.fit(data, max_bins)
    search = SplitSearch(bins)

    def fit(configs: Sequence[Boosting]) -> list[Booster]:
        models = [
            BoostingState(i, config, data.counts, search, Shelf(spark))
            for i, config in enumerate(configs)
        ]
        # If there are too few partitions to use every core, distribute the models across concurrent jobs.
        max_jobs = math.ceil(available_cores(spark) / blocks.getNumPartitions())
        num_jobs = min(max_jobs, math.ceil(len(models) / MODELS_PER_JOB))
        sorted_models = sorted(models, key=lambda model: model.settings.trees)
        rows_per_block = data.counts.total // blocks.getNumPartitions()
        run_in_parallel(
            spark,
            lambda i: _boost(
                spark, blocks, sorted_models[i::num_jobs], bins.offsets, rows_per_block
            ),
            range(num_jobs),
        )
        return [Booster(bins, model.base_margin, model.finished) for model in models]

    with binned_blocks(data, bins) as blocks:
        yield fit


def _boost(
    spark: SparkSession,
    blocks: RDD,
    models: Sequence[BoostingState],
    offsets: np.ndarray,
    height: int,
) -> None:
    """Train all models to completion. ``height`` is the approximate number of rows per block."""
    interval = max(
        MIN_PASSES_PER_UPDATE, int(MAX_PASSES_PER_UPDATE / math.sqrt(len(models)))
    )
    longest_lineage = UPDATES_PER_CHECKPOINT
    if height >= LARGE_BLOCK_ROWS:
        interval, longest_lineage = (
            MIN_PASSES_PER_UPDATE,
            longest_lineage * interval // MIN_PASSES_PER_UPDATE,
        )
    # Split selection runs in a single task. If no other work can use the idle cores, interleave groups of models.
    has_all_cores = available_cores(spark) == spark.sparkContext.defaultParallelism
    num_groups = math.ceil(len(models) / MODELS_PER_JOB) if has_all_cores else 1
    train_group = partial(
        _run_passes, spark, blocks, offsets, interval, longest_lineage
    )
    run_in_parallel(
        spark, train_group, (models[i::num_groups] for i in range(num_groups))
    )


def _run_passes(
    spark: SparkSession,
    blocks: RDD,
    offsets: np.ndarray,
    interval: int,
    longest_lineage: int,
    models: Sequence[BoostingState],
) -> None:
    """Train models in one sequence of Spark jobs, persisting their margins every ``interval`` passes."""
    blocks = blocks.map(lambda block: (block, {}))
    lineage = []
    try:
        for step in count(1):
            if not (models := [model for model in models if not model.is_complete]):
                return
            if is_update_step := step % interval == 0:
                updates = share(
                    spark, {model.number: model.hand_over_trees() for model in models}
                )
                blocks = _apply_tree_updates(blocks, updates)
                lineage.append((blocks.persist(StorageLevel.MEMORY_AND_DISK), updates))
                if len(lineage) > longest_lineage:
                    blocks.checkpoint()
            grow(models, partial(_aggregate_blocks, blocks, offsets))
            if len(lineage) > longest_lineage:
                while len(lineage) > 1:
                    _release_resources(spark, *lineage.pop(0))
            elif is_update_step and len(lineage) > 1:
                stale_rdd, _ = lineage[-2]
                stale_rdd.unpersist()
    finally:
        for margins, updates in lineage:
            _release_resources(spark, margins, updates)


def _apply_tree_updates(blocks: RDD, updates: Broadcast) -> RDD:
    """Update each block's margins with the new trees.

    The trees are broadcast because the driver retains the closure of every earlier RDD, even after a checkpoint.
    """
    return blocks.map(lambda scored_block: apply_trees(scored_block, updates.value))


def _release_resources(spark: SparkSession, margins: RDD, updates: Broadcast) -> None:
    release(spark, margins)
    updates.destroy()


def _aggregate_blocks(
    blocks: RDD,
    offsets: np.ndarray,
    requests: Sequence[Request],
    judge: Callable[[Sums], tuple],
) -> tuple:
    """Run one pass: build gradient histograms per partition, merge them, and evaluate the result with ``judge``."""
    num_histograms = sum(
        len(open_leaves) for request in requests for _, open_leaves in request.growing
    )
    size_bytes = num_histograms * offsets[-1] * np.dtype(np.complex64).itemsize
    return tree_sum(
        blocks,
        partial(sum_gradients, requests=requests, offsets=offsets),
        size_bytes,
        judge,
    )
