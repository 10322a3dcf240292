"""Feature binning: maps features to small integer codes so that splits can be evaluated from histograms."""

import pickle
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import functions as F

from tillwatch.batches import to_matrix
from tillwatch.functions.draws import draw
from tillwatch.models.data import ENCODED_COL, FeatureLayout, ModelData
from tillwatch.operators.ordering import look_back
from tillwatch.operators.quantiles import counts_near_ranks
from tillwatch.runtime import ship_package
from tillwatch.schema import ID, LABEL
from tillwatch.sources.files import mounted_path
from tillwatch.sources.scratch import release, scratch_folder

MIN_PARTITION_ROWS = 8_192
INDICATOR_THRESHOLD = 0.5


class SplitCandidate(NamedTuple):
    """A candidate split that selects rows whose bin code in ``column`` is between ``low`` and ``high``.

    On unbinned inputs, this is equivalent to comparing the feature at index ``place`` with ``split_value``.
    """

    column: int
    low: int
    high: int
    place: int
    split_value: float


class Block(NamedTuple):
    """A partition of binned training rows. ``tickets`` holds row ID hashes for deterministic sampling."""

    codes: np.ndarray
    is_fraud: np.ndarray
    tickets: np.ndarray


class MappedBlock(Block):
    """A block backed by memory-mapped files in a mounted folder. Only its path is pickled.

    Spark resends each cached partition to Python on every job, which takes longer than aggregating it.
    """

    def __new__(cls, path: str) -> "MappedBlock":
        block = super().__new__(
            cls,
            *(np.asarray(np.load(f"{path}.{name}.npy", "r")) for name in cls._fields),
        )
        block.path = path
        return block

    def __reduce__(self) -> tuple:
        return MappedBlock, (self.path,)

    @classmethod
    def write(cls, block: Block, folder: str) -> "MappedBlock":
        """Write a block to a unique path so that task attempts never share a file."""
        path = f"{folder}/{uuid4().hex}"
        for name, values in block._asdict().items():
            np.save(f"{path}.{name}.npy", values)
        return cls(path)


@dataclass(frozen=True)
class Bins:
    """A binning scheme with one column of codes per numeric or categorical feature. Code 0 means missing."""

    layout: FeatureLayout
    edges: list[np.ndarray]
    has_gaps: list[bool]

    @classmethod
    def fit(cls, data: ModelData, max_bins: int) -> "Bins":
        """Compute bin edges from exact per-class quantiles, so the minority class is also finely binned."""
        num_numeric = len(data.layout.numeric)
        num_quantiles = (max_bins - 2) // 2 - 1
        value = F.col("value")
        count_below = F.col("below")
        value_count = F.when(value.isNotNull(), F.col("count"))
        start_bin, end_bin = (
            F.floor(rank * num_quantiles / F.col("total"))
            for rank in (count_below, count_below + value_count)
        )
        is_edge = (count_below == 0) | (start_bin < end_bin)
        counts_df = counts_near_ranks(
            data.train, F.slice(ENCODED_COL, 1, num_numeric), F.col(LABEL), is_edge
        )
        ranked_df = look_back(
            counts_df,
            ["place", "group"],
            ["value"],
            sums={"below": value_count},
            totals={"total": value_count},
        )
        edges = [set() for _ in range(num_numeric)]
        has_missing = [False] * num_numeric
        # Collects at most num_quantiles + 2 rows per feature and class.
        for feature_idx, edge in (
            ranked_df.filter(is_edge).select("place", value).collect()
        ):
            has_missing[feature_idx] |= edge is None
            edges[feature_idx] |= {edge} - {None}
        return cls(
            data.layout,
            [np.array(sorted(feature_edges)) for feature_edges in edges],
            has_missing,
        )

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each column in a histogram, followed by the total histogram width."""
        numeric_bin_counts = [len(edges) + 2 for edges in self.edges]
        return np.cumsum(
            [
                0,
                *numeric_bin_counts,
                *(len(levels) + 1 for levels in self.layout.indicators),
            ]
        )

    @property
    def code_type(self) -> np.dtype:
        """The smallest integer dtype that can hold every bin code."""
        return np.min_scalar_type(np.diff(self.offsets).max() - 1)

    @cached_property
    def candidates(self) -> list[SplitCandidate]:
        """All candidate splits in feature order: one per bin edge and missing-value direction, then one per level."""
        numeric_splits = [
            SplitCandidate(column, low, high, column, edge)
            for column, edges in enumerate(self.edges)
            for low in range(1 + self.has_gaps[column])
            for high, edge in enumerate(edges.tolist(), start=1)
        ]
        levels = (
            (column, code)
            for column, names in enumerate(
                self.layout.indicators, start=len(self.edges)
            )
            for code in range(1, len(names) + 1)
        )
        return numeric_splits + [
            SplitCandidate(column, code, code, feature_idx, INDICATOR_THRESHOLD)
            for feature_idx, (column, code) in enumerate(levels, start=len(self.edges))
        ]

    def encode(self, encoded_rows: np.ndarray) -> np.ndarray:
        """Convert a batch of encoded rows to bin codes with shape ``(num_columns, num_rows)``."""
        codes = [
            np.where(
                np.isnan(values), 0, 1 + np.searchsorted(edges, values, side="right")
            )
            for edges, values in zip(self.edges, encoded_rows.T)
        ]
        return np.array([*codes, *encoded_rows.T[len(codes) :]], self.code_type)


@contextmanager
def binned_blocks(data: ModelData, bins: Bins) -> Iterator[RDD]:
    """Yield the training rows as a cached, checkpointed RDD of blocks. An RDD is used because training runs
    hundreds of small jobs, and query planning would cost more than executing each one.

    If the shared folder is mounted, blocks are stored there until training ends and the RDD holds only their paths.
    """
    spark = data.rows.sparkSession
    ship_package(spark)

    def serialize_partition(
        batches: Iterator[pa.RecordBatch], mount: str | None
    ) -> Iterator[pa.RecordBatch]:
        binned_batches = [
            (
                bins.encode(to_matrix(batch[ENCODED_COL])),
                batch[LABEL].to_numpy() == 1,
                np.uint32(batch["ticket"]),
            )
            for batch in batches
        ]
        if binned_batches:
            block = Block(*map(np.hstack, zip(*binned_batches)))
            yield pa.record_batch(
                {
                    "block": [
                        pickle.dumps(
                            MappedBlock.write(block, mount) if mount else block
                        )
                    ]
                }
            )

    train_df = data.training_partitions(MIN_PARTITION_ROWS)
    train_df = train_df.select(
        ENCODED_COL, LABEL, draw(F.col(ID), "boosting", 0).alias("ticket")
    )
    with scratch_folder(spark) as folder:
        blocks_df = train_df.mapInArrow(
            partial(serialize_partition, mount=mounted_path(spark, folder)),
            "block binary",
        )
        blocks = blocks_df.rdd.map(lambda row: pickle.loads(row.block))
        try:
            blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
            blocks.count()
            yield blocks
        finally:
            release(spark, blocks)
