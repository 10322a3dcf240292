"""A k-nearest-neighbour join that avoids comparing all pairs.

1. A k-d tree, built from samples, partitions the space into cells with roughly equal point counts.
2. Each query is shuffled to its own cell. The distance to its k-th nearest point there is an upper bound.
3. The query is then sent to the few other cells within that bound, and the results are merged.

Duplicates of a point are capped at k + 1 targets, since larger ids can never win a tie. A cell that
receives too many queries is sharded across several tasks to limit skew.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.batches import to_list_array, to_matrix
from tillwatch.functions.draws import random_fraction, random_index
from tillwatch.operators.cell_search import CellSearch, Points
from tillwatch.operators.kdtree import KdTree
from tillwatch.runtime import partition_count, share
from tillwatch.sources.scratch import materialize

CELL_POINTS_SETTING = "spark.tillwatch.cellPoints"
MIN_CELL_POINTS, MAX_CELL_POINTS = 4_096, 131_072
# Caps the broadcast tree at 4 million splits of 20 bytes; beyond that the cells get larger instead.
MAX_TREE_DEPTH = 22
LEVELS_PER_SCAN = 8
SAMPLES_PER_CELL = 256
QUERIES_PER_BATCH = 32_768

_POINT_COLUMNS = ("id", "vector", "tags")
_RESULT_SCHEMA = """id bigint, vector array<double>, tags array<string>, bound double,
    neighbour_ids array<bigint>, squares array<double>, other_cells array<bigint>"""


class NeighbourSearch:
    """Spatial index for finding the ``k`` nearest points by Euclidean distance. Ties go to the smaller id.

    ``points_df`` has a unique ``id``, a ``vector`` of finite doubles and, optionally, ``tags``: the
    point's categorical values. Each mismatched tag adds ``mismatch_cost`` to the squared distance.
    The points are read several times; materialize them first if they are expensive to compute.

    The search is exact when ``reach`` is 1. A smaller value only searches regions within that fraction
    of the distance bound, so a reported neighbour is at most ``1 / reach`` times as far as the true one.
    """

    def __init__(
        self,
        points_df: DataFrame,
        k: int,
        mismatch_cost: float = 0.0,
        reach: float = 1.0,
    ):
        if k < 1 or not 0 < reach <= 1:
            raise ValueError("k must be positive and reach must lie in (0, 1]")
        spark = points_df.sparkSession
        self.k = k
        self.mismatch_cost = mismatch_cost
        self.reach = reach
        self.cell_points = int(
            spark.conf.get(CELL_POINTS_SETTING, str(MAX_CELL_POINTS))
        )
        targets_df = _limit_duplicates(_as_points(points_df), k + 1)
        target_count = targets_df.count()
        num_cells = partition_count(
            spark, target_count, MIN_CELL_POINTS, self.cell_points
        )
        self.tree = _grow_tree(
            targets_df,
            target_count,
            min(math.ceil(math.log2(num_cells)), MAX_TREE_DEPTH),
        )
        self.targets = targets_df.select("*", _assign_cell(self.tree))

    def nearest(self, queries_df: DataFrame) -> DataFrame:
        """Return ``(id, rank, neighbour_id, distance)`` rows for each query, excluding self-matches."""
        own_cell_df = _as_points(queries_df).select(
            "*", _assign_cell(self.tree), F.lit(math.inf).alias("bound")
        )
        results_df = self._search(own_cell_df, self.tree)
        if self.tree.value.depth:
            has_other_cells = F.size("other_cells") > 0
            results_df = materialize(
                results_df.withColumn(
                    "vector", F.when(has_other_cells, F.col("vector"))
                )
            )
            other_cells_df = results_df.select(
                *_POINT_COLUMNS, F.explode("other_cells").alias("cell"), "bound"
            )
            results_df = results_df.unionByName(self._search(other_cells_df, None))
        distance_window = Window.partitionBy("id").orderBy("squares", "neighbour_ids")
        return (
            results_df.select("id", F.inline(F.arrays_zip("neighbour_ids", "squares")))
            .withColumn("rank", F.row_number().over(distance_window))
            .filter(F.col("rank") <= self.k)
            .select("id", "rank", "neighbour_ids", F.sqrt("squares"))
            .toDF("id", "rank", "neighbour_id", "distance")
        )

    def _search(
        self, cell_queries_df: DataFrame, routing_tree: Broadcast | None
    ) -> DataFrame:
        """Run each query against its assigned cell's targets, sharding cells to bound the group size."""
        num_shards = F.ceil(F.count("*") / (2 * self.cell_points)).alias("shards")
        # Safe to broadcast: at most one row per cell, and the tree depth limits the number of cells.
        shard_counts_df = F.broadcast(
            materialize(cell_queries_df.groupBy("cell").agg(num_shards))
        )
        queries_df = cell_queries_df.join(shard_counts_df, "cell")
        targets_df = self.targets.join(shard_counts_df, "cell")
        all_shards = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
        make_search = partial(
            CellSearch, k=self.k, mismatch_cost=self.mismatch_cost, reach=self.reach
        )
        return (
            queries_df.withColumn(
                "shard", random_index(F.col("id"), "shard", 0, F.col("shards"))
            )
            .unionByName(
                targets_df.withColumn("shard", all_shards), allowMissingColumns=True
            )
            .groupBy("cell", "shard")
            .applyInArrow(
                lambda group: pa.concat_tables(
                    _search_cell(group, make_search, routing_tree)
                ),
                _RESULT_SCHEMA,
            )
        )


def _as_points(rows: DataFrame) -> DataFrame:
    tags = F.col("tags") if "tags" in rows.columns else F.array().cast("array<string>")
    return rows.select("id", "vector", tags.alias("tags"))


def _limit_duplicates(points_df: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids among the duplicates of each point, identified by a 128-bit hash."""
    tags_json = F.to_json("tags")
    hashed_df = points_df.withColumns(
        {salt: F.xxhash64(F.lit(salt), "vector", tags_json) for salt in ("a", "b")}
    )
    # Spark also applies the rank limit before the shuffle, so a heavily duplicated point cannot overload one task.
    duplicate_rank = F.row_number().over(Window.partitionBy("a", "b").orderBy("id"))
    ranked_df = hashed_df.select(
        "a", "b", F.col("id").alias("last_id"), duplicate_rank.alias("copy_no")
    )
    if not (
        cutoffs_df := materialize(ranked_df.filter(F.col("copy_no") == max_copies))
    ).count():
        return points_df
    return materialize(
        hashed_df.join(cutoffs_df, ["a", "b"], "left")
        .filter(F.col("last_id").isNull() | (F.col("id") <= F.col("last_id")))
        .select(*_POINT_COLUMNS)
    )


def _assign_cell(tree: Broadcast) -> Column:
    @F.arrow_udf("bigint")
    def find_leaf(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        return pa.array(tree.value.leaves(ids.to_numpy(), to_matrix(vectors)))

    if not tree.value.depth:
        # A literal 0 would turn the joins on the cell column into nested loop joins.
        return (F.col("id") * 0).alias("cell")
    # A non-nullable join key stops Spark from evaluating the UDF again in an inferred not-null filter.
    return F.coalesce(find_leaf("id", "vector"), F.lit(0)).alias("cell")


def _grow_tree(targets_df: DataFrame, total: int, depth: int) -> Broadcast:
    """Build the k-d tree several levels per scan, splitting each leaf in a task using a sample of its points."""
    spark = targets_df.sparkSession
    tree = share(spark, KdTree.blank())
    while (levels := min(depth - tree.value.depth, LEVELS_PER_SCAN)) > 0:
        num_leaves = 1 << tree.value.depth
        sample_fraction = (num_leaves << levels) * SAMPLES_PER_CELL / total
        subtree_table = (
            targets_df.filter(
                random_fraction(F.col("id"), "cells", num_leaves) < sample_fraction
            )
            .select("id", "vector", _assign_cell(tree))
            .groupBy("cell")
            .applyInArrow(
                lambda sample: _grow_subtree(sample, levels),
                "cell bigint, axis array<int>, cut array<double>, tie array<bigint>",
            )
            .toArrow()
        )
        subtrees = map(
            KdTree,
            *(to_matrix(subtree_table[field]) for field in ("axis", "cut", "tie")),
        )
        subtree_by_leaf, empty_subtree = dict(
            zip(subtree_table["cell"].to_pylist(), subtrees)
        ), KdTree.blank(levels)
        tree = share(
            spark,
            tree.value.graft(
                [subtree_by_leaf.get(leaf, empty_subtree) for leaf in range(num_leaves)]
            ),
        )
    return tree


def _grow_subtree(sample: pa.Table, levels: int) -> pa.Table:
    sample = sample.sort_by("id")
    subtree = KdTree.grow(sample["id"].to_numpy(), to_matrix(sample["vector"]), levels)
    fields = {
        name: to_list_array(getattr(subtree, name)[None])
        for name in ("axis", "cut", "tie")
    }
    return pa.table({"cell": sample["cell"][:1], **fields})


def _search_cell(
    group: pa.Table, make_search, routing_tree: Broadcast | None
) -> Iterator[pa.Table]:
    """Find neighbours for the queries of one cell and shard. Rows with a null bound are the targets.

    If ``routing_tree`` is given, each result also lists the other cells that may hold closer neighbours.
    """
    group = group.sort_by("id")
    tags = (
        group["tags"]
        .combine_chunks()
        .flatten()
        .dictionary_encode(null_encoding="encode")
    )
    tag_codes = tags.indices.to_numpy().reshape(len(group), len(tags) // len(group))
    points = Points(group["id"].to_numpy(), to_matrix(group["vector"]), tag_codes)
    initial_bounds = group["bound"].to_numpy()
    search = make_search(points.take(np.isnan(initial_bounds)))
    query_indices = np.flatnonzero(~np.isnan(initial_bounds))
    for batch_indices in np.array_split(
        query_indices, 1 + len(query_indices) // QUERIES_PER_BATCH
    ):
        queries = points.take(batch_indices)
        with np.errstate(over="ignore", invalid="ignore"):
            neighbours, bounds = search.nearest(queries, initial_bounds[batch_indices])
            tree = routing_tree.value if routing_tree else KdTree.blank()
            other_cells = tree.other_leaves(
                queries.ids, queries.vectors, bounds * search.reach**2
            )
        yield pa.table(
            {name: group[name].take(batch_indices) for name in _POINT_COLUMNS}
            | {
                "bound": bounds,
                "neighbour_ids": _to_list_array(
                    neighbours.rows, neighbours.ids, len(batch_indices)
                ),
                "squares": _to_list_array(
                    neighbours.rows, neighbours.squares, len(batch_indices)
                ),
                "other_cells": _to_list_array(*other_cells, len(batch_indices)),
            }
        )


def _to_list_array(rows: np.ndarray, values: np.ndarray, num_rows: int) -> pa.Array:
    """Group ``values`` by their row index in ``rows`` into a list array of length ``num_rows``."""
    order = np.argsort(rows, kind="stable")
    offsets = np.searchsorted(rows[order], np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values[order])
