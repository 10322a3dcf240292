"""Approximate nearest neighbour search by inner product, using a forest of random-projection trees.

The trees are built from a bounded sample and broadcast, then every vector is assigned to a leaf in each tree.
Adjacent leaves are grouped into cells of bounded size, and an oversized leaf is hash-partitioned across several
cells. Each query selects leaves to probe from the forest's priority queue, is routed only to their cells, and is
scored exactly against their vectors. The number of probes is tuned by measuring recall against brute force.
"""

import logging
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.batches import to_list_array, to_matrix
from tillwatch.functions.draws import DEFAULT_SEED, random_fraction
from tillwatch.functions.numbers import finite_or_null
from tillwatch.llm.projection_forest import Forest
from tillwatch.llm.ranking import CANDIDATE_LISTS_SCHEMA, NO_HITS, Hits, Shelf, best
from tillwatch.operators.columns import named
from tillwatch.runtime import share, small_table
from tillwatch.sources.scratch import materialize

logger = logging.getLogger(__name__)

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
SAMPLE_POINTS_PER_LEAF = 4
MAX_FOREST_BYTES = 512 << 20


@dataclass(frozen=True)
class VectorIndex:
    """The broadcast forest, vector counts per leaf, and a materialized table of vectors with their leaves."""

    forest: Broadcast
    leaf_sizes: np.ndarray
    vectors: DataFrame
    width: int


def build_index(
    df: DataFrame,
    num_trees: int = 8,
    leaf_rows: int = 256,
    sample_rows: int = 20_000,
    seed: int = DEFAULT_SEED,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Build a vector index. The trees are fitted on at most ``sample_rows`` rows, which also bounds their depth.

    A row is skipped if its id is null, or its vector is null, zero or has a null or non-finite component.
    Shorter vectors are zero-padded. Other columns are ignored, and empty input produces an empty index.
    """
    valid_df = _select_valid_vectors(df, id_col, vector_col)
    norm = F.aggregate("vector", F.lit(0.0), F.hypot)
    num_rows, dim, max_norm = valid_df.agg(
        F.count("*"), F.max(F.size("vector")), F.max(norm)
    ).first()
    valid_df = _pad_vectors(valid_df, dim or 1)
    dim = dim or 1
    target_leaves = min(num_rows / leaf_rows, sample_rows / SAMPLE_POINTS_PER_LEAF / 2)
    depth = math.ceil(math.log2(max(target_leaves, 2)))
    if (num_trees << depth) * dim * 8 > MAX_FOREST_BYTES:
        raise ValueError(
            f"the forest would exceed {MAX_FOREST_BYTES} bytes; lower trees or sample_rows"
        )
    sample = (
        to_matrix(_sample(valid_df, num_rows, sample_rows, seed)["vector"])
        .astype(float)
        .reshape(-1, dim)
    )
    forest = share(
        df.sparkSession, Forest.grow(sample, max_norm or 1.0, num_trees, depth, seed)
    )

    @F.arrow_udf("array<long>")
    def assign_leaves(vectors: pa.Array) -> pa.Array:
        return to_list_array(forest.value.leaves_of(to_matrix(vectors).astype(float)))

    vectors = materialize(
        valid_df.distinct().withColumn("leaves", assign_leaves("vector"))
    )
    leaf_counts = (
        vectors.select(F.explode("leaves").alias("leaf"))
        .groupBy("leaf")
        .count()
        .toArrow()
    )
    leaf_sizes = np.zeros(num_trees << depth, np.int64)
    leaf_sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
    return VectorIndex(forest, leaf_sizes, vectors, dim)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    trial_queries: int = 200,
    cell_rows: int = 16_384,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    Each query probes as many leaves as a sample of ``trial_queries`` queries needs to reach ``recall``, and more
    if those contain too few candidates. Self-matches are excluded, and ties are broken by the smaller id. Rows
    with the same id are deduplicated, keeping the best score. Queries with an invalid id or vector return no rows.
    """
    spark = queries.sparkSession
    queries = materialize(
        _pad_vectors(
            _select_valid_vectors(queries, id_col, vector_col), index.width
        ).distinct()
    )
    num_queries = queries.count()
    if not num_queries or not index.leaf_sizes.any():
        return small_table(spark, [], RESULT_SCHEMA)
    num_probes = _estimate_probes_for_recall(
        index, _sample(queries, num_queries, trial_queries, DEFAULT_SEED), k, recall
    )
    cells = share(spark, _Cells.of(index, cell_rows))
    probes = queries.mapInArrow(
        partial(_plan_probes, index.forest, cells, num_probes, k),
        f"cell long, id long, vector {dict(queries.dtypes)['vector']}, leaves array<long>",
    )

    @F.arrow_udf("long")
    def assign_cell(leaves: pa.Array, hashes: pa.Array) -> pa.Array:
        leaves = leaves.to_numpy()
        return pa.array(
            cells.value.first[leaves] + hashes.to_numpy() % cells.value.count[leaves]
        )

    candidates = index.vectors.select("id", "vector", F.explode("leaves").alias("leaf"))
    candidates = candidates.withColumn(
        "cell", assign_cell("leaf", F.xxhash64("id", "vector"))
    )
    # Sort each cell's vectors first so they can be buffered while any number of probes are streamed against them.
    colocated = candidates.unionByName(probes, allowMissingColumns=True).repartition(
        "cell"
    )
    colocated = colocated.sortWithinPartitions("cell", F.asc_nulls_last("leaf"))
    return _merge_rankings(
        colocated.mapInArrow(partial(_rerank, k), CANDIDATE_LISTS_SCHEMA), k
    )


@dataclass(frozen=True)
class _Cells:
    """Leaf-to-cell mapping: each leaf's size, its first cell and the number of cells it spans."""

    sizes: np.ndarray
    first: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, index: VectorIndex, cell_rows: int) -> "_Cells":
        sizes = index.leaf_sizes
        # Start a new cell for each tree so that no cell contains the same vector twice.
        tree_ids = np.arange(len(sizes)) // index.forest.value.leaves_per_tree
        return cls(
            sizes,
            (np.cumsum(sizes) - sizes) // cell_rows + tree_ids,
            -(-sizes // cell_rows),
        )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        named(id_col).cast("long").alias("id"), named(vector_col).alias("vector")
    )
    all_finite = F.forall("vector", lambda value: finite_or_null(value).isNotNull())
    return vectors.filter(
        F.col("id").isNotNull()
        & all_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _pad_vectors(vectors: DataFrame, dim: int) -> DataFrame:
    zeros = F.array_repeat(F.lit(0), dim).cast(vectors.schema["vector"].dataType)
    return vectors.withColumn("vector", F.slice(F.concat("vector", zeros), 1, dim))


def _sample(vectors: DataFrame, num_rows: int, max_rows: int, seed: int) -> pa.Table:
    """Sample at most ``max_rows`` of the ``num_rows`` input rows."""
    sample_key = random_fraction(F.struct("id", "vector"), "forest", seed)
    return (
        vectors.filter(sample_key * num_rows <= max_rows + 20)
        .orderBy(sample_key)
        .limit(max_rows)
        .toArrow()
    )


def _estimate_probes_for_recall(
    index: VectorIndex, sample: pa.Table, k: int, recall: float
) -> int:
    """Find the sample queries' exact neighbours and return the number of probes needed to reach ``recall``."""
    # For exact search, put all vectors in a single leaf that every query probes.
    [probes] = (
        sample.append_column("leaves", pa.repeat([0], len(sample)))
        .combine_chunks()
        .to_batches()
    )
    probes_bc = share(index.vectors.sparkSession, probes)

    def rank_brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield best(
            (
                hits
                for batch in batches
                for hits in Shelf(batch, k).contenders(probes_bc.value)
            ),
            k,
        ).to_lists()

    candidates = index.vectors.select(
        "id", "vector", F.lit(0).alias("leaf")
    ).mapInArrow(rank_brute_force, CANDIDATE_LISTS_SCHEMA)
    # Safe to broadcast: there are at most k rows per sample query.
    ground_truth = F.broadcast(_merge_rankings(candidates, k))
    grouped_pairs = index.vectors.join(
        ground_truth, F.col("id") == F.col("vec_id")
    ).groupBy("query_id", "vec_id")
    neighbours = grouped_pairs.agg(F.min("leaves")).collect()
    probes_bc.destroy()
    neighbours_by_probe: dict[tuple[int, int], list[int]] = {}
    for neighbour_idx, (query_id, _, leaves) in enumerate(neighbours):
        for leaf in leaves:
            neighbours_by_probe.setdefault((query_id, leaf), []).append(neighbour_idx)
    leaf_iters = list(
        map(index.forest.value.visit, to_matrix(sample["vector"]).astype(float))
    )
    query_ids = sample["id"].to_pylist()
    retrieved = set()
    num_probes = 0
    while len(retrieved) < min(recall, 1) * len(neighbours):
        num_probes += 1
        for query_id, leaf_iter in zip(query_ids, leaf_iters):
            retrieved.update(neighbours_by_probe.get((query_id, next(leaf_iter)), ()))
    logger.info(
        "%d leaves a query hold %d of %d true neighbours",
        num_probes,
        len(retrieved),
        len(neighbours),
    )
    return num_probes


def _plan_probes(
    forest: Broadcast,
    cells: Broadcast,
    draws: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per (query, cell), listing the leaves to probe in that cell."""
    first_cell = cells.value.first.tolist()
    num_cells = cells.value.count.tolist()
    for batch in batches:
        for queries in pa.Table.from_batches([batch]).to_batches(
            max_chunksize=1 + 100_000 // (draws + 1)
        ):
            probe_plan: dict[tuple[int, int], list[int]] = {}
            for row_idx, query in enumerate(to_matrix(queries["vector"]).astype(float)):
                for leaf in _sample_leaves(
                    forest.value, cells.value.sizes, query, draws, k
                ):
                    for cell in range(
                        first_cell[leaf], first_cell[leaf] + num_cells[leaf]
                    ):
                        probe_plan.setdefault((row_idx, cell), []).append(leaf)
            row_indices, cell_ids = np.array(list(probe_plan)).T
            probes = queries.take(row_indices).add_column(0, "cell", pa.array(cell_ids))
            yield probes.append_column("leaves", pa.array(probe_plan.values()))


def _sample_leaves(
    forest: Forest, leaf_sizes: np.ndarray, query: np.ndarray, draws: int, k: int
) -> Iterator[int]:
    """Yield leaves until at least ``draws`` are probed and one tree has contributed more than ``k`` vectors.

    Leaves of the same tree are disjoint, so that many vectors are enough to fill the result.
    """
    candidates_per_tree, has_enough = Counter(), False
    for num_probed, leaf in enumerate(forest.visit(query), start=1):
        yield leaf
        if not has_enough:
            candidates_per_tree[leaf // forest.leaves_per_tree] += leaf_sizes[leaf]
            has_enough = max(candidates_per_tree.values()) > k
        if has_enough and num_probed >= draws:
            return


def _rerank(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` candidates per cell. Input must be sorted by cell, with probe rows last."""
    buffered, current_cell = [], None
    for batch in batches:
        for cell, start, size in zip(
            *np.unique(batch["cell"].to_numpy(), return_index=True, return_counts=True)
        ):
            if cell != current_cell:
                buffered, current_cell = [], cell
            rows = batch.slice(start, size)
            num_candidates = size - rows["leaf"].null_count
            buffered += [rows.slice(0, num_candidates)] if num_candidates else []
            if num_candidates < size and buffered:
                yield best(
                    Shelf(pa.concat_batches(buffered), k).contenders(
                        rows.slice(num_candidates)
                    ),
                    k,
                ).to_lists()


def _merge_rankings(candidates: DataFrame, k: int) -> DataFrame:
    """Merge each query's candidate lists into its top-``k`` ranking."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = NO_HITS
        for batch in batches:
            hits = best([pending, Hits.from_lists(batch)], k)
            is_last_query = hits.queries == batch["query_id"][-1].as_py()
            pending = hits.take(is_last_query)
            yield hits.take(~is_last_query).to_lists()
        yield pending.to_lists()

    merged = (
        candidates.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge, CANDIDATE_LISTS_SCHEMA)
    )
    hits = merged.select(
        "query_id", F.posexplode(F.arrays_zip("ids", "scores")).alias("place", "hit")
    )
    return hits.selectExpr(
        "query_id", "place + 1 AS rank", "hit.ids AS vec_id", "hit.scores AS score"
    )
