"""Exact inner products and each query's best candidates, on blocks of vectors inside tasks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.batches import to_matrix

CANDIDATE_LISTS_SCHEMA = "query_id long, ids array<long>, scores array<double>"
BLOCK_CELLS = 1 << 22


class Hits(NamedTuple):
    """Pairs of a query and a candidate, with their scores."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def from_lists(cls, batch: pa.RecordBatch) -> "Hits":
        """Read rows of ``LISTS_SCHEMA``."""
        queries = batch["query_id"].take(pc.list_parent_indices(batch["ids"]))
        return cls(
            queries.to_numpy(),
            batch["ids"].flatten().to_numpy(),
            batch["scores"].flatten().to_numpy(),
        )

    def to_lists(self) -> pa.RecordBatch:
        """One row of ``LISTS_SCHEMA`` per query; the pairs must be sorted by query."""
        queries, starts = np.unique(self.queries, return_index=True)
        offsets = np.append(starts, len(self.ids)).astype(np.int32)
        ids, scores = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (self.ids, self.scores)
        )
        return pa.record_batch({"query_id": queries, "ids": ids, "scores": scores})

    def take(self, chosen: np.ndarray) -> "Hits":
        """The pairs at these positions, or under this mask."""
        return Hits(*(values[chosen] for values in self))


NO_HITS = Hits(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))


def best(found: Iterable[Hits], k: int) -> Hits:
    """Each query's ``k`` best distinct candidates but itself, sorted by query, falling score and id."""
    pending = [NO_HITS]
    size = 0
    limit = BLOCK_CELLS // 8
    for hits in found:
        pending.append(hits)
        size += len(hits.ids)
        if size > limit:
            pending = [_merge_top_k(pending, k)]
            size = len(pending[0].ids)
            limit = max(limit, 2 * size)
    return _merge_top_k(pending, k)


class Shelf:
    """Rows of ``id``, ``vector`` and ``leaf``, sorted by leaf, that a task holds for queries to visit."""

    def __init__(self, rows: pa.RecordBatch, k: int):
        ids = rows["id"].to_numpy()
        vectors = to_matrix(rows["vector"])
        # One more than k, for the query's own row, and one for each row that repeats an id.
        self.wanted = k + 1 + len(ids) - len(np.unique(ids))
        kept = _limit_duplicate_vectors(ids, vectors, self.wanted)
        self.leaves = rows["leaf"].to_numpy()[kept]
        self.ids = ids[kept]
        self.vectors = vectors[kept].astype(float)
        self.rounding = 1e-15 * vectors.shape[1] * np.abs(self.vectors).max()

    def contenders(self, visitors: pa.RecordBatch) -> Iterator[Hits]:
        """``Hits`` that include each visitor's ``k`` best in its ``leaves``.

        Matrix products pick them. Their rounding depends on the shape of the block, so the scores are summed
        again in the order of the coordinates: equal vectors then tie exactly, wherever they are found.
        """
        for block in _block_slices(len(visitors), len(self.ids)):
            query_ids = visitors["id"][block].to_numpy()
            queries = to_matrix(visitors["vector"][block]).astype(float)
            askers, found = self._shortlist(queries, visitors["leaves"][block])
            for pairs in _block_slices(len(askers), 16 * queries.shape[1]):
                scores = (
                    np.cumsum(
                        queries[askers[pairs]] * self.vectors[found[pairs]], axis=1
                    )[:, -1]
                    + 0.0
                )
                yield Hits(query_ids[askers[pairs]], self.ids[found[pairs]], scores)

    def _shortlist(
        self, queries: np.ndarray, leaves: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a row that reaches its bar. The bar rises from leaf to leaf."""
        drawn = leaves.flatten().to_numpy()
        drawer = pc.list_parent_indices(leaves).to_numpy()
        top = np.full((len(queries), self.wanted), -np.inf)
        slack = self.rounding * np.abs(queries).sum(axis=1)
        passed = [NO_HITS]
        for leaf in np.intersect1d(drawn, self.leaves):
            asking, (start, stop) = drawer[drawn == leaf], np.searchsorted(
                self.leaves, [leaf, leaf + 1]
            )
            products = queries[asking] @ self.vectors[start:stop].T
            top[asking] = np.partition(
                np.hstack([top[asking], products]), -self.wanted, axis=1
            )[:, -self.wanted :]
            rows, columns = np.nonzero(
                ~(products < (top[asking, 0] - slack[asking])[:, None])
            )
            passed.append(Hits(asking[rows], start + columns, products[rows, columns]))
        askers, found, products = map(np.concatenate, zip(*passed))
        stays = ~(products < top[askers, 0] - slack[askers])
        return askers[stays], found[stays]


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, wanted: int
) -> np.ndarray:
    """The positions worth ranking: of equal vectors, only those with the smallest ids can be among anyone's best."""
    as_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    kinds = np.unique(as_bytes, return_inverse=True)[1]
    order = np.lexsort((ids, kinds))
    return np.sort(order[_rank_within_group(kinds[order]) < wanted])


def _merge_top_k(parts: list[Hits], k: int) -> Hits:
    hits = Hits(*map(np.concatenate, zip(*parts)))
    hits = hits.take(np.lexsort((hits.ids, -hits.scores, hits.queries)))
    by_pair = np.lexsort((hits.ids, hits.queries))
    usable = hits.queries != hits.ids
    usable[
        by_pair[1:][
            (np.diff(hits.queries[by_pair]) == 0) & (np.diff(hits.ids[by_pair]) == 0)
        ]
    ] = False
    hits = hits.take(usable)
    return hits.take(_rank_within_group(hits.queries) < k)


def _rank_within_group(ordered: np.ndarray) -> np.ndarray:
    return np.arange(len(ordered)) - np.searchsorted(ordered, ordered)


def _block_slices(rows: int, width: int) -> list[slice]:
    step = max(BLOCK_CELLS // width, 1)
    return [slice(start, start + step) for start in range(0, rows, step)]
