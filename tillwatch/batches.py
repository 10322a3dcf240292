"""Executor-side helpers for resizing batches and converting between Arrow list arrays and NumPy matrices."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

COALESCE_TARGET_BYTES = 24 << 20


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list. Numeric nulls become NaN."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Select rows by indices known to be valid, skipping bounds checks that can cost more than the read."""
    return values.take(places, 0, mode="wrap")


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return contiguous slices whose item sizes sum to about ``target_size``. Items are never split."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Concatenate consecutive batches into tables of bounded size, for operations that benefit from larger inputs."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= COALESCE_TARGET_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
