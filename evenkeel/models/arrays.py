"""Conversions between fixed-length Arrow lists and NumPy matrices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Just below the upper limit of glibc's dynamic mmap threshold.
_LARGE_BUFFER_BYTES = 31 * 2**20


def keep_freed_memory() -> None:
    """Make this process reuse memory freed by large arrays instead of requesting new pages from the OS each time.

    After freeing a large buffer, glibc retains free memory of up to twice that size. Other allocators are unaffected.
    """
    bytes(_LARGE_BUFFER_BYTES)


def to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list. Null elements become NaN."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def to_list_array(array: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow array, with one level of list nesting for each axis after the first."""
    if array.ndim == 1:
        return pa.array(array)
    n_rows, width, *inner_shape = array.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(
        offsets, to_list_array(array.reshape(n_rows * width, *inner_shape))
    )


def coalesce_to_min_rows(
    first_batch: pa.RecordBatch, remaining: Iterator[pa.RecordBatch], min_rows: int
) -> pa.RecordBatch:
    """Concatenate ``first_batch`` with batches from ``remaining`` until ``min_rows`` is reached or none are left."""
    batches, n_rows = [first_batch], len(first_batch)
    while n_rows < min_rows and (batch := next(remaining, None)) is not None:
        batches.append(batch)
        n_rows += len(batch)
    return pa.concat_batches(batches)
