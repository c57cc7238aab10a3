"""Helpers for splitting, coalescing and regrouping Arrow batches within a task, and viewing them as NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list array. Nulls are treated as empty lists."""
    return list_array.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(list_array).fill_null(0).to_numpy()
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from a flat numeric array and element offsets, without copying the data."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def from_binary_array(
    values: pa.Array, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's bytes as a flat ``dtype`` array, with offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return data, (offsets - offsets[0]) // data.itemsize


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Yield each value as a Python string. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return (
        text.decode(errors="replace") if text else ""
        for text in texts.cast(pa.large_binary()).to_pylist()
    )


def iter_slices(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``target_size`` bytes (elements for list arrays) to keep intermediate arrays small."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    start_offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1]
    split_points = [*find_runs(start_offsets // target_size)[0].tolist(), len(values)]
    return (slice(start, stop) for start, stop in pairwise(split_points))


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` bytes of ``text``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], target_bytes)
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches so that each, except possibly the last, holds at least ``min_bytes`` bytes."""
    buffered, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            merged = pa.concat_batches(buffered)
            buffered = []
            buffered_bytes = 0
            yield merged
    if buffered:
        yield pa.concat_batches(buffered)


def release_memory() -> None:
    """Release unused memory to the OS. Spark keeps idle workers alive, and each would otherwise retain its peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def limit_batch_bytes(spark: SparkSession) -> None:
    """Set the session's Arrow batch byte limit unless it is already configured. Called by jobs, never by operators.

    Spark's default batch of 10,000 rows is tens of megabytes of documents, with several copies held off-heap.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def map_batches(df: DataFrame, transform: BatchTransform, schema: str) -> DataFrame:
    """Apply ``transform`` with ``mapInArrow``, releasing unused worker memory after each partition."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from transform(batches)
        release_memory()

    apply.__name__ = transform.__name__
    return df.mapInArrow(apply, schema)


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str, slice_size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` to slices of a text column and any additional columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [
                kernel(*(values[rows] for values in columns))
                for rows in iter_slices(columns[0], slice_size)
            ]
        )
        release_memory()
        return results

    return F.arrow_udf(apply, return_type)


def make_streaming_text_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, slice_size: int
) -> Callable[..., Column]:
    """Create a single-column ``make_text_udf`` variant that streams results per slice, for output larger than its input."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            kernel(texts[rows])
            for texts in batches
            for rows in iter_slices(texts, slice_size)
        )

    return F.arrow_udf(apply, return_type)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``kernel`` to batches of complete groups, sorted by ``keys`` and ``order_by``.

    Unlike ``applyInArrow``, each call processes many small groups. Keys must be non-null integers, and the
    caller must ensure that every group fits in a task's memory.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in (
            chunk
            for input_batch in batches
            for chunk in _split_batch(input_batch, BATCH_BYTES)
        ):
            last_group_start = find_runs(*(batch[key].to_numpy() for key in keys))[0][
                -1
            ]
            if (
                last_group_start
                or buffered
                and any(buffered[0][key][0] != batch[key][0] for key in keys)
            ):
                yield kernel(pa.concat_batches([*buffered, batch[:last_group_start]]))
                buffered = []
            buffered.append(batch[last_group_start:])
        if buffered:
            yield kernel(pa.concat_batches(buffered))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by), apply, schema
    )


def _split_batch(batch: pa.RecordBatch, target_bytes: int) -> Iterator[pa.RecordBatch]:
    rows_per_chunk = len(batch) * target_bytes // max(batch.nbytes, 1) + 1
    return (
        batch[start : start + rows_per_chunk]
        for start in range(0, len(batch), rows_per_chunk)
    )
