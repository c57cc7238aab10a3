"""Pack tokenized documents into training sequences using Karmarkar-Karp multiway differencing.

Each task packs its own partition, in pools of about two million tokens, so neither texts nor token ids are shuffled.
A pool fills hundreds of context windows and wastes less than one, plus any imbalance that differencing cannot remove.
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.batches import (
    lengths_to_offsets,
    from_binary_array,
    map_batches,
    coalesce_batches,
    release_memory,
    to_binary_array,
    to_list_array,
)
from evenkeel.llm.tables import select_id_and_text, repartition_if_small
from evenkeel.llm.tokens import ID, Tokenization

POOL_WINDOWS = 500
SEQUENCE_SCHEMA = """sequence_id long, n_tokens long, input_ids binary,
    pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"""

Piece = tuple[int, int]


def pack_documents(
    documents: DataFrame,
    tokenizer_config: Tokenization,
    capacity: int = 4096,
    pad_id: int = 0,
    max_padding: float = 0.01,
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``n_tokens``, ``input_ids``, ``pieces`` and ``doc_ids``.

    ``input_ids`` are little-endian unsigned 32-bit integers, padded to ``capacity`` unless ``n_tokens`` is a power
    of two. A piece is ``length`` tokens of a document, beginning at ``start`` and stored at ``offset`` in the sequence.
    Every token belongs to exactly one piece. Documents are split at multiples of ``capacity``, and elsewhere only if
    unsplit pieces would exceed the minimum window count by more than the fraction ``max_padding``. All splitting
    happens before the final differencing pass. Sequence ids are unique but not consecutive.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields only the end token.
    Pieces of equal length are processed in row order. Empty input produces no sequences. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one id.")
    tokenize = tokenizer_config.for_tasks(documents.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = TaskContext.get().partitionId() << 32
        for pool in coalesce_batches(
            tokenize(batches), POOL_WINDOWS * capacity * ID.itemsize
        ):
            sequences = _pack_pool(
                pool, next_sequence_id, capacity, pad_id, max_padding
            )
            next_sequence_id += len(sequences)
            yield sequences
            release_memory()

    sequences = map_batches(
        repartition_if_small(select_id_and_text(documents)),
        pack_partition,
        SEQUENCE_SCHEMA,
    )
    return sequences.withColumn("doc_ids", F.col("pieces.doc_id"))


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``sequence_id`` and its slice of token ``ids``."""
    pieces = sequences.select("sequence_id", "input_ids", F.inline("pieces"))
    byte_offset, byte_length = (
        (F.col(name) * ID.itemsize).cast("int") for name in ("offset", "length")
    )
    return pieces.withColumn(
        "ids", F.substring("input_ids", byte_offset + 1, byte_length)
    ).drop("input_ids")


def partition_by_differencing(
    lengths: Sequence[int], n_windows: int
) -> list[tuple[int, list[int]]]:
    """Partition items into ``n_windows`` balanced windows, returning the load and items of each non-empty one.

    Each item starts as its own partial partition. The two partitions with the largest spread between their heaviest
    and lightest windows are merged, pairing heavy windows with light ones to cancel the imbalance, until one remains.
    A partition stores only its non-empty windows, in a heap, so the cost of a merge depends on the smaller one's size.
    """
    partitions = [
        (-length, item, length, [(length, [item])])
        for item, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, tiebreaker, left_max_load, left), (_, _, right_max_load, right) = (
            heapq.heappop(partitions),
            heapq.heappop(partitions),
        )
        windows, incoming = (left, right) if len(left) >= len(right) else (right, left)
        incoming.sort(reverse=True)
        for i in range(n_windows - len(windows), len(incoming)):
            load, items = heapq.heappop(windows)
            items.extend(incoming[i][1])
            incoming[i] = (load + incoming[i][0], items)
        for window in incoming:
            heapq.heappush(windows, window)
        max_load = max(left_max_load, right_max_load, max(incoming)[0])
        min_load = windows[0][0] if len(windows) == n_windows else 0
        heapq.heappush(partitions, (min_load - max_load, tiebreaker, max_load, windows))
    return partitions[0][3] if partitions else []


def pack_windows(
    pieces: list[Piece], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Pack ``(start, length)`` pieces, each shorter than ``capacity``, into windows of at most ``capacity`` tokens.

    The window count starts at its lower bound and increases until no window exceeds the capacity.
    """
    pieces = _split_pieces_to_fit(pieces, capacity, max_padding)
    lengths = [length for _, length in pieces]
    for n_windows in count(-(-sum(lengths) // capacity)):
        windows = partition_by_differencing(lengths, n_windows)
        if all(load <= capacity for load, _ in windows):
            return [[pieces[item] for item in items] for _, items in windows]


def _split_pieces_to_fit(
    pieces: list[Piece], capacity: int, max_padding: float
) -> list[Piece]:
    """Split long pieces in two until all pieces fit in the number of windows that ``max_padding`` allows.

    Each iteration runs a trial partitioning, then shortens the longest piece of each overfull window by the overflow
    plus half the free space of the emptiest window. Splitting off only the overflow can take hundreds of iterations.
    """
    pieces, n_tokens = list(pieces), sum(length for _, length in pieces)
    max_windows = max(
        -(-n_tokens // capacity), int(n_tokens * (1 + max_padding)) // capacity
    )
    while True:
        lengths = [length for _, length in pieces]
        windows = partition_by_differencing(lengths, max_windows)
        if not (
            overfull := [(load, items) for load, items in windows if load > capacity]
        ):
            return pieces
        margin = (capacity - min(windows)[0]) // 2
        for load, items in overfull:
            start, length = pieces[longest_idx := max(items, key=lengths.__getitem__)]
            head_length = length - min(load - capacity + margin, length // 2)
            pieces[longest_idx] = start, head_length
            pieces.append((start + head_length, length - head_length))


def _pack_pool(
    pool: pa.RecordBatch,
    first_sequence_id: int,
    capacity: int,
    pad_id: int,
    max_padding: float,
) -> pa.RecordBatch:
    token_ids, doc_offsets = from_binary_array(pool["ids"], ID)
    doc_spans = pairwise(doc_offsets.tolist())
    chunks = [
        (piece_start, min(capacity, end - piece_start))
        for start, end in doc_spans
        for piece_start in range(start, end, capacity)
    ]
    windows = [[piece] for piece in chunks if piece[1] == capacity]
    windows += pack_windows(
        [piece for piece in chunks if piece[1] < capacity], capacity, max_padding
    )

    piece_starts, lengths = np.array(list(chain.from_iterable(windows))).T
    piece_offsets = lengths_to_offsets(list(map(len, windows)))
    token_offsets = lengths_to_offsets(lengths)
    n_tokens = np.diff(token_offsets[piece_offsets])
    window_indices = np.repeat(np.arange(len(windows)), np.diff(piece_offsets))
    offsets_in_window = (
        token_offsets[:-1] - token_offsets[piece_offsets[window_indices]]
    )
    padded_offsets = lengths_to_offsets(
        np.where(np.bitwise_count(n_tokens) == 1, n_tokens, capacity)
    )
    padded_ids = np.full(padded_offsets[-1], pad_id, ID)
    for dst, src, length in zip(
        padded_offsets[window_indices] + offsets_in_window, piece_starts, lengths
    ):
        padded_ids[dst : dst + length] = token_ids[src : src + length]

    doc_indices = np.searchsorted(doc_offsets, piece_starts, "right") - 1
    fields = [
        pool["doc_id"].take(doc_indices),
        piece_starts - doc_offsets[doc_indices],
        lengths,
        np.diff(doc_offsets)[doc_indices],
        offsets_in_window,
    ]
    pieces = pa.StructArray.from_arrays(
        fields, ["doc_id", "start", "length", "doc_tokens", "offset"]
    )
    return pa.record_batch(
        {
            "sequence_id": first_sequence_id + np.arange(len(windows)),
            "n_tokens": n_tokens,
            "input_ids": to_binary_array(padded_ids, padded_offsets),
            "pieces": to_list_array(pieces, piece_offsets),
        }
    )
