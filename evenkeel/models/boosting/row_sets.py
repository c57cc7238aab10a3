"""Bitsets of a block's rows, packed 64 to a word so that the row sets of a whole tree fit in the CPU cache."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

import numpy as np


def to_bitset(mask: np.ndarray) -> np.ndarray:
    packed_bytes = np.packbits(mask)
    return np.concatenate(
        [packed_bytes, np.zeros(-len(packed_bytes) % 8, np.uint8)]
    ).view(np.uint64)


def bitset_cardinality(bitset: np.ndarray) -> int:
    return int(np.bitwise_count(bitset).sum())


def bitset_to_indices(bitset: np.ndarray) -> np.ndarray:
    """Return the indices of the set bits in ascending order. For a sparse bitset, only non-zero bytes are unpacked."""
    packed_bytes = bitset.view(np.uint8)
    if 2 * np.count_nonzero(is_nonzero := packed_bytes != 0) > len(packed_bytes):
        return np.unpackbits(packed_bytes).view(bool).nonzero()[0]
    byte_indices = is_nonzero.nonzero()[0]
    bit_indices = np.unpackbits(packed_bytes.take(byte_indices)).view(bool).nonzero()[0]
    return (byte_indices << 3).take(bit_indices >> 3) | bit_indices & 7


def set_index_per_row(bitsets: Sequence[np.ndarray], n_rows: int) -> np.ndarray:
    """Return the index of the bitset that contains each row. Every row must be in exactly one."""
    set_indices = np.zeros(n_rows, np.min_scalar_type(len(bitsets)))
    for bit in reversed(range((len(bitsets) - 1).bit_length())):
        bit_plane = reduce(
            or_, (bitset for index, bitset in enumerate(bitsets) if index >> bit & 1)
        )
        set_indices += set_indices
        set_indices += np.unpackbits(bit_plane.view(np.uint8), count=n_rows)
    return set_indices
