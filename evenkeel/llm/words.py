"""Vectorized word splitting for batches of texts, and 64-bit hashing of words and word sequences."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from evenkeel.llm.batches import from_binary_array

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_LONG_WORD_BYTES = 32


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def string_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty ``data[start:end]`` in 8-byte chunks. Long strings are hashed individually with xxHash."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    masks = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * np.uint64(_ODD_MULTIPLIER)
    for offset in range(0, _LONG_WORD_BYTES, 8):
        active = np.flatnonzero(lengths > offset) if offset else slice(None)
        chunk = (
            windows[starts[active] + offset]
            & masks[np.minimum(lengths[active] - offset, 8)]
        )
        hashes[active] = mix64(hashes[active] ^ chunk)
    for i in np.flatnonzero(lengths > _LONG_WORD_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a polynomial rolling hash of each span ``hashes[start : start + length]`` using prefix sums."""
    powers = np.full(len(hashes), _ODD_MULTIPLIER, np.uint64).cumprod()
    inverse_powers = np.full(
        len(hashes) + 1, pow(_ODD_MULTIPLIER, -1, 1 << 64), np.uint64
    ).cumprod()
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, split on ASCII whitespace and stored as offsets into one byte buffer.

    Word ``i`` is ``data[starts[i] : ends[i]]``. Text ``t`` contains the words from ``bounds[t]`` to ``bounds[t + 1]``.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, byte_bounds = from_binary_array(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[byte_bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return string_hashes(self.data, self.starts, self.ends)
