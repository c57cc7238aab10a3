"""Count n-grams of word ids exactly by merging counting quotient filters (Pandey et al., 2017) in Spark.

The ids of an n-gram are packed into one key, which is permuted so that its leading bits, the quotient, are uniformly
distributed. A filter tracks occupied quotients in a bitmap. Its slots are sorted, and each stores a key's full
remainder, a run-end bit and a small counter; larger counts go to an overflow list. No key bits are dropped and the
permutation is invertible, so counts are exact and the n-grams can be recovered.

Because a filter is sorted, it can be range-partitioned by key without being rebuilt, and one task merges the same
range from many shards. Fan-in and fan-out per task are limited to a few hundred parts; with more shards than that,
the merge uses additional levels. An n-gram takes one slot per part regardless of its frequency.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.batches import (
    lengths_to_offsets,
    from_binary_array,
    map_batches,
    map_groups,
    find_runs,
    to_binary_array,
    to_list_array,
)
from evenkeel.llm.words import mix64

# Quotient bits per filter, excluding the shared key prefix. A filter is sized for about 2 ** FILTER_BITS keys.
FILTER_BITS = 19
FAN_OUT_BITS = 8
MIN_RANGE_BITS = 4
MIN_COUNTER_BITS = 3

_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_PARTS = "origin long, key_range long, occupied binary, slots binary, overflow binary"
_COUNTED = "ids array<long>, count long, head long"


class Tally(NamedTuple):
    """Distinct keys in ascending order, one per column of ``keys``, with their counts."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray | None = None) -> "Tally":
        """Aggregate counts by key. Keys passed with counts form sorted runs, which a stable sort only has to merge."""
        if counts is None and len(keys) == 1:
            keys = np.sort(keys)
        else:
            order = np.lexsort(keys[::-1])
            keys = keys[:, order]
            counts = None if counts is None else counts[order]
        starts, lengths = find_runs(*keys)
        return cls(
            keys[:, starts],
            lengths if counts is None else np.add.reduceat(counts, starts),
        )


@dataclass(frozen=True)
class KeyPermutation:
    """Invertible mapping from n-grams of ids below ``2 ** id_bits`` to keys.

    The first row of a key is its head: as many ids as fit in 64 bits, mixed with a hash of the remaining ids. The
    remaining ids follow unchanged, as in a Feistel round, and are therefore part of the remainder.
    """

    n: int
    id_bits: int
    range_bits: int

    @classmethod
    def sized_for(cls, n: int, max_id: int, n_occurrences: int) -> "KeyPermutation":
        """Create a permutation with enough key ranges for the occurrences in each range to fit one filter."""
        return cls(
            n,
            max(max_id.bit_length(), 1),
            max((n_occurrences >> FILTER_BITS).bit_length(), MIN_RANGE_BITS),
        )

    @property
    def n_packed(self) -> int:
        return min(self.n, 64 // self.id_bits)

    @property
    def head_bits(self) -> int:
        """Bit width of the head: enough for the packed ids and for a full byte of the quotient bitmap per range."""
        return max(self.n_packed * self.id_bits, self.range_bits + 3)

    def keys(self, ngrams: np.ndarray) -> np.ndarray:
        """Encode n-grams, one per column, as keys."""
        ngrams = ngrams.astype(np.uint64)
        head = ngrams[0]
        tail_ids = ngrams[self.n_packed :]
        for ids in ngrams[1 : self.n_packed]:
            head = head << self.id_bits | ids
        return np.vstack(
            [self._scrambled(head ^ self._hash(tail_ids), _MULTIPLIERS), tail_ids]
        )

    def ngrams(self, keys: np.ndarray) -> np.ndarray:
        """Decode keys into n-grams. This is the inverse of ``keys``."""
        inverses = [
            pow(multiplier, -1, 1 << 64) for multiplier in reversed(_MULTIPLIERS)
        ]
        packed = self._scrambled(keys[0], inverses) ^ self._hash(keys[1:])
        shifts = np.arange(self.n_packed, dtype=np.uint64)[::-1, None] * self.id_bits
        return np.vstack([packed >> shifts & (1 << self.id_bits) - 1, keys[1:]]).astype(
            np.int64
        )

    def _hash(self, tail_ids: np.ndarray) -> np.ndarray:
        hashes = np.zeros(1, np.uint64)
        for ids in tail_ids:
            hashes = mix64(hashes ^ ids)
        return hashes >> 64 - self.head_bits

    def _scrambled(self, head: np.ndarray, multipliers) -> np.ndarray:
        """Mix bits reversibly: odd multipliers have modular inverses, and a half-width xorshift is its own inverse."""
        shift = (self.head_bits + 1) // 2
        mask = (1 << self.head_bits) - 1
        for multiplier in multipliers:
            head = (head ^ head >> shift) * np.uint64(multiplier) & mask
        return head ^ head >> shift


@dataclass(frozen=True)
class FilterLayout:
    """Binary layout of filters whose keys share ``shared_bits`` leading bits, partitioned by ``part_bits``."""

    permutation: KeyPermutation
    shared_bits: int
    part_bits: int

    @property
    def remainder_bits(self) -> int:
        return max(self.permutation.head_bits - self.shared_bits - FILTER_BITS, 0)

    @property
    def quotients_per_part(self) -> int:
        return 1 << self.permutation.head_bits - self.remainder_bits - self.part_bits

    @property
    def field_bytes(self) -> list[int]:
        """Byte width of each slot field: the head remainder with its run-end bit and counter, then each tail id."""
        n_tail_ids = self.permutation.n - self.permutation.n_packed
        id_bytes = math.ceil(self.permutation.id_bits / 8)
        return [
            math.ceil((self.remainder_bits + 1 + MIN_COUNTER_BITS) / 8),
            *[id_bytes] * n_tail_ids,
        ]

    def parts(self, tally: Tally, origin: int) -> pa.RecordBatch:
        """Serialise key counts as a filter, with one row per non-empty key range."""
        rem_bits = self.remainder_bits
        n_quotients = self.quotients_per_part
        quotients = (tally.keys[0] >> rem_bits).astype(np.int64)
        starts, lengths = find_runs(quotients // n_quotients)
        occupied = np.zeros(len(starts) * n_quotients, bool)
        occupied[
            np.repeat(np.arange(len(starts)) * n_quotients, lengths)
            + quotients % n_quotients
        ] = True
        is_run_end = np.diff(quotients, append=-1) != 0
        is_overflow = tally.counts >> 8 * self.field_bytes[0] - rem_bits - 1 > 0
        metadata = (np.where(is_overflow, 0, tally.counts) << 1 | is_run_end).astype(
            np.uint64
        )
        fields = zip(
            [
                metadata << rem_bits | tally.keys[0] & (1 << rem_bits) - 1,
                *tally.keys[1:],
            ],
            self.field_bytes,
        )
        slots = np.hstack(
            [
                values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size]
                for values, size in fields
            ]
        )
        offsets = lengths_to_offsets(lengths)
        return pa.record_batch(
            {
                "origin": np.full(len(starts), origin),
                "key_range": quotients[starts] // n_quotients,
                "occupied": to_binary_array(
                    np.packbits(occupied), np.arange(len(offsets)) * (n_quotients // 8)
                ),
                "slots": to_binary_array(slots.ravel(), offsets * slots.shape[1]),
                "overflow": to_binary_array(
                    tally.counts[is_overflow], lengths_to_offsets(is_overflow)[offsets]
                ),
            }
        )

    def merged(self, parts: pa.RecordBatch) -> Tally:
        """Deserialise the filter parts and sum their counts by key."""
        rem_bits = self.remainder_bits
        n_quotients = self.quotients_per_part
        slots = from_binary_array(parts["slots"])[0].reshape(-1, sum(self.field_bytes))
        fields = np.zeros((len(self.field_bytes), len(slots), 8), np.uint8)
        for field, start, size in zip(
            fields, lengths_to_offsets(self.field_bytes), self.field_bytes
        ):
            field[:, :size] = slots[:, start : start + size]
        keys = fields.view("<u8")[:, :, 0]
        metadata = (keys[0] >> rem_bits).astype(np.int64)
        rows, positions = np.divmod(
            np.flatnonzero(np.unpackbits(from_binary_array(parts["occupied"])[0])),
            n_quotients,
        )
        quotients = (
            parts["key_range"].to_numpy()[rows] * n_quotients + positions
        ).astype(np.uint64)
        # Rank/select lookup: the number of run ends before a slot is the index of its occupied quotient.
        keys[0] = (
            quotients[lengths_to_offsets(metadata & 1)[:-1]] << rem_bits
            | keys[0] & (1 << rem_bits) - 1
        )
        counts = metadata >> 1
        counts[counts == 0] = from_binary_array(parts["overflow"], np.int64)[0]
        return Tally.of(keys, counts)


def count_ngrams(
    shards: DataFrame,
    extract_ngrams: Callable[[pa.RecordBatch], np.ndarray],
    permutation: KeyPermutation,
    min_count: int = 1,
) -> DataFrame:
    """Return the ``ids``, exact ``count`` and key ``head`` of each n-gram that occurs at least ``min_count`` times.

    ``shards`` must have a numeric ``shard`` column. ``extract_ngrams`` converts one row to n-grams, one per column.
    """
    n_levels = math.ceil(permutation.range_bits / FAN_OUT_BITS)
    level_bits = [
        permutation.range_bits * level // n_levels for level in range(n_levels + 1)
    ]
    layouts = [
        FilterLayout(permutation, *pair) for pair in zip(level_bits, level_bits[1:])
    ]

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            yield layouts[0].parts(
                Tally.of(permutation.keys(extract_ngrams(shard))),
                shard["shard"][0].as_py(),
            )

    df = map_batches(shards, build_filters, _PARTS)
    for layout, next_layout in zip(layouts, [*layouts[1:], None]):
        # Hash origins into as many buckets as each range has subranges left to split into, to keep merges balanced.
        bucket = F.pmod(
            F.xxhash64("origin"), F.lit(1 << permutation.range_bits - layout.part_bits)
        )
        finish = (
            next_layout.parts
            if next_layout
            else partial(_select_frequent_ngrams, permutation, min_count)
        )
        merge_fn = partial(_merge_filter_groups, layout, finish)
        schema = _PARTS if next_layout else _COUNTED
        df = map_groups(
            df.withColumn("origin", bucket), ["key_range", "origin"], merge_fn, schema
        )
    return df


def _merge_filter_groups(
    layout: FilterLayout, finish: Callable, parts: pa.RecordBatch
) -> pa.RecordBatch:
    origins = parts["origin"].to_numpy()
    groups = zip(*find_runs(parts["key_range"].to_numpy(), origins))
    return pa.concat_batches(
        [
            finish(layout.merged(parts.slice(start, size)), origins[start])
            for start, size in groups
        ]
    )


def _select_frequent_ngrams(
    permutation: KeyPermutation, min_count: int, tally: Tally, origin: int
) -> pa.RecordBatch:
    mask = tally.counts >= min_count
    ids = to_list_array(
        permutation.ngrams(tally.keys[:, mask]).T.ravel(),
        np.arange(mask.sum() + 1) * permutation.n,
    )
    return pa.record_batch(
        {
            "ids": ids,
            "count": tally.counts[mask],
            "head": tally.keys[0, mask].view(np.int64),
        }
    )
