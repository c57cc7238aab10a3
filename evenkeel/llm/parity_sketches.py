"""Executor-side steps of the Jaccard join: shingling, parity sketch block keys and pair verification."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenkeel.llm.batches import (
    lengths_to_offsets,
    from_binary_array,
    concat_ranges,
    find_runs,
    split_batches,
    to_list_array,
)
from evenkeel.llm.words import Words, mix64, span_hashes

SKETCH_BITS_PER_SHINGLE = 8
# A cell with at least this many sets has enough pairs to justify counting shingle frequencies first.
MIN_COUNTED_SETS = 300
SKETCH_SCHEMA = "doc_id long, n_shingles long, band long, own_band boolean, spare long, keys array<long>"


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if ``100 * intersection >= percent * union`` for their sets of ``shingle_words``-word shingles.

    Results are exact for any ``percent`` above 50, but below about 70 there are too few blocks to be selective.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and percent must be above 50 and at most 100."
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as one flat array, along with the per-text offsets."""
        words = Words.of(pc.ascii_lower(texts))
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        lengths = np.repeat(np.minimum(words.counts, self.shingle_words), counts)
        shingles = span_hashes(
            words.hashes(), concat_ranges(words.bounds[:-1], counts), lengths
        )
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_indices = find_runs(
            np.repeat(np.arange(len(texts)), counts), shingles
        )[0]
        return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``SKETCH_SCHEMA`` rows: each text's block keys per band, and how many can be skipped (``spare``).

        Band ``b`` covers set sizes up to ``2 ** b``. A pair is matched in the band of its smaller set, so a set is also
        emitted in the band below its own if it could have a match there. Two similar sets still share a key after both
        skip their spare keys, provided that they use the same key order.
        """
        for batch in split_batches(batches):
            shingles, offsets = self.shingle_sets(batch["text"])
            sizes = np.diff(offsets)
            own_bands = np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)
            lower_band_rows = np.flatnonzero(
                (own_bands > 0) & (self.percent * sizes <= 100 * (1 << own_bands >> 1))
            )
            for is_own_band, rows, bands in (True, np.arange(len(sizes)), own_bands), (
                False,
                lower_band_rows,
                own_bands[lower_band_rows] - 1,
            ):
                row_sizes = sizes[rows]
                max_match_sizes = (
                    100 * row_sizes // self.percent if is_own_band else 1 << bands
                )
                max_distances = (
                    (100 - self.percent)
                    * (row_sizes + max_match_sizes)
                    // (100 + self.percent)
                )
                row_shingles = (
                    shingles
                    if is_own_band
                    else shingles[concat_ranges(offsets[rows], row_sizes)]
                )
                keys, key_offsets = self._block_keys(
                    row_shingles, row_sizes, bands, max_distances
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(rows),
                        "n_shingles": row_sizes,
                        "band": bands,
                        "own_band": np.full(len(rows), is_own_band),
                        "spare": np.diff(key_offsets) - (max_distances + 1),
                        "keys": to_list_array(keys.view(np.int64), key_offsets),
                    }
                )

    def _block_keys(
        self,
        shingles: np.ndarray,
        sizes: np.ndarray,
        bands: np.ndarray,
        max_distances: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a join key for each non-empty sketch block. The lowest bit distinguishes a document's two bands.

        A shingle's hash is its bit position, so a block is a hash range, fingerprinted by the XOR of its set bit
        positions. Sketches with so few non-empty blocks that all of them could differ get an extra, shared sentinel key.
        """
        n_blocks = 3 * (100 - self.percent) * (1 << bands) // (2 * self.percent) + 16
        set_indices = np.repeat(np.arange(len(sizes)), sizes)
        block_starts = find_runs(
            set_indices,
            (shingles >> 32) * n_blocks.astype(np.uint64)[set_indices] >> 32,
        )[0]
        n_nonempty = np.bincount(set_indices[block_starts], minlength=len(sizes))
        is_sparse = (sizes > 0) & (n_nonempty <= max_distances)
        parities = np.insert(
            np.bitwise_xor.reduceat(shingles, block_starts),
            lengths_to_offsets(n_nonempty)[1:][is_sparse],
            0,
        )
        key_bands = np.repeat(bands, n_nonempty + is_sparse).astype(np.uint64)
        return mix64(parities + key_bands) << 1 | key_bands & 1, lengths_to_offsets(
            n_nonempty + is_sparse
        )

    def link_cells(
        self, cells: pa.RecordBatch, spanning: bool = True
    ) -> pa.RecordBatch:
        """Return verified pairs ``doc_id, other_id`` for a batch of complete cells, each sorted by shingle set size.

        With ``spanning``, pairs already connected by earlier links are skipped.
        """
        shingles, offsets = from_binary_array(cells["shingles"], np.uint64)
        doc_ids = cells["doc_id"].to_numpy()
        components = cells["component_id"].to_numpy()
        pairs = []
        starts, counts = find_runs(cells["cell"].to_numpy())
        for start, end in zip(
            starts[counts > 1].tolist(), (starts + counts)[counts > 1].tolist()
        ):
            cell_sets = (
                shingles[offsets[start] : offsets[end]],
                offsets[start : end + 1] - offsets[start],
            )
            cell_pairs = self._similar(
                *cell_sets, components[start:end].copy(), spanning
            )
            pairs += ((start + i, start + j) for i, j in cell_pairs)
        id_pairs = doc_ids[np.array(pairs, np.int64).reshape(-1, 2)]
        return pa.record_batch(
            {"doc_id": id_pairs.max(axis=1), "other_id": id_pairs.min(axis=1)}
        )

    def _similar(
        self,
        shingles: np.ndarray,
        offsets: np.ndarray,
        components: np.ndarray,
        spanning: bool,
    ) -> Iterator[tuple[int, int]]:
        """Yield similar cross-component pairs of sets sorted by size. ``spanning`` merges ``components`` in place."""
        sizes, percent = np.diff(offsets), self.percent
        n_words = sizes[-1] * SKETCH_BITS_PER_SHINGLE // 64 + 1
        if len(sizes) < MIN_COUNTED_SETS:
            sketches = build_parity_sketches(shingles, sizes, n_words)
            n_unshared = 0
        else:
            sketches, n_unshared = build_counted_sketches(shingles, sizes, n_words)
        # Excluding unshared shingles, similar sets differ by at most (slack[i] + slack[j]) / (100 + percent) shingles.
        slack = (100 - percent) * sizes - (100 + percent) * n_unshared
        candidate_ends = np.searchsorted(percent * sizes, 100 * sizes, "right")
        for i in range(len(sizes) - 1):
            candidate_slice = slice(i + 1, candidate_ends[i])
            candidates = (
                i
                + 1
                + np.flatnonzero(
                    (components[candidate_slice] != components[i])
                    & (slack[candidate_slice] >= -slack[i])
                )
            )
            if not len(candidates):
                continue
            distances = np.bitwise_count(
                sketches.take(candidates, axis=0) ^ sketches[i]
            ).sum(axis=1, dtype=np.int64)
            left_set = shingles[offsets[i] : offsets[i + 1]]
            for j in candidates[
                (100 + percent) * distances <= slack[i] + slack[candidates]
            ].tolist():
                if components[j] != components[i]:
                    right_set = shingles[offsets[j] : offsets[j + 1]]
                    intersection_size = np.count_nonzero(
                        right_set.take(
                            np.searchsorted(right_set, left_set), mode="clip"
                        )
                        == left_set
                    )
                    if 100 * intersection_size >= percent * (
                        len(left_set) + len(right_set) - intersection_size
                    ):
                        if spanning:
                            components[components == components[j]] = components[i]
                        yield i, j


def build_parity_sketches(
    shingles: np.ndarray, sizes: np.ndarray, n_words: int
) -> np.ndarray:
    """Build a sketch of ``n_words`` 64-bit words for each of the concatenated sets. Each shingle flips one bit."""
    sketches = np.zeros(len(sizes) * n_words, np.uint64)
    word_indices = np.repeat(np.arange(len(sizes)) * n_words, sizes) + (
        (shingles >> 32).view(np.int64) * n_words >> 32
    )
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (shingles & 63))
    return sketches.reshape(len(sizes), n_words)


def build_counted_sketches(
    shingles: np.ndarray, sizes: np.ndarray, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parity sketches of the shingles that occur in multiple sets, and each set's count of unshared shingles.

    Bits are assigned round-robin, so shingles only collide if ``max_words`` is too small. Otherwise the Hamming
    distance plus the unshared counts equals the size of the symmetric difference, and there are no false positives.
    """
    _, inverse, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    shared_ranks = np.cumsum(counts > 1) - 1
    is_shared = (counts > 1)[inverse]
    n_words = min(max_words, np.count_nonzero(counts > 1) // 64 + 1)
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    bit_positions = (shared_ranks % (64 * n_words))[inverse[is_shared]]
    sketches = np.zeros(len(sizes) * n_words, np.uint64)
    np.bitwise_xor.at(
        sketches,
        set_indices * n_words + (bit_positions >> 6),
        np.uint64(1) << (bit_positions & 63).astype(np.uint64),
    )
    return sketches.reshape(len(sizes), n_words), sizes - np.bincount(
        set_indices, minlength=len(sizes)
    )
