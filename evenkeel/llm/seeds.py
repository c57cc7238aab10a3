"""Per-task logic for substring deduplication: select anchors by winnowing, then match by seed-and-extend."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenkeel.llm.batches import (
    lengths_to_offsets,
    from_binary_array,
    coalesce_batches,
    concat_ranges,
    find_runs,
    split_batches,
    to_binary_array,
    to_list_array,
)
from evenkeel.llm.words import Words, mix64, span_hashes

POOL_BYTES = 8 << 20

# Span kinds: a confirmed duplicate, a candidate window still to be checked, or a seed (all windows with one anchor).
# A seed is contested if a later occurrence did not fully match it; its own windows are then needed for the check.
REPEAT, WINDOW, SEED, CONTESTED_SEED = range(4)
SPAN_SCHEMA = "kind byte, key long, doc_id long, text_key int, start int, end int, lead int, flanks binary"


@dataclass(frozen=True)
class SeedMatcher:
    """Seed-and-extend matcher for duplicate substrings of at least ``window`` words."""

    window: int

    def __post_init__(self):
        if self.window < 2:
            raise ValueError("A window needs at least two words.")

    @property
    def anchor_words(self) -> int:
        return self.window // 2

    @property
    def reach(self) -> int:
        """Number of words in a window, excluding its anchor."""
        return self.window - self.anchor_words

    def winnow(self, hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Select seeds from word hashes. Return each one's anchor hash and position, and its windows' start and end."""
        positions = np.arange(max(len(hashes) - self.anchor_words + 1, 0))
        anchors = span_hashes(hashes, positions, self.anchor_words).view(np.int64)
        rolling_min = anchors >> 32 << 32 | positions
        width = 1
        while step := min(width, self.reach + 1 - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        windows = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - self.window + 1, 0)
        )
        anchor_pos = rolling_min[windows] & 0xFFFFFFFF
        run_starts, counts = find_runs(anchor_pos)
        return (
            anchors[anchor_pos[run_starts]],
            anchor_pos[run_starts],
            windows[run_starts],
            windows[run_starts] + counts - 1 + self.window,
        )

    def anchor_lists(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each document's anchor hashes in a ``keys`` column."""
        for batch in split_batches(batches):
            words = Words.of(batch["text"])
            anchors, positions, _, _ = self.winnow(words.hashes(), words.bounds)
            keys = to_list_array(anchors, np.searchsorted(positions, words.bounds))
            yield pa.record_batch({"doc_id": batch["doc_id"], "keys": keys})

    def _seeds(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Build seeds for shared anchors. ``flanks`` hashes the ``lead`` words before the anchor, then those after."""
        words = Words.of(batch["text"])
        hashes = words.hashes()
        seeds = self.winnow(hashes, words.bounds)
        is_shared = pc.is_in(
            seeds[0] & 0xFFFFFFFF, batch["anchors"].flatten()
        ).to_numpy(zero_copy_only=False)
        anchors, positions, starts, ends = (values[is_shared] for values in seeds)
        rows = np.searchsorted(words.bounds, positions, "right") - 1
        leads = positions - starts
        anchor_ends = positions + self.anchor_words
        doc_offsets = words.bounds[rows]
        flank_idx = concat_ranges(
            np.column_stack([starts, anchor_ends]).ravel(),
            np.column_stack([leads, ends - anchor_ends]).ravel(),
        )
        flanks = to_binary_array(
            hashes[flank_idx].astype(np.uint32),
            lengths_to_offsets(ends - starts - self.anchor_words),
        )
        return _build_span_batch(
            SEED,
            anchors,
            batch,
            rows,
            starts - doc_offsets,
            ends - doc_offsets,
            leads,
            flanks,
        )

    def extend_in_task(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``SPAN_SCHEMA`` rows for documents with their shared ``anchors``, keeping one seed per anchor."""
        for seeds in coalesce_batches(
            map(self._seeds, split_batches(batches)), POOL_BYTES
        ):
            yield from self._extend(seeds, final=False)

    def extend_across_tasks(self, spans: pa.RecordBatch) -> pa.RecordBatch:
        """Return ``SPAN_SCHEMA`` rows with all seeds resolved. ``spans`` must include every seed of its anchors."""
        is_seed = spans["kind"].to_numpy() >= SEED
        return pa.concat_batches(
            [spans.filter(~is_seed), *self._extend(spans.filter(is_seed), final=True)]
        )

    def _extend(self, seeds: pa.RecordBatch, final: bool) -> Iterator[pa.RecordBatch]:
        """Match each seed against the earliest seed with the same anchor, which is emitted again unless ``final``."""
        seeds = seeds.take(
            np.lexsort(
                [
                    seeds[name].to_numpy()
                    for name in ("start", "text_key", "doc_id", "key")
                ]
            )
        )
        kind, key, doc_id, _, start, end, lead = (
            values.to_numpy() for values in seeds.columns[:-1]
        )
        flanks, offsets = from_binary_array(seeds["flanks"], np.uint32)
        trail = end - start - self.anchor_words - lead
        n_windows = end - start - self.window + 1
        group_starts, group_sizes = find_runs(key)
        ref_idx = np.repeat(group_starts, group_sizes)

        is_later_doc = doc_id > doc_id[ref_idx]
        trail_start = offsets[:-1] + lead
        left_len = _match_lengths(
            flanks,
            trail_start - 1,
            trail_start[ref_idx] - 1,
            -1,
            np.minimum(lead, lead[ref_idx]) * is_later_doc,
        )
        right_len = _match_lengths(
            flanks,
            trail_start,
            trail_start[ref_idx],
            1,
            np.minimum(trail, trail[ref_idx]) * is_later_doc,
        )
        rows = np.flatnonzero(left_len + right_len >= self.reach)
        yield _build_confirmed_spans(
            seeds,
            rows,
            (start + lead - left_len)[rows],
            (end - trail + right_len)[rows],
        )

        n_unmatched = n_windows - np.maximum(left_len + right_len - self.reach + 1, 0)
        n_unmatched[group_starts] = 0
        is_contested = np.logical_or.reduceat(
            (n_unmatched > 0) | (kind == CONTESTED_SEED), group_starts
        )
        if final:
            n_unmatched[group_starts[is_contested]] = n_windows[
                group_starts[is_contested]
            ]
        else:
            kinds = pa.array(np.where(is_contested, CONTESTED_SEED, SEED), pa.int8())
            yield seeds.take(group_starts).set_column(0, "kind", kinds)

        # Windows are indexed from the start of their seed. Matched windows are contiguous from index lead - left_len.
        rows = np.repeat(np.arange(len(key)), n_unmatched)
        window_idx = concat_ranges(np.zeros_like(n_unmatched), n_unmatched)
        window_idx += (window_idx >= (lead - left_len)[rows]) * (
            n_windows - n_unmatched
        )[rows]
        flank_hashes = span_hashes(
            mix64(flanks.astype(np.uint64)), offsets[rows] + window_idx, self.reach
        )
        window_keys = mix64(
            flank_hashes + (key[rows] + lead[rows] - window_idx).view(np.uint64)
        ).view(np.int64)
        yield from self._thin_out(window_keys, seeds, rows, start[rows] + window_idx)

    def _thin_out(
        self,
        keys: np.ndarray,
        seeds: pa.RecordBatch,
        rows: np.ndarray,
        starts: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        """Resolve duplicate windows within the batch and merge equal windows that overlap, to avoid hot keys."""
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        rows = rows[order]
        starts = starts[order]
        doc_ids = seeds["doc_id"].to_numpy()[rows]
        text_keys = seeds["text_key"].to_numpy()[rows]
        deltas = np.diff(starts, prepend=0)
        run_starts, counts = find_runs(
            keys, doc_ids, text_keys, np.cumsum((deltas < 0) | (deltas > self.window))
        )
        ends = starts[run_starts + counts - 1] + self.window
        keys = keys[run_starts]
        doc_ids = doc_ids[run_starts]
        rows = rows[run_starts]
        starts = starts[run_starts]
        is_duplicate = doc_ids > doc_ids[np.repeat(*find_runs(keys))]
        yield _build_confirmed_spans(
            seeds, rows[is_duplicate], starts[is_duplicate], ends[is_duplicate]
        )
        yield _build_span_batch(
            WINDOW,
            keys[~is_duplicate],
            seeds,
            rows[~is_duplicate],
            starts[~is_duplicate],
            ends[~is_duplicate],
        )


def _match_lengths(
    hashes: np.ndarray,
    pos_a: np.ndarray,
    pos_b: np.ndarray,
    step: int,
    limits: np.ndarray,
) -> np.ndarray:
    """Count consecutive matching words from each pair of positions, advancing by ``step``, up to the pair's limit."""
    lengths = np.zeros(len(limits), np.int64)
    active = np.flatnonzero(limits)
    while len(active):
        offset = step * lengths[active[0]]
        active = active[
            hashes[pos_a[active] + offset] == hashes[pos_b[active] + offset]
        ]
        lengths[active] += 1
        active = active[lengths[active] < limits[active]]
    return lengths


def _build_span_batch(
    kind: int, keys, source: pa.RecordBatch, rows, starts, ends, leads=None, flanks=None
) -> pa.RecordBatch:
    """Build a ``SPAN_SCHEMA`` batch of spans in the documents at the given ``rows`` of ``source``."""
    return pa.record_batch(
        {
            "kind": np.full(len(rows), kind, np.int8),
            "key": keys,
            "doc_id": source["doc_id"].take(rows),
            "text_key": source["text_key"].take(rows),
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
            "lead": (
                pa.nulls(len(rows), pa.int32())
                if leads is None
                else leads.astype(np.int32)
            ),
            "flanks": pa.nulls(len(rows), pa.binary()) if flanks is None else flanks,
        }
    )


def _build_confirmed_spans(
    source: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Build spans for confirmed duplicates. Their keys only serve to distribute them evenly in later shuffles."""
    keys = mix64(
        mix64(source["doc_id"].to_numpy()[rows].view(np.uint64))
        + starts.astype(np.uint64)
    )
    return _build_span_batch(REPEAT, keys.view(np.int64), source, rows, starts, ends)
