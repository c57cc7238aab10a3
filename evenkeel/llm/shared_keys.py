"""Find hash keys shared by multiple documents, where each document has hundreds of keys and most are unique.

Shuffling one row per key would cost several times the size of the keys, so each task packs its keys for a bucket
into a single row (a packet). Keys are pre-aggregated on the map side and sent once, with a count. A bucket therefore
receives one entry per key and batch of documents, even for a hot key that occurs in a third of the corpus.

The number of buckets grows with the corpus while the batch size is fixed, so beyond a few thousand buckets each
packet would hold fewer and fewer keys. In that case a batch is first partitioned into coarse bucket ranges, and
intermediate shuffle stages combine each range from many tasks and subdivide it. Each extra stage supports a few
thousand times as many buckets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from evenkeel.llm.batches import (
    BatchTransform,
    from_binary_array,
    from_list_array,
    map_batches,
    map_groups,
    coalesce_batches,
    find_runs,
    to_binary_array,
)
from evenkeel.llm.tables import estimate_size_bytes, get_shuffle_partitions

POOL_BYTES = 8 << 20
INPUT_BYTES_PER_BUCKET = 4 << 20
MAX_BUCKETS = 1 << 30
# Approximate upper limit on ranges per coalesced batch, which keeps at least a hundred keys in each range.
FAN_OUT = 8192

_PACKETS = "bucket long, detour long, keys binary, holders binary, counts binary"


def find_shared_keys(
    table: DataFrame, extract_keys: BatchTransform = iter
) -> DataFrame:
    """Return ``doc_id, key, n_holders, first_holder`` for each key of a document that also occurs in another one.

    ``extract_keys`` maps the batches of ``table`` to batches of ``doc_id`` and ``keys``, a list of 64-bit hashes.
    A returned key packs the bucket id above the lower 32 bits of the hash, so collisions cause a few false positives
    per 10,000 keys. Every shared hash yields at least one row for each document that contains it.

    ``n_holders`` (the document count) and ``first_holder`` (the minimum ``doc_id``) are null in rows identified as
    shared before the final aggregation. They are always set in the row with the minimum ``doc_id``.
    """
    n_buckets = min(
        max(
            4 * get_shuffle_partitions(table),
            estimate_size_bytes(table) // INPUT_BYTES_PER_BUCKET,
        ),
        MAX_BUCKETS,
    )
    ranges_per_stage = [n_buckets]
    while ranges_per_stage[0] > FAN_OUT:
        ranges_per_stage.insert(0, -(-ranges_per_stage[0] // FAN_OUT))

    def pack_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(extract_keys(batches), POOL_BYTES):
            hashes, offsets = from_list_array(batch["keys"])
            holders = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
            yield from _build_packets(
                hashes, holders, None, ranges_per_stage[0], n_buckets
            )

    packets = map_batches(table, pack_keys, _PACKETS)
    for n_ranges in ranges_per_stage[1:]:
        packets = _repartition_packets(packets, n_ranges, n_buckets)
    return map_groups(
        packets,
        ["bucket", "detour"],
        _count_shared_keys,
        "doc_id long, key long, n_holders long, first_holder long",
    )


def _repartition_packets(
    packets: DataFrame, n_ranges: int, n_buckets: int
) -> DataFrame:
    """Shuffle coarse packets by range and split them into finer ranges. A range does not need to fit in memory."""

    def split_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, POOL_BYTES):
            hashes, holders = (
                from_binary_array(batch[name], np.int64)[0]
                for name in ("keys", "holders")
            )
            yield from _build_packets(
                hashes,
                holders,
                from_binary_array(batch["counts"], np.uint32)[0],
                n_ranges,
                n_buckets,
            )

    return map_batches(
        packets.repartition("bucket", "detour").sortWithinPartitions("bucket"),
        split_packets,
        _PACKETS,
    )


def _build_packets(
    hashes: np.ndarray,
    holders: np.ndarray,
    counts: np.ndarray | None,
    n_ranges: int,
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Route each key to its range with its minimum document id in this batch, and salt its other occurrences.

    The salt is stored in ``detour``. The other occurrences get an odd, batch-specific salt to avoid skew. Even salts
    spread a coarse range, which keeps its full hashes, over as many intermediate groups as it has buckets.
    """
    batch_hash = int(holders[:1].sum())
    is_coarse = n_ranges < n_buckets
    order = np.argsort(hashes)
    hashes, holders = hashes[order], holders[order]
    starts, lengths = find_runs(hashes)
    min_doc_ids = np.minimum.reduceat(holders, starts)
    is_duplicate = holders != np.repeat(min_doc_ids, lengths)
    key_counts = (
        1 + np.add.reduceat(is_duplicate, starts)
        if counts is None
        else np.add.reduceat(counts[order], starts)
    )
    batch_hash ^= int(np.bitwise_xor.reduce(hashes[starts]))
    salt_index = batch_hash % -(-n_buckets // n_ranges)
    yield _partition_keys_by_range(
        hashes[starts], min_doc_ids, key_counts, 2 * salt_index, n_ranges, is_coarse
    )
    yield _partition_keys_by_range(
        hashes[is_duplicate],
        holders[is_duplicate],
        np.zeros(is_duplicate.sum()),
        batch_hash | 1,
        n_ranges,
        is_coarse,
    )


def _partition_keys_by_range(
    hashes: np.ndarray,
    holders: np.ndarray,
    counts: np.ndarray,
    detour: int,
    n_ranges: int,
    is_coarse: bool,
) -> pa.RecordBatch:
    range_ids = (hashes >> 32) * n_ranges >> 32
    starts = find_runs(range_ids)[0]
    offsets = np.append(starts, len(hashes))
    return pa.record_batch(
        {
            "bucket": range_ids[starts],
            "detour": np.full(len(starts), detour),
            "keys": to_binary_array(
                hashes if is_coarse else hashes.astype(np.uint32), offsets
            ),
            "holders": to_binary_array(holders, offsets),
            "counts": to_binary_array(counts.astype(np.uint32), offsets),
        }
    )


def _count_shared_keys(packets: pa.RecordBatch) -> pa.RecordBatch:
    lower_bits, offsets = from_binary_array(packets["keys"], np.uint32)
    keys = np.repeat(packets["bucket"].to_numpy() << 32, np.diff(offsets)) | lower_bits
    order = np.argsort(keys)
    keys = keys[order]
    holders = from_binary_array(packets["holders"], np.int64)[0][order]
    counts = from_binary_array(packets["counts"], np.uint32)[0][order]
    starts, lengths = find_runs(keys)
    doc_counts = np.repeat(np.add.reduceat(counts, starts, dtype=np.int64), lengths)
    min_doc_ids = np.repeat(np.minimum.reduceat(holders, starts), lengths)
    is_shared = (doc_counts > 1) | (counts == 0)
    null_mask = counts[is_shared] == 0
    return pa.record_batch(
        {
            "doc_id": holders[is_shared],
            "key": keys[is_shared],
            "n_holders": pa.array(doc_counts[is_shared], mask=null_mask),
            "first_holder": pa.array(min_doc_ids[is_shared], mask=null_mask),
        }
    )
