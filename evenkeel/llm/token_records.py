"""Store token ids as length-delimited binary records, with an offset index for random access.

A dataset is a folder of shards in ascending ``doc_id`` order. All numbers are little-endian.

``shards/<name>.records``
    One frame per document: payload length (8 bytes), masked CRC-32 of the length (4), payload, and masked CRC-32 of
    the payload (4). The payload holds ``doc_id`` (8), a not-null flag (1), bytes per token id (1), and the token ids.
``shards/<name>.index``
    One ``INDEX_ENTRY_DTYPE`` entry per frame: its offset, its size, and the number of preceding tokens in the shard.
``manifest``
    A Parquet table with one row per shard. It is committed last, and only the files it lists belong to the dataset.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenkeel.llm import files
from evenkeel.llm.batches import (
    lengths_to_offsets,
    from_binary_array,
    find_runs,
    to_binary_array,
)
from evenkeel.llm.tables import (
    select_id_and_text,
    get_shuffle_partitions,
    estimate_source_bytes,
)
from evenkeel.llm.tokens import ID, Tokenization

LENGTH_BYTES = 8
CHECKSUM_BYTES = 4
PAYLOAD_HEADER_FORMAT = "<q?B"
INDEX_ENTRY_DTYPE = np.dtype(
    [("offset", "<i8"), ("size", "<i8"), ("ids_before", "<i8")]
)
# A record's location in its shard file, plus its record index and token offset within the whole dataset.
RECORD_LOCATION_DTYPE = np.dtype(
    [(name, np.int64) for name in ("shard", "offset", "size", "record", "start")]
)
MASK_DELTA = 0xA282EAD8
READ_BYTES = 4 << 20
SOURCE_BYTES_PER_SHARD = 256 << 20

MANIFEST_SCHEMA = "shard long, name string, n_records long, n_tokens long"
RECORD_SCHEMA = "doc_id long, record long, start long, n_tokens long, ids binary"


class CorruptRecord(ValueError):
    """Raised when stored bytes do not match their checksum, their length or the index."""


def write_records(
    documents: DataFrame,
    tokenizer_config: Tokenization,
    folder: str,
    shards: int | None = None,
) -> None:
    """Tokenize ``documents`` and write one record per row to ``folder``, which must not already contain a dataset.

    Defaults to one shard per ``SOURCE_BYTES_PER_SHARD`` of input, and at least one per shuffle partition. Texts are
    range-partitioned by id in a single shuffle, and each task streams its shard, so memory use is independent of
    shard size. Null or empty text is written as just the end token. Null ids sort first, rows with the same id are
    ordered by text hash, and duplicate rows are preserved. Empty input yields no shards. Other columns are ignored.
    """
    shard_folder = files.qualify_path(documents.sparkSession, f"{folder}/shards")
    tokenize = tokenizer_config.for_tasks(documents.sparkSession)
    id_dtype = np.dtype("<u2" if tokenizer_config.largest_id() < 1 << 16 else "<u4")

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = tokenize(batches)
        shard_id = TaskContext.get().partitionId()
        if (first_batch := next(tokenized, None)) is not None:
            name = files.unique_part_name(shard_id)
            n_records, n_tokens = _write_frames(
                f"{shard_folder}/{name}", chain([first_batch], tokenized), id_dtype
            )
            yield pa.record_batch(
                {
                    "shard": [shard_id],
                    "name": [name],
                    "n_records": [n_records],
                    "n_tokens": [n_tokens],
                }
            )

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    shards = shards or max(
        get_shuffle_partitions(documents),
        estimate_source_bytes(documents) // SOURCE_BYTES_PER_SHARD,
    )
    partitioned_df = select_id_and_text(documents).repartitionByRange(
        shards, *sort_keys
    )
    partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
        write_shard, MANIFEST_SCHEMA
    ).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard, with its record and token counts and the running totals of the preceding shards."""
    cumulative_window = Window.orderBy("shard")
    running_totals = {
        f"{unit}_before": F.sum(f"n_{unit}").over(cumulative_window)
        - F.col(f"n_{unit}")
        for unit in ("records", "tokens")
    }
    return (
        spark.read.schema(MANIFEST_SCHEMA)
        .parquet(f"{folder}/manifest")
        .withColumns(running_totals)
    )


def read_records(
    spark: SparkSession,
    folder: str,
    seed: int | None = None,
    shards_per_group: int = 16,
) -> DataFrame:
    """Read every record's ``doc_id``, index (``record``), global token offset (``start``), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. All checksums are verified; corruption raises ``CorruptRecord``.

    Without a ``seed``, each partition reads one shard in order. With a ``seed``, shards are randomly assigned to groups
    of up to ``shards_per_group``, and each partition reads a random split of every shard in one group, in random
    order. Tasks locate records through the indexes, so token ids never pass through a Spark shuffle. Each record is
    still returned exactly once.
    """
    if shards_per_group < 1:
        raise ValueError("A partition must draw on at least one shard.")
    manifest = read_manifest(spark, folder)
    shard_folder = files.qualify_path(spark, f"{folder}/shards")
    n_shards = max(1, manifest.count())
    n_groups = n_shards if seed is None else -(-n_shards // shards_per_group)
    sort_key = F.col("shard") if seed is None else F.xxhash64("shard", F.lit(seed))
    ranked_df = manifest.select(
        F.struct("*").alias("own"),
        (F.row_number().over(Window.orderBy(sort_key)) - 1).alias("place"),
    )
    shard_group = F.array_sort(
        F.collect_list("own").over(Window.partitionBy(F.col("place") % n_groups))
    )
    splits_df = ranked_df.select(
        "place",
        F.floor(F.col("place") / n_groups).alias("share"),
        shard_group.alias("shards"),
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_split(shard_folder, row["shards"], row["share"], seed)

    return splits_df.repartitionById(n_shards, "place").mapInArrow(
        read_splits, RECORD_SCHEMA
    )


def masked_checksum(data: bytes) -> bytes:
    """Return a CRC-32, rotated and offset so that it also protects data containing embedded checksums."""
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        CHECKSUM_BYTES, "little"
    )


def encode_frame(payload: bytes) -> bytes:
    length = len(payload).to_bytes(LENGTH_BYTES, "little")
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def unframe(framed: bytes) -> bytes:
    payload = framed[LENGTH_BYTES + CHECKSUM_BYTES : -CHECKSUM_BYTES]
    if encode_frame(payload) != framed:
        raise CorruptRecord("A record does not match its length or its checksums.")
    return payload


def _write_frames(
    path: str, batches: Iterable[pa.RecordBatch], id_dtype: np.dtype
) -> tuple[int, int]:
    n_bytes = n_records = n_tokens = 0
    with files.create(f"{path}.records") as records_file, files.create(
        f"{path}.index"
    ) as index_file:
        for batch in batches:
            ids, token_offsets = from_binary_array(batch["ids"], ID)
            doc_ids, bodies = (
                batch["doc_id"].to_pylist(),
                to_binary_array(ids.astype(id_dtype), token_offsets).to_pylist(),
            )
            headers = (
                struct.pack(
                    PAYLOAD_HEADER_FORMAT,
                    doc_id or 0,
                    doc_id is not None,
                    id_dtype.itemsize,
                )
                for doc_id in doc_ids
            )
            frames = [
                encode_frame(header + body) for header, body in zip(headers, bodies)
            ]
            byte_offsets = n_bytes + lengths_to_offsets(list(map(len, frames)))
            entries = np.rec.fromarrays(
                [
                    byte_offsets[:-1],
                    np.diff(byte_offsets),
                    n_tokens + token_offsets[:-1],
                ],
                INDEX_ENTRY_DTYPE,
            )
            records_file.write(b"".join(frames))
            index_file.write(entries.tobytes())
            n_bytes, n_records, n_tokens = (
                byte_offsets[-1],
                n_records + len(frames),
                n_tokens + len(ids),
            )
    return n_records, n_tokens


def _read_split(
    folder: str, shards: list[dict], split_index: int, seed: int | None
) -> Iterator[pa.RecordBatch]:
    """Read the records in one of ``len(shards)`` equal splits of the given shards."""
    locations = np.concatenate(
        [
            _get_record_locations(folder, shard, split_index, len(shards), seed)
            for shard in shards
        ]
    )
    if seed is not None:
        locations = locations[
            np.random.default_rng([seed, shards[split_index]["shard"], 1]).permutation(
                len(locations)
            )
        ]
    batch_offsets = [
        *find_runs(lengths_to_offsets(locations["size"])[:-1] // READ_BYTES)[0],
        len(locations),
    ]
    with ExitStack() as stack:
        shard_files = {
            shard["shard"]: stack.enter_context(
                files.open_random_access(f"{folder}/{shard['name']}.records")
            )
            for shard in shards
        }
        for start, stop in pairwise(batch_offsets):
            yield _decode_frames(
                locations[start:stop], _read_frames(shard_files, locations[start:stop])
            )


def _get_record_locations(
    folder: str, shard: dict, split_index: int, n_splits: int, seed: int | None
) -> np.ndarray:
    """Return a ``RECORD_LOCATION_DTYPE`` entry per record in one split of a shard. All tasks derive the same splits."""
    with files.open_random_access(f"{folder}/{shard['name']}.index") as index_file:
        if index_file.size() != shard["n_records"] * INDEX_ENTRY_DTYPE.itemsize:
            raise CorruptRecord(
                f"{shard['name']}.index does not list {shard['n_records']} records."
            )
        index = np.frombuffer(index_file.read(), INDEX_ENTRY_DTYPE)
    record_indices = np.arange(len(index))
    if seed is not None:
        np.random.default_rng([seed, shard["shard"]]).shuffle(record_indices)
    record_indices = record_indices[split_index::n_splits]
    entries = index[record_indices]
    file_positions = (
        np.full(len(record_indices), shard["shard"]),
        entries["offset"],
        entries["size"],
    )
    dataset_positions = (
        shard["records_before"] + record_indices,
        shard["tokens_before"] + entries["ids_before"],
    )
    return np.rec.fromarrays(
        [*file_positions, *dataset_positions], RECORD_LOCATION_DTYPE
    )


def _read_frames(
    shard_files: Mapping[int, pa.NativeFile], locations: np.ndarray
) -> Iterator[bytes]:
    """Read the frames at ``locations``, coalescing contiguous frames into a single read request."""
    offsets = lengths_to_offsets(locations["size"])
    for run_start, run_length in zip(
        *find_runs(locations["shard"], locations["offset"] - offsets[:-1])
    ):
        frame_offsets = (
            offsets[run_start : run_start + run_length + 1] - offsets[run_start]
        ).tolist()
        buffer = shard_files[locations["shard"][run_start]].read_at(
            frame_offsets[-1], locations["offset"][run_start]
        )
        yield from (buffer[start:end] for start, end in pairwise(frame_offsets))


def _decode_frames(locations: np.ndarray, frames: Iterable[bytes]) -> pa.RecordBatch:
    doc_ids, sequences = [], []
    for payload in map(unframe, frames):
        doc_id, has_doc_id, bytes_per_token = struct.unpack_from(
            PAYLOAD_HEADER_FORMAT, payload
        )
        doc_ids.append(doc_id if has_doc_id else None)
        sequences.append(
            np.frombuffer(
                payload,
                f"<u{bytes_per_token}",
                offset=struct.calcsize(PAYLOAD_HEADER_FORMAT),
            )
        )
    token_offsets = lengths_to_offsets(list(map(len, sequences)))
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "record": locations["record"],
            "start": locations["start"],
            "n_tokens": np.diff(token_offsets),
            "ids": to_binary_array(np.concatenate(sequences, dtype=ID), token_offsets),
        }
    )
