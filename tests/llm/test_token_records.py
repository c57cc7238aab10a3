import shutil
from itertools import accumulate
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from evenkeel.llm import token_records
from evenkeel.llm.token_records import (
    CorruptRecord,
    encode_frame,
    read_manifest,
    read_records,
    unframe,
    write_records,
)
from evenkeel.llm.tokens import Tokenization, get_tokenizer_path
from tests.llm.support import documents, ids_in, make_edge_case_rows, generate_text
from tests.support import collect_rows

ROWS = [
    *make_edge_case_rows(),
    *((doc_id, generate_text(doc_id, 30)) for doc_id in range(200, 100, -1)),
]


def make_tokenization(end_id: int = 0) -> Tokenization:
    return Tokenization(get_tokenizer_path("byte_bpe_50k.json"), end_id, by_word=True)


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("records") / "with space"
    write_records(
        documents(spark, ROWS), make_tokenization(), str(output_dir), shards=3
    )
    return output_dir


def test_edge_case_rows_round_trip_in_doc_id_order(spark, dataset):
    doc_ids, record_ids, starts, sizes, ids = zip(
        *collect_rows(read_records(spark, str(dataset)).orderBy("record"))
    )
    assert list(doc_ids) == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
    ]
    assert list(record_ids) == list(range(len(ROWS))) and list(starts) == [
        0,
        *accumulate(sizes[:-1]),
    ]
    tokenizer = Tokenizer.from_file(make_tokenization().path)
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [0])
        for doc_id, text in ROWS
    ]
    assert sorted(map(repr, zip(doc_ids, map(ids_in, ids)))) == sorted(
        map(repr, expected)
    )


def test_seed_shuffles_records_deterministically(spark, dataset):
    unshuffled, first, repeated, second = (
        collect_rows(read_records(spark, str(dataset), seed))
        for seed in (None, 1, 1, 2)
    )
    assert (
        first == repeated and len({tuple(unshuffled), tuple(first), tuple(second)}) == 3
    )
    assert set(unshuffled) == set(first) == set(second)


def test_unseeded_read_preserves_record_order(spark, dataset):
    assert [
        record_id
        for record_id, in collect_rows(
            read_records(spark, str(dataset)).select("record")
        )
    ] == list(range(len(ROWS)))


@pytest.mark.parametrize(
    "mixed_shards, drawn_on", [(1, [1, 1, 1]), (2, [1, 2, 2]), (16, [3, 3, 3])]
)
def test_shuffled_partitions_read_from_multiple_shards(
    spark, dataset, mixed_shards, drawn_on
):
    shard_starts = sorted(
        start
        for start, in collect_rows(
            read_manifest(spark, str(dataset)).select("records_before")
        )
    )
    records_df = read_records(spark, str(dataset), 5, mixed_shards).select(
        F.spark_partition_id(), "record"
    )
    partitions, record_ids = np.array(collect_rows(records_df)).T
    shards = np.searchsorted(shard_starts, record_ids, "right")
    assert sorted(record_ids) == list(range(len(ROWS)))
    assert (
        sorted(len(set(shards[partitions == partition])) for partition in range(3))
        == drawn_on
    )


def test_shards_with_fewer_records_than_splits_are_fully_read(spark, tmp_path):
    write_records(
        documents(spark, [(doc_id, "a") for doc_id in range(4)]),
        make_tokenization(),
        str(tmp_path),
        shards=4,
    )
    assert sorted(
        collect_rows(read_records(spark, str(tmp_path), seed=0).select("doc_id"))
    ) == [(0,), (1,), (2,), (3,)]


def test_adjacent_frames_are_coalesced_into_one_read():
    source = Mock(wraps=pa.BufferReader(b"aabbbcdd"))
    byte_ranges = [(0, 2), (2, 3), (6, 2), (5, 1)]
    locations = np.array(
        [(7, offset, size, 0, 0) for offset, size in byte_ranges],
        token_records.RECORD_LOCATION_DTYPE,
    )
    assert list(token_records._read_frames({7: source}, locations)) == [
        b"aa",
        b"bbb",
        b"dd",
        b"c",
    ]
    assert source.read_at.call_count == 3


def test_ignores_failed_attempt_files_and_detects_corruption(spark, dataset, tmp_path):
    dataset_copy = shutil.copytree(dataset, tmp_path / "copy")
    shard = next(dataset_copy.glob("shards/*.records"))
    # Simulate a partial file left by a lost executor, then a flipped bit in a committed shard.
    (dataset_copy / "shards" / "shard-000000-lost.records").write_bytes(
        shard.read_bytes()[:40]
    )
    assert len(collect_rows(read_records(spark, str(dataset_copy)))) == len(ROWS)
    shard.write_bytes(shard.read_bytes()[:-1] + bytes([shard.read_bytes()[-1] ^ 1]))
    with pytest.raises(PySparkException, match="CorruptRecord"):
        read_records(spark, str(dataset_copy)).collect()


def test_unframe_detects_truncation_or_corruption_at_any_byte():
    frame = encode_frame(b"payload")
    assert unframe(frame) == b"payload"
    for offset in range(len(frame)):
        for corrupted in (
            frame[:offset],
            frame[:offset] + bytes([frame[offset] ^ 4]) + frame[offset + 1 :],
        ):
            with pytest.raises(CorruptRecord):
                unframe(corrupted)


def test_token_ids_over_16_bits_use_four_bytes(spark, tmp_path):
    write_records(
        documents(spark, [(1, "")]), make_tokenization(end_id=70_000), str(tmp_path)
    )
    assert ids_in(read_records(spark, str(tmp_path)).first().ids) == [70_000]


def test_empty_input(spark, tmp_path):
    write_records(documents(spark, []), make_tokenization(), str(tmp_path))
    assert read_records(spark, str(tmp_path)).isEmpty()
