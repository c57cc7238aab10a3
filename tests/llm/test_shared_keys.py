"""Compare find_shared_keys with in-memory counts on synthetic keys, with and without intermediate shuffle stages."""

import random
from collections import defaultdict

import numpy as np
import pytest

from evenkeel.execution import create_local_dataframe
from evenkeel.llm import shared_keys as routing

LOW_32_BITS_MASK = 0xFFFFFFFF


@pytest.fixture
def small_pools(spark, monkeypatch):
    monkeypatch.setattr(routing, "POOL_BYTES", 2000)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def make_key_lists() -> list[tuple[int, list[int] | None]]:
    """Generate documents with unique keys, keys shared by a few, and one hot key present in a third of them."""
    rng = random.Random(0)

    def random_keys(n: int) -> list[int]:
        return [rng.getrandbits(64) - 2**63 for _ in range(n)]

    common, hot = random_keys(400), random_keys(1)
    rows = [
        (doc_id, random_keys(8) + rng.sample(common, 3) + hot * (doc_id % 3 == 1))
        for doc_id in range(-20, 280)
    ]
    return rng.sample(rows, len(rows)) + [(500, []), (501, None)]


@pytest.mark.parametrize("fan_out", [routing.FAN_OUT, 8, 3])
def test_finds_all_documents_with_shared_keys_for_any_fan_out(
    spark, small_pools, monkeypatch, fan_out
):
    monkeypatch.setattr(routing, "FAN_OUT", fan_out)
    rows = make_key_lists()
    doc_ids_by_key = defaultdict(list)
    for doc_id, keys in rows:
        for key in keys or []:
            doc_ids_by_key[key & LOW_32_BITS_MASK].append(doc_id)
    shared = {
        key: doc_ids for key, doc_ids in doc_ids_by_key.items() if len(doc_ids) > 1
    }

    df = create_local_dataframe(spark, rows, "doc_id long, keys array<long>")
    actual = routing.find_shared_keys(df).collect()
    assert sorted((row.key & LOW_32_BITS_MASK, row.doc_id) for row in actual) == sorted(
        (key, doc_id) for key, doc_ids in shared.items() for doc_id in doc_ids
    )
    key_stats = {
        row.key & LOW_32_BITS_MASK: (row.n_holders, row.doc_id)
        for row in actual
        if row.doc_id == row.first_holder
    }
    assert key_stats == {
        key: (len(doc_ids), min(doc_ids)) for key, doc_ids in shared.items()
    }
    assert len({row.key for row in actual}) == len(shared)
    assert routing.find_shared_keys(df.filter("doc_id >= 500")).collect() == []


def test_packet_count_is_bounded_when_buckets_far_outnumber_buffered_keys():
    n_buckets = 25_000_000
    n_ranges = 25_000_000 // routing.FAN_OUT
    rng = np.random.default_rng(0)
    hashes = rng.integers(-(2**63), 2**63, 400_000)
    doc_ids = np.arange(400_000)
    coarse = next(routing._build_packets(hashes, doc_ids, None, n_ranges, n_buckets))
    single_range_hashes = rng.integers(0, 2**64 // n_ranges, 400_000)
    fine = next(
        routing._build_packets(
            single_range_hashes,
            doc_ids,
            np.ones(400_000, np.uint32),
            n_buckets,
            n_buckets,
        )
    )
    assert len(coarse) <= n_ranges + 1 and len(fine) <= routing.FAN_OUT + 3
