"""Compare spelling variant clusters with a brute-force pairwise reference on synthetic words."""

import itertools
import random
import re
from collections import Counter

import pytest

from evenkeel.execution import create_local_dataframe
from evenkeel.llm import spelling
from evenkeel.llm.spelling import cluster_spelling_variants, explode_words
from tests.llm.support import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows


def is_one_edit_apart(left: str, right: str) -> bool:
    short, long = sorted([left, right], key=len)
    if left == right or len(long) - len(short) > 1:
        return False
    first_diff = next(
        (i for i, char in enumerate(short) if char != long[i]), len(short)
    )
    return short[first_diff + (len(short) == len(long)) :] == long[first_diff + 1 :]


def reference_spelling_groups(
    counts: Counter, min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    best = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    parents = {
        word: parent
        for word, parent in best.items()
        if counts[parent] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    ]


def extract_words(text: str | None) -> list[str]:
    return re.findall("[A-Za-zÀ-ÿ]+", ascii_lower(text))


def make_occurrences_df(spark, counts: Counter):
    return with_clashing_columns(
        create_local_dataframe(spark, zip([*counts.elements(), None]), "word string")
    )


def test_finds_all_pairs_in_oversized_buckets(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BUCKET_WORDS", 4)
    rng = random.Random(0)
    words = {"".join(rng.choices("aé🙂", k=rng.randrange(9))) for _ in range(900)}
    counts = Counter(
        {word: rng.choice([1, 2, 2, 3, 4, 8, 20]) for word in sorted(words)}
    )
    result_df = cluster_spelling_variants(
        make_occurrences_df(spark, counts), min_length=0, min_count=2
    )
    assert_same_rows(collect_rows(result_df), reference_spelling_groups(counts, 0, 2))


def test_bucket_size_is_bounded_when_all_words_share_a_prefix(spark, monkeypatch):
    original_small_buckets = spelling._small_buckets
    sizes = []

    def record_bucket_sizes(entries, keep):
        for buckets_df in original_small_buckets(entries, keep):
            sizes.extend(
                size for _, size in buckets_df.groupBy("bucket").count().collect()
            )
            yield buckets_df

    monkeypatch.setattr(spelling, "_small_buckets", record_bucket_sizes)
    counts = Counter(
        "same" + "".join(suffix) for suffix in itertools.product("abcdefg", repeat=4)
    )
    result_df = cluster_spelling_variants(
        make_occurrences_df(spark, counts), min_count=1
    )
    assert (
        collect_rows(result_df.groupBy("n_near").count()) == [(24, 7**4)]
        and max(sizes) <= spelling.BUCKET_WORDS
    )


def test_edge_case_documents_ties_long_words_and_chains(spark):
    chain = " ".join(f"{'chain' + 's' * step} " * 3 * 2**step for step in range(7))
    long_words = f"{'xy' * 5000} " * 6 + f"{'xy' * 2000}y{'xy' * 3000} " * 3
    rows = [
        *make_edge_case_rows(),
        (30, chain),
        (31, long_words),
        *[(32, "TIEDa,tiedb9tiedb tiedc-tiedc ÉLÈVE élève ÉlÈve")] * 3,
    ]
    actual = collect_rows(
        cluster_spelling_variants(explode_words(documents(spark, rows)))
    )
    assert_same_rows(
        actual,
        reference_spelling_groups(
            Counter(word for _, text in rows for word in extract_words(text))
        ),
    )
    assert {
        ("tieda", "tiedb", "tiedb", 3, 2, 6),
        ("chain", "chains", "chainssssss", 3, 1, 6),
    } <= set(actual)


def test_empty_input_and_invalid_min_ratio(spark):
    empty_df = explode_words(documents(spark, []))
    assert cluster_spelling_variants(empty_df).isEmpty()
    with pytest.raises(ValueError, match="min_ratio"):
        cluster_spelling_variants(empty_df, min_ratio=1)
