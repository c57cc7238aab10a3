"""Test quotient filters, phrase counts and collocations against Counter-based references on synthetic texts."""

import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from evenkeel.execution import create_local_dataframe
from evenkeel.llm import phrase_counts, quotient_filters
from evenkeel.llm.collocations import score_phrases, top_collocations
from evenkeel.llm.phrase_counts import PhraseCounts, count_phrases
from evenkeel.llm.quotient_filters import FilterLayout, KeyPermutation, Tally
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows


def make_corpus(spark, rows):
    return with_clashing_columns(
        create_local_dataframe(spark, rows, "lang string, text string").repartition(3)
    )


def reference_ngram_counts(rows, max_words: int = 5) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split("[.,;:!?\x0a-\x0d]", ascii_lower(text)):
            words = re.findall("[^ \t]+", segment)
            spans = (
                (i, i + n)
                for n in range(1, max_words + 1)
                for i in range(len(words) - n + 1)
            )
            counts.update(
                ("und" if lang is None else lang, tuple(words[start:end]))
                for start, end in spans
            )
    return counts


def reference_collocations(
    rows, top_k: int, min_count: int, nested_percent: int
) -> list[tuple]:
    counts, result = reference_ngram_counts(rows), []
    for lang in {lang for lang, _ in counts}:
        freqs = {
            words: count
            for (ngram_lang, words), count in counts.items()
            if ngram_lang == lang
        }
        n_words = sum(count for words, count in freqs.items() if len(words) == 1)
        candidates, scored = {
            " ".join(words): freq
            for words, freq in freqs.items()
            if len(words) > 1 and freq >= min_count
        }, []
        for phrase, freq in candidates.items():
            enclosing_counts = [
                count
                for other, count in candidates.items()
                if other != phrase and f" {phrase} " in f" {other} "
            ]
            words = tuple(phrase.split(" "))
            splits = [
                (k, freqs[words[:k]], freqs[words[k:]]) for k in range(1, len(words))
            ]
            score, _, left, right = min(
                (1000 * freq * n_words // (left * right), k, left, right)
                for k, left, right in splits
            )
            if all(100 * count < nested_percent * freq for count in enclosing_counts):
                scored.append(
                    (
                        -score,
                        -freq,
                        phrase.encode(),
                        phrase,
                        freq,
                        left,
                        right,
                        n_words,
                        score,
                    )
                )
        result += [
            (lang, rank, *row[3:]) for rank, row in enumerate(sorted(scored)[:top_k], 1)
        ]
    return result


def generate_random_text(seed: int, n_parts: int) -> str:
    parts = [
        "a ",
        "A ",
        "b\t",
        "é ",
        "É ",
        "🙂 ",
        "￮ ",
        "x y z w v u ",
        ". ",
        "\n",
        "q,",
    ]
    return "".join(random.Random(seed).choices(parts, k=n_parts))


@given(
    st.integers(1, 6),
    st.integers(1, 40),
    st.integers(4, 10),
    st.integers(0, 300),
    st.integers(0, 2**32),
)
@settings(deadline=None)
def test_merged_filters_preserve_all_ngrams_and_counts(
    n, id_bits, range_bits, size, seed
):
    rng = np.random.default_rng(seed)
    permutation = KeyPermutation(n, id_bits, range_bits)
    layout = FilterLayout(permutation, 0, range_bits)
    ngram_pool = rng.integers(0, 1 << id_bits, (n, 100))
    expected, parts = Counter(), []
    for origin in range(3):
        ngrams = ngram_pool[:, rng.integers(0, 100, size)]
        counts = 1 << rng.integers(0, 50, size) // 8 * 8
        parts.append(layout.parts(Tally.of(permutation.keys(ngrams), counts), origin))
        for ngram, count in zip(ngrams.T.tolist(), counts.tolist()):
            expected[tuple(ngram)] += count
    keys, counts = layout.merged(pa.concat_batches(parts))
    assert sorted(
        zip(map(tuple, permutation.ngrams(keys).T.tolist()), counts.tolist())
    ) == sorted(expected.items())


def test_filter_is_smaller_than_raw_keys_and_evenly_partitioned():
    permutation = KeyPermutation(2, 18, 6)
    bigrams = np.array([np.ones(250_000, int), np.arange(250_000)])
    parts = FilterLayout(permutation, 0, 6).parts(
        Tally.of(permutation.keys(bigrams)), 0
    )
    sizes = [len(slots) for slots in parts["slots"].to_pylist()]
    assert (
        parts.nbytes < 250_000 * 36 / 8
        and len(sizes) == 64
        and max(sizes) < 1.2 * min(sizes)
    )


def test_counts_are_exact_with_multilevel_merge_and_saturated_bitmap(
    spark, monkeypatch
):
    monkeypatch.setattr(phrase_counts, "SHARD_BYTES", 2000)
    monkeypatch.setattr(phrase_counts, "MAX_BITMAP_BITS", 8)
    monkeypatch.setattr(quotient_filters, "FILTER_BITS", 8)
    monkeypatch.setattr(quotient_filters, "FAN_OUT_BITS", 3)
    rows = [
        (
            "ab"[seed % 2],
            generate_random_text(seed, 200) + generate_text(seed % 20, 200),
        )
        for seed in range(60)
    ]
    result = count_phrases(make_corpus(spark, rows), min_count=2, max_words=6)
    expected = [
        (lang, list(words), count)
        for (lang, words), count in reference_ngram_counts(rows, 6).items()
        if count >= 2
    ]
    assert sorted(collect_rows(result.phrases)) == sorted(expected)


def test_handles_edge_case_rows_ties_and_nested_phrases(spark):
    rows = [
        (lang, generate_random_text(seed, 400))
        for seed, lang in enumerate(["en", "en", None, "und", "", "fr"])
    ]
    rows += [
        *(("odd", text) for text in EDGE_CASE_TEXTS * 4),
        ("long", "la " * 100_000),
        ("mute", None),
        ("rare", "a b"),
    ]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("*/_SUCCESS"))
    result_df = top_collocations(
        make_corpus(spark, rows), top=40, min_count=4, nested_percent=80
    )
    assert_same_rows(collect_rows(result_df), reference_collocations(rows, 40, 4, 80))
    assert len(set(checkpoint_dir.glob("*/_SUCCESS")) - before) == 1


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 10**13 + 1
    left = 3 * 10**13 + 3
    right = 10**13 + 7
    n_words = 3 * (10**13 + 7) * 301 - 1
    rows = [("en", ["x", "y"], freq), ("en", ["x"], left), ("en", ["y"], right)]
    phrases_df = create_local_dataframe(
        spark, rows, "lang string, words array<string>, count long"
    )
    scored_df = score_phrases(
        PhraseCounts(
            phrases_df,
            create_local_dataframe(spark, [("en", n_words)], "lang string, n long"),
        )
    )
    assert collect_rows(scored_df) == [
        ("en", "x y", freq, left, right, n_words, 300_999)
    ]


def test_handles_empty_input(spark):
    assert top_collocations(make_corpus(spark, [])).isEmpty()
