import random
from itertools import groupby

import pytest

from evenkeel.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import (
    documents,
    preserves_clashing_columns,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import collect_rows


def brute_force_dedup(rows, window: int) -> list[tuple]:
    """Return ``doc_id``, the remaining words, ``n_words``, ``n_removed`` and the maximal removed ranges per row."""
    docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    first_doc_ids = {}
    results = []
    for doc_id, words in sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0)):
        removed = [False] * len(words)
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            if (
                first_doc_ids.setdefault(
                    hash(tuple(words[start : start + window])), doc_id
                )
                < doc_id
            ):
                removed[start : start + window] = [True] * window
        runs = [
            list(indices)
            for is_removed, indices in groupby(range(len(words)), removed.__getitem__)
            if is_removed
        ]
        remaining = [word for word, is_removed in zip(words, removed) if not is_removed]
        results.append(
            (
                doc_id,
                remaining,
                len(words),
                sum(removed),
                [{"start": run[0], "end": run[-1] + 1} for run in runs],
            )
        )
    return results


def assert_matches_brute_force(deduplicated_df, rows, window: int) -> None:
    actual = collect_rows(
        deduplicated_df.select("doc_id", "text", "n_words", "n_removed", "removed")
    )
    actual = [(doc_id, split_words(text), *stats) for doc_id, text, *stats in actual]
    assert sorted(map(repr, actual)) == sorted(
        map(repr, brute_force_dedup(rows, window))
    )


@pytest.mark.parametrize("window, vocabulary", [(2, 40), (7, 3), (12, 2)])
def test_matches_brute_force_with_small_vocabulary(spark, window, vocabulary):
    rows = [(i % 50, generate_text(i, i * 2, vocabulary)) for i in range(60)]
    assert_matches_brute_force(
        remove_duplicate_substrings(documents(spark, rows), window), rows, window
    )


def test_overlapping_and_edited_passages_across_partitions(spark):
    rng = random.Random(3)
    passage = generate_text(0, 400).split()
    rows = []
    for doc_id in rng.sample(range(1000), 200):
        start = rng.randrange(350)
        excerpt = passage[start : start + rng.choice([30, 49, 50, 51, 80, 200])]
        excerpt = [
            "variant" if (start + i) % 60 == 0 and doc_id > 300 else word
            for i, word in enumerate(excerpt)
        ]
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id % 9, 20)} {' '.join(excerpt)} {'again ' * (doc_id % 70)}",
            )
        )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert_matches_brute_force(
            remove_duplicate_substrings(documents(spark, rows, 5)), rows, 50
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_edge_case_rows(spark):
    passage = generate_text(8, 50)
    rows = [
        *make_edge_case_rows(),
        (30, generate_text(1, 100_000)),
        (None, passage),
        (31, passage),
        (31, passage),
    ]
    rows += [(32, f"{passage} " * 2)]
    rows += [
        (33, f" before\n\n{passage}\t after\n"),
        (33, generate_text(9, 70)),
        (34, passage.upper()),
        (35, generate_text(8, 49)),
    ]
    deduplicated_df = remove_duplicate_substrings(documents(spark, rows))
    assert_matches_brute_force(deduplicated_df, rows, 50)
    changed = set(collect_rows(deduplicated_df.select("doc_id", "text"))) - set(rows)
    assert changed == {(30, ""), (32, ""), (33, " before\n\nafter\n")}
    assert preserves_clashing_columns(deduplicated_df)


def test_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()
