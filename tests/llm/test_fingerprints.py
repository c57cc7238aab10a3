import pytest
import xxhash
from pyspark.sql import functions as F

from evenkeel.execution import create_local_dataframe
from evenkeel.llm.fingerprints import (
    dictionary_phrases,
    minhash_similarity,
    minhash_signature,
)
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import collect_rows


def compute_similarities(spark, pairs) -> list[float]:
    df = create_local_dataframe(spark, pairs, "one string, other string")
    return [
        value
        for value, in collect_rows(
            df.select(
                minhash_similarity(
                    *(minhash_signature(df[name]) for name in df.columns)
                )
            )
        )
    ]


def reference_fingerprint(text: str) -> bytes:
    """Compute the MinHash signature with a trie-based LZ78 parse, tracking the minimum hash of each bin."""
    node = root = {}
    start, min_hashes = 0, {}
    for end, char in enumerate(text, 1):
        if char in node:
            node = node[char]
            continue
        digest = xxhash.xxh3_64_intdigest(text[start:end].encode())
        min_hashes[digest >> 16 & 255] = min(
            digest, min_hashes.get(digest >> 16 & 255, digest)
        )
        node[char], node, start = {}, root, end
    bin_values = (
        min(min_hashes[i] & 0xFFFF, 0xFFFE) if i in min_hashes else 0xFFFF
        for i in range(256)
    )
    return b"".join(value.to_bytes(2, "little") for value in bin_values)


def test_signatures_match_reference(spark):
    actual = collect_rows(
        documents(spark, make_edge_case_rows()).select(
            "text", minhash_signature(F.col("text"))
        )
    )
    assert len(actual) == len(make_edge_case_rows()) and all(
        reference_fingerprint(text or "") == signature for text, signature in actual
    )


def test_dictionary_phrases_match_lz78_parse():
    assert dictionary_phrases("abbababbbaabaa") == {
        "a",
        "b",
        "ba",
        "bab",
        "bb",
        "aa",
        "baa",
    }
    assert dictionary_phrases("éééé") == {"é", "éé"} and dictionary_phrases("") == set()


def test_minhash_similarity_estimates_jaccard_of_phrase_sets(spark):
    sizes = [
        (n_words, n_words * quarters // 4)
        for n_words in (8, 200, 5000)
        for quarters in range(5)
    ]
    pairs = [
        (
            generate_text(0, n_words),
            f"{generate_text(0, n_shared)} {generate_text(1, n_words - n_shared)}",
        )
        for n_words, n_shared in sizes
    ]
    phrase_sets = [tuple(map(dictionary_phrases, pair)) for pair in pairs]
    assert compute_similarities(spark, pairs) == pytest.approx(
        [len(a & b) / len(a | b) for a, b in phrase_sets], abs=0.09
    )


def test_handles_empty_texts_and_null_signatures(spark):
    assert compute_similarities(spark, [(None, ""), ("", "a"), ("a", "a")]) == [1, 0, 1]
    null_similarity = minhash_similarity(
        F.lit(None).cast("binary"), minhash_signature(F.lit("a"))
    )
    assert collect_rows(spark.range(1).select(null_similarity)) == [(None,)]


def test_signatures_are_deterministic_and_do_not_truncate_long_texts(spark):
    rows = [
        *make_edge_case_rows(),
        (60, f"{generate_text(1, 240_000)} {generate_text(2, 10_000).upper()}"),
    ]
    actual = collect_rows(
        documents(spark, rows).select(
            F.coalesce("text", F.lit("")), minhash_signature(F.col("text"))
        )
    )
    assert len(actual) == len(rows)
    assert (
        len(set(actual))
        == len({text for text, _ in actual})
        == len({signature for _, signature in actual})
    )
    assert documents(spark, []).select(minhash_signature(F.col("text"))).collect() == []
