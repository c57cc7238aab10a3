import math
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from evenkeel.execution import create_local_dataframe
from evenkeel.llm import quality
from evenkeel.llm.quality import (
    MIN_VARIANCE,
    fit_quality_model,
    compute_text_statistics,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import collect_rows


def example(number: int) -> tuple[str, int]:
    """Return a synthetic text and its quality label. Every third example is deliberately corrupted."""
    text = generate_text(number, 20 + number)
    corrupted = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " $$$ "),
        generate_text(number, 3) * 40,
    ]
    return (text, 1) if number % 3 else (corrupted[number // 3 % 3], 0)


def fit(spark, rows, labels, **options):
    return fit_quality_model(
        documents(spark, rows),
        create_local_dataframe(spark, labels, "doc_id long, quality int"),
        **options,
    )


def test_scores_match_regularized_gaussian_posterior_and_generalize_to_unseen_texts(
    spark,
):
    texts, labels = map(np.array, zip(*map(example, range(240))))
    train_labels = list(enumerate(labels[:150].tolist()))
    ignored_labels = [(None, 1), (200, None), (201, 5), (999, 0), train_labels[0]]
    model = fit(
        spark,
        list(enumerate(texts.tolist())),
        train_labels + ignored_labels,
        pooling=0.3,
        shrinkage=0.2,
    )

    features = compute_text_statistics(pa.array(texts.tolist()))
    features_by_class = [features[:150][labels[:150] == label] for label in (0, 1)]
    pooled_covariance = (
        sum(
            len(samples) * np.cov(samples.T, bias=True) for samples in features_by_class
        )
        / 150
    )
    for samples, density in zip(features_by_class, (model.poor, model.good)):
        covariance = 0.8 * (
            0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_covariance
        )
        covariance += 0.2 * np.diag(
            np.maximum(pooled_covariance.diagonal(), MIN_VARIANCE)
        )
        centered = features - samples.mean(axis=0)
        squared_distances = (centered * np.linalg.solve(covariance, centered.T).T).sum(
            axis=1
        )
        expected = (
            np.log((len(samples) + 1) / 152)
            - (np.linalg.slogdet(covariance)[1] + squared_distances) / 2
        )
        assert density.log_at(features) == pytest.approx(expected)
    assert np.array_equal(model.chances(features[150:]) > 0.5, labels[150:])


def reference_statistics(text: str) -> list[float]:
    words = split_words(text)
    n_words = len(words)
    n_bytes = len("".join(words).encode())
    trigrams = list(zip(words, words[1:], words[2:]))
    char_patterns = ["[A-Z]", "[0-9]", r"[#$%&*+<=>@\[\\\]^_`{|}~]", "[!?]", "[.,;:]"]
    word_feature_counts = [
        sum(len(word.encode()) <= 3 for word in words),
        sum(word[0].isascii() and not word[0].isalpha() for word in words),
        sum(word == next_word for word, next_word in zip(words, words[1:])),
        n_words - len(set(words)),
        len(trigrams) - len(set(trigrams)),
    ]
    ratios = [
        len(re.findall(pattern, text)) / (n_bytes or 1) for pattern in char_patterns
    ] + [n / (n_words or 1) for n in word_feature_counts]
    length_features = n_words, n_bytes / (n_words or 1), n_words / len(text.split("\n"))
    return [
        *map(math.log1p, length_features),
        *(math.log((ratio + 0.01) / (1.01 - ratio)) for ratio in ratios),
    ]


def test_text_statistics_match_reference():
    texts = [
        *EDGE_CASE_TEXTS,
        *(example(number)[0] for number in range(12)),
        "a a a a",
        "a a [x] `y` {z} @q 7up",
    ]
    expected = np.array([reference_statistics(text or "") for text in texts])
    assert compute_text_statistics(pa.array(texts)) == pytest.approx(expected)


def test_model_load_preserves_scores_and_rejects_mismatched_statistics(
    spark, tmp_path, monkeypatch
):
    texts, labels = zip(*map(example, range(60)))
    model = fit(spark, list(enumerate(texts)), list(enumerate(labels)))
    path = f"{tmp_path}/quality.json"
    quality.save_quality_model(spark, model, path)
    score_cols = (
        scorer.score(F.col("text"))
        for scorer in (model, quality.load_quality_model(spark, path))
    )
    before, after = zip(
        *collect_rows(
            documents(spark, enumerate([*texts, *EDGE_CASE_TEXTS]))
            .select(*score_cols)
            .toDF("a", "b")
        )
    )
    assert before == after and len(set(before)) > 2
    monkeypatch.setattr(quality, "STATISTICS", quality.STATISTICS[::-1])
    with pytest.raises(ValueError, match="other statistics"):
        quality.load_quality_model(spark, path)


def test_text_statistics_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, "a b c", "c a b c a b c", "c c"]
    unbatched = np.vstack(
        [compute_text_statistics(pa.array([text], pa.string())) for text in texts]
    )
    assert np.isfinite(unbatched).all() and np.allclose(
        compute_text_statistics(pa.array(texts)), unbatched
    )


def test_handles_edge_case_rows_with_conflicting_labels(spark):
    rows = make_edge_case_rows()
    model = fit(spark, rows, [(0, 0), (1, 0), (-7, 1), (20, 1), (20, 0), (21, 1)])
    actual = collect_rows(
        documents(spark, rows).select(
            F.coalesce("text", F.lit("")), model.score(F.col("text"))
        )
    )
    assert len(actual) == len(rows) and all(0 <= score <= 1 for _, score in actual)
    assert len(set(actual)) == len({text for text, _ in actual})


@pytest.mark.parametrize(
    "rows, labels, score",
    [([], [], 1 / 2), ([(1, "a"), (2, "b c")], [(1, 1), (2, 1)], 3 / 4)],
)
def test_score_is_constant_when_a_class_is_missing(spark, rows, labels, score):
    assert fit(spark, rows, labels).chances(
        compute_text_statistics(pa.array(EDGE_CASE_TEXTS))
    ) == pytest.approx(score)
