"""Score text quality with regularised quadratic discriminant analysis (Friedman, 1989).

Each text is reduced to a few features on log and logit scales, where each class is roughly Gaussian. Each class
covariance is shrunk towards the pooled covariance and towards its diagonal, so that a feature with very low variance
in the training data cannot dominate the score. Fitting aggregates moments on the executors over all labelled
documents, and scoring is map-only. Only the features of labelled documents are shuffled.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.llm.batches import (
    from_list_array,
    map_batches,
    make_text_udf,
    to_list_array,
)
from evenkeel.llm.tables import (
    select_id_and_text,
    repartition_if_small,
    split_by_bloom_filter,
)
from evenkeel.llm.words import Words, span_hashes
from evenkeel.storage import read_json, write_json

STATISTICS = (
    "words",
    "bytes_per_word",
    "words_per_line",
    "capitals",
    "digits",
    "symbols",
    "exclamations",
    "sentence_marks",
    "short_words",
    "words_without_initial",
    "doubled_words",
    "repeated_words",
    "repeated_triples",
)
SMOOTHING = 0.01
MIN_VARIANCE = 0.01


@dataclass(frozen=True)
class ClassDensity:
    """Prior-weighted Gaussian density of one class. The covariance is stored as its inverse Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray
    log_height: float

    @classmethod
    def of(
        cls, prior: float, mean: np.ndarray, covariance: np.ndarray
    ) -> "ClassDensity":
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(cholesky.diagonal()).sum(),
        )

    @classmethod
    def from_state(cls, state: dict) -> "ClassDensity":
        return cls(
            np.array(state["mean"]), np.array(state["whitener"]), state["log_height"]
        )

    def state(self) -> dict:
        return {
            name: np.asarray(values).tolist() for name, values in asdict(self).items()
        }

    def log_at(self, features: np.ndarray) -> np.ndarray:
        mahalanobis_sq = np.square(
            np.einsum("ij,kj->ik", features - self.mean, self.whitener)
        ).sum(axis=1)
        return self.log_height - mahalanobis_sq / 2


@dataclass(frozen=True)
class QualityModel:
    poor: ClassDensity
    good: ClassDensity

    def score(self, text: Column) -> Column:
        """Return the probability, from 0 to 1 and never null, that a text is good. Texts are not truncated.

        The score depends only on the text, so duplicate rows get the same score. Null is scored as an empty string.
        """
        score_udf = make_text_udf(
            lambda texts: pa.array(self.chances(compute_text_statistics(texts))),
            "double",
        )
        return score_udf(text.cast("string"))

    def chances(self, statistics: np.ndarray) -> np.ndarray:
        return np.exp(
            -np.logaddexp(
                0, self.poor.log_at(statistics) - self.good.log_at(statistics)
            )
        )


def save_quality_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Save the model to a new JSON file, so that later crawls can be scored consistently without labels."""
    write_json(
        spark,
        path,
        {
            "statistics": STATISTICS,
            "poor": model.poor.state(),
            "good": model.good.state(),
        },
    )


def load_quality_model(spark: SparkSession, path: str) -> QualityModel:
    """A saved model, which gives exactly its earlier scores. One that was fitted on other statistics is refused."""
    state = read_json(spark, path)
    if tuple(state["statistics"]) != STATISTICS:
        raise ValueError(
            f"The model in {path} was fitted on other statistics. Fit it again."
        )
    return QualityModel(
        ClassDensity.from_state(state["poor"]), ClassDensity.from_state(state["good"])
    )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float = 0.5,
    shrinkage: float = 0.25,
) -> QualityModel:
    """Fit a model on all documents whose ``quality`` in ``labels`` is 1 (good) or 0 (poor).

    ``pooling`` is the weight of the pooled covariance in each class covariance, and ``shrinkage`` is the weight of
    its diagonal. Labels are deduplicated but documents are not, and a document with both labels counts once in each
    class. Null ids, other label values and extra columns are ignored. If either class has no examples, every text
    is scored with the prior of the good class, using add-one smoothing.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError(
            "pooling must be from 0 to 1, and shrinkage above 0 and at most 1."
        )
    labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("int")
    )
    labelled_df, _ = split_by_bloom_filter(
        repartition_if_small(select_id_and_text(documents)), labels
    )
    features_df = labelled_df.select(
        "doc_id",
        make_text_udf(_statistics_as_list_array, "array<double>")("text").alias(
            "statistics"
        ),
    )
    partial_sums = map_batches(
        features_df.join(labels.distinct(), "doc_id"),
        _sum_moments,
        "cell long, total double",
    )
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for flat_index, total in partial_sums.groupBy("cell").sum("total").collect():
        moments.flat[flat_index] = total
    return fit_discriminant(moments, pooling, shrinkage)


def fit_discriminant(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    """Fit the model from the per-class sums of outer products of ``(1, *statistics)``."""
    counts = moments[:, 0, 0]
    n_features = moments.shape[1] - 1
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return QualityModel(
            *(
                ClassDensity.of(prior, np.zeros(n_features), np.eye(n_features))
                for prior in priors
            )
        )
    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    blended_covs = (1 - pooling) * covariances + pooling * pooled_cov
    shrunk_covs = (1 - shrinkage) * blended_covs + shrinkage * np.diag(
        np.maximum(pooled_cov.diagonal(), MIN_VARIANCE)
    )
    return QualityModel(*map(ClassDensity.of, priors, means, shrunk_covs))


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute ``STATISTICS`` for each text: three log-scaled sizes, followed by logit-scaled byte and word ratios."""
    words = Words.of(texts)
    n_texts = len(texts)
    n_words = words.counts
    word_lengths = words.ends - words.starts
    bin_indices = (
        np.repeat(np.arange(n_texts) << 8, np.diff(words.byte_bounds)) | words.data
    )
    histogram = np.bincount(bin_indices, minlength=n_texts << 8).reshape(n_texts, 256)
    text_ids = np.repeat(np.arange(n_texts), n_words)
    hashes = words.hashes()
    n_bytes = np.bincount(text_ids, word_lengths, n_texts)

    def byte_ratio(characters: bytes) -> np.ndarray:
        return histogram[:, list(characters)].sum(axis=1) / np.maximum(n_bytes, 1)

    def word_ratio(row_ids: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids, minlength=n_texts) / np.maximum(n_words, 1)

    def duplicate_ratio(row_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        keys = np.sort(row_ids << 40 | (values >> 24).astype(np.int64))
        return word_ratio(keys[1:][keys[1:] == keys[:-1]] >> 40)

    initials = words.data[words.starts] | 0x20
    trigram_starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    sizes = [
        n_words,
        n_bytes / np.maximum(n_words, 1),
        n_words / (histogram[:, ord("\n")] + 1),
    ]
    ratios = np.array(
        [
            byte_ratio(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
            byte_ratio(b"0123456789"),
            byte_ratio(b"#$%&*+<=>@[\\]^_`{|}~"),
            byte_ratio(b"!?"),
            byte_ratio(b".,;:"),
            word_ratio(text_ids[word_lengths <= 3]),
            word_ratio(
                text_ids[
                    (initials < ord("a")) | (initials > ord("z")) & (initials < 0x80)
                ]
            ),
            word_ratio(
                text_ids[1:][
                    (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
                ]
            ),
            duplicate_ratio(text_ids, hashes),
            duplicate_ratio(
                text_ids[trigram_starts], span_hashes(hashes, trigram_starts, 3)
            ),
        ]
    )
    return np.vstack(
        [np.log1p(sizes), np.log((ratios + SMOOTHING) / (1 - ratios + SMOOTHING))]
    ).T.copy()


def _statistics_as_list_array(texts: pa.Array) -> pa.ListArray:
    return to_list_array(
        compute_text_statistics(texts).ravel(),
        np.arange(len(texts) + 1) * len(STATISTICS),
    )


def _sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for batch in batches:
        features = np.insert(
            from_list_array(batch["statistics"])[0].reshape(-1, len(STATISTICS)),
            0,
            1.0,
            axis=1,
        )
        for label, class_moments in enumerate(moments):
            class_features = features[batch["quality"].to_numpy() == label]
            class_moments += class_features.T @ class_features
    yield pa.record_batch({"cell": np.arange(moments.size), "total": moments.ravel()})
