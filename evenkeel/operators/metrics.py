"""Classification metrics computed for any number of prediction groups at once.

Predictions hold the true label in a target column and the predicted label in ``predicted``. A single
scan aggregates them into confusion counts per group, from which all metrics are computed. A null or
unknown prediction counts as incorrect. Scores are always unweighted.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark import errors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.execution import union_all
from evenkeel.functions.aggregates import stable_mean
from evenkeel.functions.coding import encode_ordinal
from evenkeel.functions.columns import column, indices
from evenkeel.functions.probabilities import (
    PROBABILITY_FLOOR,
    is_valid_probability_array,
)
from evenkeel.storage import checkpoint_table

logger = logging.getLogger(__name__)

# Errors that a user-supplied metric or model can raise during planning or execution. A lost executor, an unreadable
# file or a cancelled job raises none of these, so it fails the whole job instead of producing a missing score.
EVALUATION_ERRORS = (
    ValueError,
    errors.AnalysisException,
    errors.ArithmeticException,
    errors.ArrayIndexOutOfBoundsException,
    errors.DateTimeException,
    errors.IllegalArgumentException,
    errors.PySparkTypeError,
    errors.SparkRuntimeException,
)
GRID_SHARES = 64


class Tally(NamedTuple):
    """Counts for one class within a group: true positives, actual rows (support) and predicted rows."""

    hits: Column
    n_true: Column
    n_predicted: Column

    @property
    def recall(self) -> Column:
        """Return the recall, or null if the class appears only in the predictions."""
        return F.try_divide(self.hits, self.n_true)

    @property
    def f1(self) -> Column:
        return F.try_divide(2 * self.hits, self.n_true + self.n_predicted)


@dataclass(frozen=True)
class ClassMetric:
    """A metric aggregated from a group's per-class counts."""

    name: str
    aggregate: Callable[[Tally], Column]


@dataclass(frozen=True)
class RowMetric:
    """A metric that averages ``value(true_label)`` over a group's rows. ``value`` may reference any column.

    A null value marks the row as invalid, which fails the metric for that row's group.
    """

    name: str
    value: Callable[[Column], Column]


Metric = ClassMetric | RowMetric

ACCURACY = ClassMetric(
    "accuracy", lambda counts: F.try_divide(F.sum(counts.hits), F.sum(counts.n_true))
)
BALANCED_ACCURACY = ClassMetric(
    "balanced_accuracy", lambda counts: stable_mean(counts.recall)
)
MACRO_F1 = ClassMetric("macro_f1", lambda counts: stable_mean(counts.f1))
WORST_RECALL = ClassMetric("worst_recall", lambda counts: F.min(counts.recall))
STANDARD_METRICS = (ACCURACY, BALANCED_ACCURACY, MACRO_F1)


def log_loss(classes: Sequence[str]) -> RowMetric:
    """Build a log loss metric. The ``probabilities`` array must follow the order of ``classes``."""

    def compute_row_loss(true_label: Column) -> Column:
        probs = F.col("probabilities")
        true_prob = F.get(probs, encode_ordinal(true_label, classes))
        clipped_prob = F.greatest(true_prob, F.lit(PROBABILITY_FLOOR))
        return F.when(
            is_valid_probability_array(probs, len(classes)) & true_prob.isNotNull(),
            -F.log(clipped_prob),
        )

    return RowMetric("log_loss", compute_row_loss)


def compute_confusion_counts(
    predictions: DataFrame, target: str, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return ``n_rows`` for each observed combination of group, ``truth`` and ``predicted``."""
    grouped = predictions.groupBy(*by, column(target).alias("truth"), "predicted")
    return grouped.agg(F.count("*").alias("n_rows"), *extra_aggs)


def scores(
    predictions: DataFrame,
    target: str,
    by: Sequence[str] = (),
    metrics: Sequence[Metric] = STANDARD_METRICS,
) -> DataFrame:
    """Return one row per group, with ``n_rows`` and a column for each metric."""
    metric_cols = [column(metric.name) for metric in metrics]
    return _compute_scores_and_invalid_counts(predictions, target, by, metrics).select(
        *by, "n_rows", *metric_cols
    )


def compute_scores_from_counts(
    counts: DataFrame,
    by: Sequence[str],
    metrics: Sequence[ClassMetric],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute ``scores`` from counts in the ``compute_confusion_counts`` format, summing ``sum_cols`` per group."""
    class_counts = Tally(*map(F.col, Tally._fields))
    return (
        _compute_class_counts(counts, by, sum_cols)
        .groupBy(*by)
        .agg(
            F.coalesce(F.sum("n_true"), F.lit(0)).alias("n_rows"),
            *[
                metric.aggregate(class_counts).cast("double").alias(metric.name)
                for metric in metrics
            ],
            *[F.sum(name).alias(name) for name in sum_cols],
        )
    )


def evaluate(
    predictions: DataFrame, target: str, by: Sequence[str], metrics: Sequence[Metric]
) -> DataFrame:
    """Eagerly compute ``score`` and ``n_invalid`` for each group and ``metric``.

    A metric that encounters invalid rows or raises an error is logged and gets a null score. Other
    metrics are not affected.
    """
    try:
        wide_df = _compute_scores_and_invalid_counts(predictions, target, by, metrics)
        metric_structs = [
            F.struct(
                F.lit(metric.name).alias("metric"),
                column(metric.name).alias("score"),
                (F.col(f"_invalid_{i}") if isinstance(metric, RowMetric) else F.lit(0))
                .cast("long")
                .alias("n_invalid"),
            )
            for i, metric in enumerate(metrics)
        ]
        results = checkpoint_table(
            wide_df.select(*by, F.inline(F.array(*metric_structs)))
        )
    except EVALUATION_ERRORS as error:
        if len(metrics) > 1:
            return union_all(
                evaluate(predictions, target, by, [metric]) for metric in metrics
            )
        logger.warning("Metric %r could not be computed: %s", metrics[0].name, error)
        return scores(predictions, target, by, metrics=[]).select(
            *by,
            F.lit(metrics[0].name).alias("metric"),
            F.lit(None).cast("double").alias("score"),
            F.col("n_rows").alias("n_invalid"),
        )
    failures = (
        results.filter(F.col("n_invalid") > 0)
        .groupBy("metric")
        .agg(F.count("*"), F.sum("n_invalid"))
    )
    for name, n_groups, n_invalid in failures.collect():
        logger.warning(
            "Metric %r failed for %d groups, which have %d invalid rows.",
            name,
            n_groups,
            n_invalid,
        )
    return results


def compute_class_recall(
    predictions: DataFrame, target: str, by: Sequence[str], classes: Sequence[str]
) -> DataFrame:
    """Return true positives, false negatives and recall per group and listed class (all 0 if it has no rows)."""
    is_correct = column(target).eqNullSafe(F.col("predicted"))
    by_class = (
        predictions.groupBy(*by, column(target).alias("truth"))
        .agg(
            F.struct(
                F.count_if(is_correct).alias("found"),
                F.count_if(~is_correct).alias("missed"),
            ).alias("counts")
        )
        .groupBy(*by)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("truth", "counts"))).alias(
                "counts"
            )
        )
    )
    class_array = F.lit(list(classes)).cast(
        f"array<{dict(predictions.dtypes)[target]}>"
    )
    counts = F.try_element_at("counts", column(target))
    true_positives, false_negatives = (
        F.coalesce(counts[name], F.lit(0)) for name in ("found", "missed")
    )
    return by_class.withColumn(target, F.explode(class_array)).select(
        *by,
        column(target),
        true_positives.alias("true_positives"),
        false_negatives.alias("false_negatives"),
        F.coalesce(
            F.try_divide(true_positives, true_positives + false_negatives), F.lit(0.0)
        ).alias("recall"),
    )


def compute_confusion_matrix(
    predictions: DataFrame, target: str, by: Sequence[str]
) -> DataFrame:
    """Return ``n_rows`` for every label pair in each group, and its ``share`` of the true label's rows.

    Null predictions have no cell but count toward the denominator, so the diagonal equals per-class recall.
    """
    counts = checkpoint_table(compute_confusion_counts(predictions, target, by))
    # Salt the true labels and replicate the predicted labels to spread each group's cross join over several tasks.
    labels = _compute_class_counts(counts, by)
    salt = F.pmod(F.hash("label"), F.lit(GRID_SHARES))
    true_labels = labels.select(
        *by, F.col("label").alias("truth"), "n_true", salt.alias("_share")
    )
    predicted_labels = labels.select(
        *by, F.col("label").alias("predicted"), indices(GRID_SHARES).alias("_share")
    )
    label_pairs = true_labels.join(predicted_labels, [*by, "_share"])
    return label_pairs.join(counts, [*by, "truth", "predicted"], "left").select(
        *by,
        F.col("truth").alias("true_label"),
        F.col("predicted").alias("predicted_label"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce(F.try_divide("n_rows", "n_true"), F.lit(0.0)).alias("share"),
    )


def _compute_scores_and_invalid_counts(
    predictions: DataFrame, target: str, by: Sequence[str], metrics: Sequence[Metric]
) -> DataFrame:
    """Compute all scores, aggregating each row metric's sum and invalid row count with the confusion counts."""
    row_metrics = {
        i: metric for i, metric in enumerate(metrics) if isinstance(metric, RowMetric)
    }
    sums, means = {}, {}
    for i, metric in row_metrics.items():
        value = metric.value(column(target)).cast("double")
        sums |= {f"_sum_{i}": F.sum(value), f"_invalid_{i}": F.count_if(value.isNull())}
        means[metric.name] = F.when(
            F.col(f"_invalid_{i}") == 0, F.col(f"_sum_{i}") / F.col("n_rows")
        )
    counts = compute_confusion_counts(
        predictions, target, by, *[total.alias(name) for name, total in sums.items()]
    )
    class_metrics = [metric for metric in metrics if isinstance(metric, ClassMetric)]
    return compute_scores_from_counts(
        counts, by, class_metrics, list(sums)
    ).withColumns(means)


def _compute_class_counts(
    counts: DataFrame, by: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``Tally`` columns per group and ``label``. Each cell counts toward its true and predicted labels."""
    is_true_label = F.col("as_truth")
    n_rows = F.col("n_rows")
    is_true_positive = is_true_label & (F.col("truth") == F.col("predicted"))
    return (
        counts.withColumn("as_truth", F.explode(F.lit([True, False])))
        .withColumn(
            "label", F.when(is_true_label, F.col("truth")).otherwise(F.col("predicted"))
        )
        .filter(F.col("label").isNotNull())
        .groupBy(*by, "label")
        .agg(
            F.sum(F.when(is_true_positive, n_rows).otherwise(0)).alias("hits"),
            F.sum(F.when(is_true_label, n_rows).otherwise(0)).alias("n_true"),
            F.sum(F.when(~is_true_label, n_rows).otherwise(0)).alias("n_predicted"),
            *[
                F.sum(F.when(is_true_label, F.col(name))).alias(name)
                for name in sum_cols
            ],
        )
    )
