"""Evaluate submitted predictions against ground truth and compare model scores."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.aggregates import stable_mean
from evenkeel.functions.columns import column, count_missing
from evenkeel.roles import ColumnRoles

# Scores that are equal when rounded to this many decimal places are treated as ties.
COMPARISON_DECIMALS = 12


def join_ground_truth(
    predictions_df: DataFrame, truth_df: DataFrame, join_key: str
) -> DataFrame:
    """Deduplicate predictions and inner join them to the ground truth, dropping unmatched keys.

    Deduplicating first prevents heavily duplicated rows from skewing the join. Pass only the required
    columns, since all of them are compared and shuffled.
    """
    return predictions_df.distinct().join(truth_df, join_key)


def get_misclassified_rows(
    predictions_df: DataFrame, labelled_df: DataFrame, roles: ColumnRoles
) -> DataFrame:
    """Return incorrect predictions with their true label and missing feature count."""
    target = column(roles.require_target(labelled_df))
    truth_df = labelled_df.select(
        column(roles.key),
        target,
        count_missing(labelled_df, roles.features).alias("n_missing"),
    )
    return join_ground_truth(predictions_df, truth_df, roles.key).filter(
        ~target.eqNullSafe(F.col("predicted"))
    )


def average_fold_scores(
    fold_scores_df: DataFrame, group_cols: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Return the total ``n_rows`` and the unweighted mean of each metric across folds, per group."""
    mean_exprs = [stable_mean(column(name)).alias(name) for name in metrics]
    return fold_scores_df.groupBy(*group_cols).agg(
        F.sum("n_rows").alias("n_rows"), *mean_exprs
    )


def unpivot_metrics(wide_scores_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot metric columns into (``metric``, ``score``) rows."""
    id_cols = [column(name) for name in wide_scores_df.columns if name not in metrics]
    return wide_scores_df.unpivot(
        id_cols, [column(name) for name in metrics], "metric", "score"
    )


def summarize_scores(
    fold_scores_df: DataFrame, group_cols: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Return the score count, mean, and population standard deviation and variance per group and metric."""
    return (
        unpivot_metrics(fold_scores_df, metrics)
        .groupBy(*group_cols, "metric")
        .agg(
            F.count("score").cast("int").alias("n_folds"),
            stable_mean(F.col("score")).alias("mean_score"),
            F.stddev_pop("score").alias("std_score"),
            F.var_pop("score").alias("var_score"),
        )
    )


def rank_by_score(
    df: DataFrame, score_col: str, partition_cols: Sequence[str], ties_by: str
) -> DataFrame:
    """Add ``place``, the 1-based rank by descending score within each group of a summary table."""
    sort_keys = F.round(column(score_col), COMPARISON_DECIMALS).desc(), column(ties_by)
    return df.withColumn(
        "place",
        F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*sort_keys)),
    )


def compare_variants(
    long_scores_df: DataFrame,
    group_cols: Sequence[str],
    variant_col: str,
    variant_aliases: Mapping[str, str],
) -> DataFrame:
    """Pivot the ``score`` of two variants into columns and add ``gain``, the second minus the first.

    ``variant_aliases`` maps the two values of ``variant_col`` to their output column names, baseline first.
    """
    baseline_col, candidate_col = variant_aliases.values()
    return (
        long_scores_df.filter(column(variant_col).isin(*variant_aliases))
        .groupBy(*group_cols)
        .agg(
            *[
                F.max(F.when(column(variant_col) == value, F.col("score"))).alias(name)
                for value, name in variant_aliases.items()
            ]
        )
        .withColumn("gain", column(candidate_col) - column(baseline_col))
    )
