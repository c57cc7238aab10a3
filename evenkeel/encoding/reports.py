"""Reports on an encoding's fitted parameters and their effect on new data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.encoding.encoders import Scaled
from evenkeel.encoding.recipes import Encoding, explode_subsets
from evenkeel.encoding.steps import profile_categorical_columns, profile_numeric_columns
from evenkeel.execution import run_concurrently, create_local_dataframe
from evenkeel.functions.columns import number
from evenkeel.operators.labels import FoldCounts
from evenkeel.operators.splits import is_in_fold
from evenkeel.roles import ColumnRoles


def baseline_state_by_fold(folds_df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return the baseline recipe's parameters for each fold and feature, fitted on the rows outside that fold."""
    spark = folds_df.sparkSession
    folds = list(FoldCounts.of(folds_df, roles.require_target(folds_df)).held_out)
    train_df = explode_subsets(folds_df, [~is_in_fold(fold) for fold in folds])
    numeric_stats, categorical_stats = run_concurrently(
        spark,
        lambda: profile_numeric_columns(train_df, roles.numeric, len(folds)),
        lambda: profile_categorical_columns(train_df, roles.text, len(folds)),
    )
    rows = []
    for fold, fold_numeric_stats, fold_categorical_stats in zip(
        folds, numeric_stats, categorical_stats
    ):
        for name, stats in fold_numeric_stats.items():
            scale = (
                Scaled(name, stats.median, *stats.filled_quartiles).scale
                if stats.n_present
                else None
            )
            rows.append(
                (fold, name, stats.n_missing > 0, stats.median, scale, None, None)
            )
        for name, stats in fold_categorical_stats.items():
            rows.append(
                (
                    fold,
                    name,
                    stats.has_gaps,
                    None,
                    None,
                    stats.top_level,
                    stats.n_distinct,
                )
            )
    schema = (
        "fold int, feature string, has_gaps boolean, fill_value double, scale double, "
        "fill_level string, n_levels bigint"
    )
    return create_local_dataframe(spark, rows, schema)


def build_scaling_report(encoding: Encoding, df: DataFrame) -> DataFrame:
    """Return each scaled feature's fitted parameters, with its imputed value count and scaled mean in ``df``."""
    scalers = [
        encoder
        for encoder in encoding.encoders
        if isinstance(encoder, Scaled) and encoder.fill is not None
    ]
    params_df = create_local_dataframe(
        df.sparkSession,
        [
            (
                i,
                scaler.feature,
                scaler.fill,
                scaler.q1,
                scaler.centre,
                scaler.q3,
                scaler.scale,
            )
            for i, scaler in enumerate(scalers)
        ],
        "position int, feature string, fill_value double, q1 double, centre double, q3 double, scale double",
    )
    stats_expr = F.array(
        *[
            F.struct(F.count_if(number(scaler.feature).isNull()), F.avg(scaler.value()))
            for scaler in scalers
        ]
    )
    stats_df = (
        df.agg(
            stats_expr.cast("array<struct<n_filled: bigint, mean: double>>").alias(
                "effects"
            )
        )
        .select(F.posexplode("effects").alias("position", "effect"))
        .select("position", "effect.*")
    )
    return params_df.join(stats_df, "position").drop("position")
