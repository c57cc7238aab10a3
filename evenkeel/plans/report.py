"""Exploratory data analysis report: builds the chart data for a labelled and an unlabelled dataset."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.execution import map_concurrently, run_concurrently, union_with_source
from evenkeel.operators import correlation, distributions, drift, overview, summaries
from evenkeel.operators.class_shares import class_distribution
from evenkeel.operators.totals import shared_totals
from evenkeel.roles import ColumnRoles
from evenkeel.storage import write_table


def apply_per_dataset(
    datasets: Mapping[str, DataFrame],
    operator: Callable[..., DataFrame],
    *args,
    **kwargs,
) -> DataFrame:
    """Apply an operator to each dataset concurrently and union the results, tagged with a ``dataset`` column."""
    spark = next(iter(datasets.values())).sparkSession
    results = map_concurrently(
        spark, lambda df: operator(df, *args, **kwargs), datasets.values()
    )
    return union_with_source(dict(zip(datasets, results)), "dataset")


def write_exploratory_report(
    train_df: DataFrame,
    test_df: DataFrame,
    roles: ColumnRoles,
    target_scores: Mapping[str, float],
    output_dir: str,
) -> DataFrame:
    """Write each profile to ``<output_dir>/<profile name>`` and return the per-feature overview."""
    spark = train_df.sparkSession
    datasets = {"train": train_df, "test": test_df}
    totals = dict(
        zip(
            datasets,
            map_concurrently(
                spark, lambda df: shared_totals(df, roles), datasets.values()
            ),
        )
    )

    def apply_with_totals(operator: Callable[..., DataFrame], *args) -> DataFrame:
        results = map_concurrently(
            spark,
            lambda name: operator(datasets[name], *args, totals=totals[name]),
            datasets,
        )
        return union_with_source(dict(zip(datasets, results)), "dataset")

    builders = {
        "head_rows": lambda: apply_per_dataset(datasets, overview.head, roles.key),
        "column_info": lambda: apply_with_totals(overview.column_info, roles),
        "distinct_values": lambda: apply_per_dataset(
            datasets, overview.distinct_values, roles
        ),
        "describe_numeric": lambda: apply_per_dataset(
            datasets, summaries.describe, roles.numeric
        ),
        "class_distribution": lambda: class_distribution(train_df, roles.target),
        "box_stats_by_class": lambda: summaries.box_stats(
            train_df, roles.numeric, roles.target
        ),
        "correlation_matrix": lambda: correlation.correlation_matrix(
            train_df, roles, target_scores
        ),
        "missing_overall": lambda: apply_with_totals(
            overview.missing_overall, roles.features
        ),
        "missing_by_column": lambda: apply_with_totals(
            overview.missing_by_column, roles.key
        ),
        "numeric_histogram": lambda: apply_with_totals(
            distributions.histogram, roles.numeric
        ),
        "numeric_density": lambda: apply_with_totals(
            distributions.density, roles.numeric
        ).drop("bandwidth"),
        "nominal_proportions": lambda: drift.nominal_proportions(
            train_df, test_df, roles.nominal
        ),
        "ordinal_proportions": lambda: drift.ordinal_proportions(
            train_df, test_df, roles.ordinal
        ),
    }
    written_dfs = map_concurrently(
        spark,
        lambda name: write_table(builders[name](), f"{output_dir}/{name}"),
        builders,
    )
    profiles = dict(zip(builders, written_dfs))
    # Derive the ranking and the overview from the small tables above to avoid rescanning the source data.
    ranking_df = correlation.rank_against(profiles["correlation_matrix"], roles.target)
    overview_df, _ = run_concurrently(
        spark,
        lambda: write_table(
            _build_feature_overview(profiles, ranking_df, roles),
            f"{output_dir}/feature_overview",
        ),
        lambda: write_table(ranking_df, f"{output_dir}/target_correlation_rank"),
    )
    return overview_df


def _build_feature_overview(
    profiles: Mapping[str, DataFrame], ranking_df: DataFrame, roles: ColumnRoles
) -> DataFrame:
    join_keys = ["dataset", "feature"]
    feature_col = F.col("column_name").alias("feature")
    features_df = (
        profiles["column_info"]
        .filter(F.col("column_name").isin(*roles.features))
        .select(
            "dataset",
            feature_col,
            "n_rows",
            (F.col("n_rows") - F.col("n_present")).alias("n_missing"),
        )
    )
    return (
        features_df.join(profiles["distinct_values"], join_keys, "left")
        .join(profiles["describe_numeric"], join_keys, "left")
        .join(
            ranking_df.select(
                F.lit("train").alias("dataset"),
                feature_col,
                F.col("r").alias("target_r"),
            ),
            join_keys,
            "left",
        )
        .select(
            *join_keys,
            "n_rows",
            "n_missing",
            "n_distinct",
            "mean",
            "median",
            "top_level",
            "target_r",
        )
        .fillna({"n_distinct": 0})
    )
