"""Profiling queries for the health tables: schema, missing values, distributions, correlations and drift."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.health import (
    HEALTH_SCORES,
    KEY,
    MEASUREMENTS,
    NOMINALS,
    ORDINAL_LEVELS,
    ROLES,
    TARGET,
    read_datasets,
    read_train,
)
from evenkeel.operators import (
    class_shares,
    correlation,
    distributions,
    drift,
    overview,
    summaries,
)
from evenkeel.plans import report
from evenkeel.plans.report import apply_per_dataset
from evenkeel.storage import make_unique_path


def head_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five records with the lowest ids in each dataset."""
    return apply_per_dataset(read_datasets(spark, folder), overview.head, KEY)


def column_info(spark: SparkSession, folder: str) -> DataFrame:
    """Return each column's position, data type, modelling role and non-null count."""
    return apply_per_dataset(read_datasets(spark, folder), overview.column_info, ROLES)


def missing_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise missing values across all features of each dataset."""
    return apply_per_dataset(
        read_datasets(spark, folder), overview.missing_overall, ROLES.features
    )


def missing_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of missing and non-missing values in every column except the id."""
    return apply_per_dataset(
        read_datasets(spark, folder), overview.missing_by_column, KEY
    )


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each measurement."""
    return apply_per_dataset(
        read_datasets(spark, folder), summaries.describe, MEASUREMENTS
    )


def approx_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ``describe_numeric`` in a single scan, using approximate quartiles."""
    return apply_per_dataset(
        read_datasets(spark, folder), summaries.describe, MEASUREMENTS, approximate=True
    )


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return each class's label code, count and percentage to show the class imbalance."""
    return class_shares.class_distribution(read_train(spark, folder), TARGET)


def box_stats_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics for each measurement and class."""
    return summaries.box_stats(read_train(spark, folder), MEASUREMENTS, TARGET)


def approx_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ``box_stats_by_class`` using approximate quartiles."""
    return summaries.box_stats(
        read_train(spark, folder), MEASUREMENTS, TARGET, approximate=True
    )


def box_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the individual measurement values outside the Tukey fences (1.5 * IQR) of their class."""
    return summaries.box_outliers(read_train(spark, folder), MEASUREMENTS, TARGET, KEY)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations among the measurements, rank-encoded ordinal features and health score."""
    return correlation.correlation_matrix(
        read_train(spark, folder), ROLES, HEALTH_SCORES
    )


def target_correlation_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the columns by their signed correlation with the health score."""
    return correlation.target_correlations(
        read_train(spark, folder), ROLES, HEALTH_SCORES
    )


def numeric_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of each measurement, with 25 equal-width bins over each dataset's own range."""
    return apply_per_dataset(
        read_datasets(spark, folder), distributions.histogram, MEASUREMENTS
    )


def numeric_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each measurement's exact kernel density estimate, both unscaled and scaled to histogram counts."""
    return apply_per_dataset(
        read_datasets(spark, folder), distributions.density, MEASUREMENTS
    ).drop("bandwidth")


def approx_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate kernel density estimates from binned values, for high-cardinality measurements."""
    density_df = apply_per_dataset(
        read_datasets(spark, folder),
        distributions.density,
        MEASUREMENTS,
        approximate=True,
    )
    return density_df.drop("scaled_count")


def nominal_proportions(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the proportion of each nominal level between train and test."""
    return drift.nominal_proportions(**read_datasets(spark, folder), columns=NOMINALS)


def ordinal_proportions(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the proportions of the declared ordinal levels and of missing values between train and test."""
    return drift.ordinal_proportions(
        **read_datasets(spark, folder), levels=ORDINAL_LEVELS
    )


def train_test_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the total variation distance between each feature's train and test distributions."""
    return drift.drift(**read_datasets(spark, folder), roles=ROLES)


def exploratory_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all profiles in one run and return an overview per dataset and feature."""
    train_df, test_df = read_datasets(spark, folder).values()
    return report.write_exploratory_report(
        train_df, test_df, ROLES, HEALTH_SCORES, make_unique_path(spark, "report")
    )
