"""Schemas, column roles and readers for the student health tables.

Apart from the queries and the CLI, this is the only module that references their column names.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.ratios import Ratio
from evenkeel.roles import ColumnRoles
from evenkeel.sources.csv_files import CsvLayout

KEY = "id"
CAMPUS = "campus_id"
TARGET = "health_condition"
REVISION = "revision"

MEASUREMENTS = (
    "sleep_duration",
    "heart_rate",
    "bmi",
    "calorie_expenditure",
    "step_count",
    "exercise_duration",
    "water_intake",
)
# The declared levels of each ordinal feature, from low to high.
ORDINAL_LEVELS = {
    "sleep_quality": ("poor", "average", "good"),
    "physical_activity_level": ("sedentary", "moderate", "active"),
    "stress_level": ("low", "medium", "high"),
}
NOMINALS = ("diet_type", "smoking_alcohol", "gender")
ROLES = ColumnRoles((KEY, CAMPUS), TARGET, MEASUREMENTS, ORDINAL_LEVELS, NOMINALS)

# The survey adds a numeric feature and a nominal feature whose cardinality grows with the row count.
MEAL = "usual_meal"
SURVEY_ROLES = ColumnRoles(
    (KEY,),
    TARGET,
    (*MEASUREMENTS, "wrist_temperature"),
    ORDINAL_LEVELS,
    (*NOMINALS, MEAL),
)

# Health score of each class, used to correlate features with the target. This is not the class index order.
HEALTH_SCORES = {"unhealthy": 0, "at-risk": 1, "fit": 2}

# Exercise intensity, and energy spent per unit of activity.
RATIOS = (
    Ratio("steps_per_minute", "step_count", "exercise_duration"),
    Ratio("calories_per_step", "calorie_expenditure", "step_count"),
)

# Key columns that identify a run of externally supplied predictions.
RUN_KEYS = ("experiment", "model")

_FEATURES_DDL = ", ".join(
    [f"{name} double" for name in MEASUREMENTS]
    + [f"{name} string" for name in ROLES.text]
)

CSV_LAYOUTS = {
    "train": CsvLayout(
        f"id bigint, health_condition string, {_FEATURES_DDL}",
        KEY,
        required_label=TARGET,
    ),
    "test": CsvLayout(f"id bigint, {_FEATURES_DDL}", KEY),
    "template": CsvLayout("id bigint, health_condition string", KEY),
}

TABLE_SCHEMAS = {
    "health_train": f"id bigint, campus_id bigint, {_FEATURES_DDL}, health_condition string",
    "health_test": f"id bigint, campus_id bigint, {_FEATURES_DDL}",
    "health_survey": f"id bigint, {_FEATURES_DDL}, wrist_temperature double, usual_meal string, health_condition string",
    "health_feed": (
        "id bigint, revision int, campus_id bigint, observed_at timestamp_ntz, "
        f"received_at timestamp_ntz, {_FEATURES_DDL}"
    ),
    "submission_template": "id bigint, health_condition string",
    "csv_lines": "line_id bigint, dataset string, file_name string, line_no bigint, line_text string",
    "outside_predictions": (
        "id bigint, experiment string, model string, fold int, predicted string, probabilities array<double>"
    ),
    "campuses": "campus_id bigint, campus_name string, study_wave int",
    "tree_nodes": (
        "node_id bigint, tree_id bigint, class_label string, node_depth int, feature string, "
        "threshold double, left_levels array<string>, missing_left boolean, left_id bigint, "
        "right_id bigint, leaf_value double, cover bigint"
    ),
}


def feed_day() -> Column:
    """Return the date of a feed row from ``observed_at``, falling back to ``received_at`` if it is null."""
    return F.coalesce("observed_at", "received_at").cast("date")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labeled training set."""
    return read_table(spark, data_dir, "health_train")


def read_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unlabeled test set to be scored."""
    return read_table(spark, data_dir, "health_test")


def read_datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the training and test sets, keyed by 'train' and 'test'."""
    return {"train": read_train(spark, data_dir), "test": read_test(spark, data_dir)}
