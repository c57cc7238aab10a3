"""Feature derivation, imputation, scaling and encoding queries. All steps are fitted on training data only."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.encoding.chains import (
    ColumnChain,
    OrdinalEncodeStage,
    OneHotEncodeStage,
    MedianImputeStage,
    ModeImputeStage,
    RobustScaleStage,
    build_chained_recipe,
)
from evenkeel.encoding.recipes import Encoding, Recipe, build_standard_recipes
from evenkeel.encoding.reports import baseline_state_by_fold, build_scaling_report
from evenkeel.encoding.steps import (
    MedianImputer,
    ModeImputer,
    OneHotEncoder,
    OrdinalEncoder,
    RobustScaler,
    Step,
)
from evenkeel.execution import map_concurrently, union_with_source
from evenkeel.functions.ratios import with_ratios
from evenkeel.health import (
    CAMPUS,
    HEALTH_SCORES,
    KEY,
    MEASUREMENTS,
    NOMINALS,
    ORDINAL_LEVELS,
    RATIOS,
    ROLES,
    TARGET,
    read_datasets,
    read_test,
    read_train,
)
from evenkeel.operators.cleaning import nan_to_null
from evenkeel.operators.correlation import rank_coded
from evenkeel.operators.labels import ClassList
from evenkeel.plans.holdout import prepare_matrices
from evenkeel.plans.report import apply_per_dataset
from evenkeel.queries.sampling import load_study_wave_folds
from evenkeel.roles import ColumnRoles
from evenkeel.storage import make_unique_path, write_table

RECIPES = build_standard_recipes(ROLES)


def select_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Select each dataset's model inputs: the id, the features inferred from its schema, and the target if present."""

    def select_model_inputs(df: DataFrame) -> DataFrame:
        roles = ColumnRoles.infer(df.schema, ROLES.keys, TARGET, ORDINAL_LEVELS)
        return roles.select(
            nan_to_null(df), "key", "numeric", "ordinal", "nominal", "target"
        ).drop(CAMPUS)

    return apply_per_dataset(read_datasets(spark, folder), select_model_inputs)


def ratio_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute steps per exercise minute and calories per step."""
    records_df = union_with_source(read_datasets(spark, folder), "dataset")
    return with_ratios(records_df, RATIOS).select(
        "dataset", KEY, *[ratio.name for ratio in RATIOS]
    )


def rank_coded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Encode ordinal features as ranks and the label as a health score, leaving unknown values null."""
    encoded_df = rank_coded(read_train(spark, folder), ROLES, HEALTH_SCORES)
    return encoded_df.select(KEY, *ORDINAL_LEVELS, F.col(TARGET).alias("target_score"))


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each label, then decode it using the saved class list."""
    train_df = read_train(spark, folder)
    path = f"{make_unique_path(spark, 'labels')}/classes.json"
    classes = ClassList.fit(train_df, TARGET)
    classes.save(spark, path)
    encoded_df = train_df.select(KEY, classes.encode(F.col(TARGET)).alias("label_code"))
    return encoded_df.withColumn(
        "decoded_label", ClassList.load(spark, path).decode(F.col("label_code"))
    )


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing measurements with the training medians and add missing-value indicators."""
    return _encode_in_place(
        spark, folder, MedianImputer(MEASUREMENTS), *MEASUREMENTS, "missing_flags"
    )


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing categorical values with the most frequent training value."""
    return _encode_in_place(spark, folder, ModeImputer(ROLES.text), *ROLES.text)


def robust_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Scale measurements by median and interquartile range, so outliers from sensor faults do not skew the scale."""
    return _encode_in_place(spark, folder, RobustScaler(MEASUREMENTS), *MEASUREMENTS)


def ordinal_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode ordinal features as indices into their declared levels, using -1 for unknown values."""
    return _encode_in_place(
        spark, folder, OrdinalEncoder(ORDINAL_LEVELS), *ORDINAL_LEVELS
    )


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode each nominal feature using the levels seen in training."""
    return _encode_in_place(spark, folder, OneHotEncoder(NOMINALS), *NOMINALS)


def baseline_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the imputed, scaled feature vectors for the baseline models."""
    return _fit_and_transform(
        spark, folder, RECIPES["baseline"], Encoding.transform, "features"
    )


def tree_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature vectors for the tree models, without imputing missing measurements."""
    return _fit_and_transform(
        spark, folder, RECIPES["tree"], Encoding.transform, "features"
    )


def chained_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Build feature vectors from column chains that scale some measurements, impute others and pass the rest through."""
    chains = [
        ColumnChain(MEASUREMENTS[:3], [RobustScaleStage()]),
        ColumnChain(MEASUREMENTS[3:5], [MedianImputeStage()]),
        ColumnChain(
            [*ORDINAL_LEVELS],
            [ModeImputeStage(), OrdinalEncodeStage(ORDINAL_LEVELS), RobustScaleStage()],
        ),
        ColumnChain(NOMINALS, [ModeImputeStage(), OneHotEncodeStage()]),
    ]
    recipe = build_chained_recipe(ROLES, chains, keep_others=True)
    return _fit_and_transform(spark, folder, recipe, Encoding.transform, "features")


def feature_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the output name and source feature for each position in the baseline and tree feature vectors."""
    train_df = read_train(spark, folder)
    column_dfs = map_concurrently(
        spark, lambda recipe: recipe.fit(train_df).columns(spark), RECIPES.values()
    )
    return union_with_source(dict(zip(RECIPES, column_dfs)), "recipe")


def preprocess_by_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Return the baseline recipe's fitted parameters per fold, holding out one study wave at a time."""
    return baseline_state_by_fold(
        load_study_wave_folds(spark, folder)(read_train(spark, folder)), ROLES
    )


def approx_robust_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Scale the test set using approximate quantiles, write it, and return a per-measurement report."""
    output_dir = make_unique_path(spark, "scaled")
    recipe = Recipe([RobustScaler(MEASUREMENTS, approximate=True)])
    recipe.fit(read_train(spark, folder)).save(spark, f"{output_dir}/encoding.json")
    encoding = Encoding.load(spark, f"{output_dir}/encoding.json")
    test_df = read_test(spark, folder)
    write_table(
        encoding.transform_in_place(test_df).select(KEY, *MEASUREMENTS),
        f"{output_dir}/test",
    )
    return build_scaling_report(encoding, test_df).withColumnsRenamed(
        {"n_filled": "test_filled", "mean": "test_mean"}
    )


def prepare_holdout_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Build both feature vectors and the label code for both holdout splits, fitting on the 'train' split only."""
    return prepare_matrices(
        read_train(spark, folder), ROLES, RECIPES, make_unique_path(spark, "matrices")
    )


def _encode_in_place(
    spark: SparkSession, folder: str, step: Step, *columns: str
) -> DataFrame:
    return _fit_and_transform(
        spark, folder, Recipe([step]), Encoding.transform_in_place, *columns
    )


def _fit_and_transform(
    spark: SparkSession,
    folder: str,
    recipe: Recipe,
    transform: Callable[[Encoding, DataFrame], DataFrame],
    *columns: str,
) -> DataFrame:
    """Fit on train, save, and transform both datasets. Test uses the reloaded encoding, as new data would."""
    train_df = read_train(spark, folder)
    path = f"{make_unique_path(spark, 'encoding')}/encoding.json"
    encoding = recipe.fit(train_df)
    encoding.save(spark, path)
    encoded_dfs = {
        "train": transform(encoding, train_df),
        "test": transform(Encoding.load(spark, path), read_test(spark, folder)),
    }
    return union_with_source(
        {name: df.select(KEY, *columns) for name, df in encoded_dfs.items()}, "dataset"
    )
