"""Learners backed by Spark MLlib: logistic regression, random forest, or a custom classifier."""

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel, Transformer, classification
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.execution import map_concurrently
from evenkeel.functions.coding import encode_ordinal
from evenkeel.models.base import Model, TrainingSet, WeightedRows
from evenkeel.operators.splits import SEED
from evenkeel.storage import (
    ScratchFolders,
    create_file_per_task_session,
    read_json,
    write_json,
    write_table,
)

# MLlib rejects missing values. This sentinel is far below any real value, so a tree can isolate it with a split.
MISSING_VALUE_SENTINEL = -1e30
MIN_TASKS = 2
# Rows per core at which a single fit saturates the cluster.
BUSY_CORE_ROWS = 250_000

# MLlib caches training data across iterations. Run large fits one at a time so they don't evict each other's cache.
_large_fit_lock = threading.Lock()


@dataclass(frozen=True)
class MLlibModel:
    """A fitted MLlib classifier. Classes not in ``trained_codes`` get probability 0."""

    fitted: Transformer
    trained_codes: Sequence[int]
    n_classes: int
    gap_value: float | None = None

    def save(
        self, spark: SparkSession, path: str, feature_names: Sequence[str]
    ) -> None:
        PipelineModel([self.fitted]).save(f"{path}/mllib")
        metadata = {
            "trained_codes": self.trained_codes,
            "n_classes": self.n_classes,
            "gap_value": self.gap_value,
        }
        write_json(spark, f"{path}/layout.json", metadata)
        if isinstance(self.fitted, classification.LogisticRegressionModel):
            write_json(
                spark,
                f"{path}/coefficients.json",
                self._named_coefficients(feature_names),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MLlibModel":
        return cls(
            PipelineModel.load(f"{path}/mllib").stages[0],
            **read_json(spark, f"{path}/layout.json"),
        )

    def transform(self, examples: DataFrame) -> DataFrame:
        probs = vector_to_array(F.col("_probability"))
        if list(self.trained_codes) != list(range(max(self.n_classes, 2))):
            prob_by_code = {
                code: probs[index] for index, code in enumerate(self.trained_codes)
            }
            probs = F.array(
                *[prob_by_code.get(code, F.lit(0.0)) for code in range(self.n_classes)]
            )
        scored_df = self.fitted.transform(
            examples.withColumn("_vector", _to_feature_vector(self.gap_value))
        )
        return scored_df.withColumn("probabilities", probs).drop(
            "_vector", "_probability", "_raw", "_prediction"
        )

    def _named_coefficients(self, feature_names: Sequence[str]) -> list[dict]:
        coefs = self.fitted.coefficientMatrix.toArray().tolist()
        return [
            {
                "class_code": code,
                "intercept": intercept,
                "coefficients": list(zip(feature_names, row)),
            }
            for code, intercept, row in zip(
                self.trained_codes, self.fitted.interceptVector.toArray(), coefs
            )
        ]


class MLlibLearner(ABC):
    """Fits an MLlib classifier on each training set, running small fits concurrently."""

    gap_value: float | None = None
    # Every iteration launches a Spark job, so avoid over-partitioning small datasets.
    min_task_rows = 40_000
    # Each task scans its whole cached partition in every iteration, and cached rows are much larger than on disk.
    max_task_rows = 1_000_000
    # Whether the model depends on row order within a partition, as it does with seeded sampling.
    needs_order = True

    @abstractmethod
    def estimator(self, rows: WeightedRows) -> Estimator:
        """Create a probabilistic classifier that supports a weight column."""

    def fit(
        self, examples: DataFrame, training_sets: Sequence[TrainingSet]
    ) -> list[Model]:
        row_sets = [training_set.training for training_set in training_sets]
        with ScratchFolders() as scratch_dirs:
            fit_args = zip(
                self._examples_by_set(examples, row_sets, scratch_dirs), row_sets
            )
            return map_concurrently(
                examples.sparkSession, lambda args: self._fit(*args), fit_args
            )

    def _fit(self, examples: DataFrame, rows: WeightedRows) -> Model:
        codes = [code for code, n in enumerate(rows.counts) if n]
        # Declaring the number of classes saves MLlib a scan for the maximum label.
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(len(codes), 2)}
        }
        train_df = examples.select(
            encode_ordinal(F.col("label"), codes)
            .cast("double")
            .alias("_label", metadata=label_metadata),
            rows.weight().alias("_weight"),
            _to_feature_vector(self.gap_value).alias("_vector"),
        )
        estimator = self.estimator(rows).setParams(
            featuresCol="_vector",
            labelCol="_label",
            weightCol="_weight",
            probabilityCol="_probability",
            rawPredictionCol="_raw",
            predictionCol="_prediction",
        )
        is_large = (
            rows.n_rows
            >= BUSY_CORE_ROWS * examples.sparkSession.sparkContext.defaultParallelism
        )
        with _large_fit_lock if is_large else nullcontext():
            return MLlibModel(
                estimator.fit(train_df), codes, len(rows.counts), self.gap_value
            )

    def _examples_by_set(
        self,
        examples: DataFrame,
        row_sets: Sequence[WeightedRows],
        scratch_dirs: ScratchFolders,
    ) -> list[DataFrame]:
        """Return one DataFrame per training set, with bounded partition sizes.

        MLlib would recompute a shuffle three times per set. To avoid that, unless ``needs_order`` is set, a large
        input is written once to small files shared by all sets, and each task reads one file.
        """
        spark = examples.sparkSession
        n_rows = max((rows.n_rows for rows in row_sets), default=0)
        if self.needs_order or n_rows <= MIN_TASKS * self.max_task_rows:
            return [
                self._in_tasks(examples.filter(rows.condition), rows.n_rows)
                for rows in row_sets
            ]
        set_flags = {
            f"in_set_{index}": rows.condition for index, rows in enumerate(row_sets)
        }
        flagged_df = examples.withColumns(set_flags).select(
            "label", "features", *set_flags
        )
        path = scratch_dirs.new(spark)
        write_table(
            flagged_df,
            path,
            maxRecordsPerFile=math.ceil(n_rows / self._n_tasks(spark, n_rows)),
        )
        staged_df = (
            create_file_per_task_session(spark)
            .read.schema(flagged_df.schema)
            .parquet(path)
        )
        return list(map(staged_df.where, set_flags))

    def _in_tasks(self, examples: DataFrame, n_rows: int) -> DataFrame:
        """Coalesce or repartition to a bounded partition size, sorting after a shuffle for deterministic row order."""
        if n_rows <= MIN_TASKS * self.max_task_rows:
            return examples.coalesce(max(MIN_TASKS, n_rows // self.min_task_rows))
        shuffled_df = examples.select("label", "features").repartition(
            self._n_tasks(examples.sparkSession, n_rows)
        )
        return shuffled_df.sortWithinPartitions(
            F.xxhash64("label", "features"), "features"
        )

    def _n_tasks(self, spark: SparkSession, n_rows: int) -> int:
        n_cores = spark.sparkContext.defaultParallelism
        return math.ceil(n_rows / self.max_task_rows / n_cores) * n_cores


@dataclass(frozen=True)
class LogisticRegression(MLlibLearner):
    """Minimises the weighted sum of log losses plus ``penalty / 2`` times the squared L2 norm of the coefficients."""

    penalty: float = 1.0
    max_iterations: int = 100
    needs_order = False

    def estimator(self, rows: WeightedRows) -> Estimator:
        # MLlib divides the loss by the total weight, so scale the penalty to match.
        return classification.LogisticRegression(
            family="multinomial",
            standardization=False,
            regParam=self.penalty / sum(rows.class_totals),
            maxIter=self.max_iterations,
        )


@dataclass(frozen=True)
class RandomForest(MLlibLearner):
    """Random forest using Gini impurity, bootstrap sampling and sqrt(n_features) candidate features per split.

    ``max_depth`` bounds the model size regardless of the number of rows.
    """

    n_trees: int = 100
    max_depth: int = 10
    min_leaf: int = 5
    max_bins: int = 32
    seed: int = SEED
    gap_value = MISSING_VALUE_SENTINEL
    min_task_rows = 2_000
    # Use smaller partitions because each row stores a bootstrap count and a node ID per tree.
    max_task_rows = 200_000

    def estimator(self, rows: WeightedRows) -> Estimator:
        return classification.RandomForestClassifier(
            numTrees=self.n_trees,
            featureSubsetStrategy="sqrt",
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf,
            maxBins=self.max_bins,
            cacheNodeIds=True,
            seed=self.seed,
        )


@dataclass(frozen=True)
class CustomClassifier(MLlibLearner):
    """Wraps a user-supplied MLlib classifier, which is copied for each fit."""

    template: Estimator
    gap_value: float | None = None

    def estimator(self, rows: WeightedRows) -> Estimator:
        return self.template.copy()


def _to_feature_vector(fill_value: float | None) -> Column:
    features = F.col("features")
    if fill_value is not None:
        features = F.transform(features, lambda x: F.coalesce(x, F.lit(fill_value)))
    return array_to_vector(features)
