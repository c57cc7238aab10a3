"""An additive tree ensemble, applied to a ``features`` column as a map-only operation with no shuffle.

Hundreds of trees are too large for one generated JVM method, so they are evaluated on Arrow batches.
"""

import threading
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.models.arrays import coalesce_to_min_rows, to_list_array, to_matrix
from evenkeel.models.shapley import shapley_values
from evenkeel.models.trees import LeafMasks, Node

# Approximate number of attributions a task computes per batch. Each leaf's lookup table is built once per batch.
POOL_ATTRIBUTIONS = 4_000_000

# Prevents concurrent jobs from each building and broadcasting the leaf masks of the same ensemble.
_prepare_lock = threading.Lock()


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble in which each class's margin is the sum of its trees, and probabilities are the margins' softmax."""

    trees_by_class: Sequence[Sequence[Node]]
    n_features: int

    @property
    def base_values(self) -> list[float]:
        """The expected margin of each class when no feature values are known."""
        return [
            sum((tree.expected_value() for tree in trees), 0.0)
            for trees in self.trees_by_class
        ]

    def score(self, examples: DataFrame) -> DataFrame:
        """Append ``margins`` and ``probabilities``."""
        with _prepare_lock:
            scored_df = examples.withColumn("_scores", self._scores("features"))
        fields = {name: F.col("_scores")[name] for name in ("margins", "probabilities")}
        return scored_df.withColumns(fields).drop("_scores")

    def explain(self, examples: DataFrame) -> DataFrame:
        """Append ``attributions``: the Shapley value of every feature for each class's margin."""
        trees_by_class = self.trees_by_class
        n_features = self.n_features
        min_batch_rows = POOL_ATTRIBUTIONS // max(len(trees_by_class) * n_features, 1)

        @F.arrow_udf("array<array<double>>")
        def compute_attributions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            record_batches = (
                pa.record_batch({"features": features}) for features in batches
            )
            for first_batch in record_batches:
                coalesced = coalesce_to_min_rows(
                    first_batch, record_batches, min_batch_rows
                )
                inputs = np.ascontiguousarray(
                    to_matrix(coalesced["features"], n_features).T
                )
                yield to_list_array(
                    np.stack(
                        [shapley_values(trees, inputs).T for trees in trees_by_class],
                        axis=1,
                    )
                )

        return examples.withColumn("attributions", compute_attributions("features"))

    def leaders_after_swaps(self, features: str, donor: str) -> Column:
        """Return, per feature, the predicted class index after replacing that feature with the ``donor`` row's value.

        The prediction is the first class with the highest margin, or -1 where the donor's value equals the original.
        Each row is sent to Python once rather than once per feature.
        """
        return F.slice(
            self.leaders_before_and_after_swaps(features, donor), 2, self.n_features
        )

    def leaders_before_and_after_swaps(self, features: str, donor: str) -> Column:
        """Return the predicted class index of the unmodified row, followed by the ``leaders_after_swaps`` values."""
        masks = LeafMasks(self.trees_by_class)
        n_features = self.n_features

        @F.arrow_udf("array<int>")
        def predict_with_swaps(
            feature_lists: pa.Array, donor_lists: pa.Array
        ) -> pa.Array:
            originals = to_matrix(feature_lists, n_features)
            replacements = to_matrix(donor_lists, n_features)
            class_indices = masks.leaders(originals, replacements)
            class_indices[:, 1:][
                (originals == replacements)
                | np.isnan(originals) & np.isnan(replacements)
            ] = -1
            return to_list_array(class_indices)

        return predict_with_swaps(features, donor)

    @cached_property
    def _scores(self):
        """The scoring UDF. It also computes the softmax, which Spark would interpret element by element."""
        masks = LeafMasks(self.trees_by_class)
        n_features = self.n_features

        @F.arrow_udf("margins array<double>, probabilities array<double>")
        def compute_scores(features: pa.Array) -> pa.Array:
            margins = masks.margins(to_matrix(features, n_features))
            exp_margins = np.exp(
                margins - margins.max(axis=1, keepdims=True, initial=-np.inf)
            )
            arrays = to_list_array(margins), to_list_array(
                exp_margins / exp_margins.sum(axis=1, keepdims=True)
            )
            return pa.StructArray.from_arrays(arrays, ["margins", "probabilities"])

        return compute_scores
