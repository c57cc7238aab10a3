"""Exact-size random splits and cross-validation folds that never shuffle the rows.

Each row's key is hashed with the seed. Within each class, the hash values at the split boundaries
are computed as order statistics, and a row is assigned by comparing its hash with those few
thresholds. The result depends only on the keys and the seed, never on row order or partitioning,
so task retries are deterministic. Rows that share a key land in the same split; sizes are exact
when keys are unique.
"""

import math
import zlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.execution import lookup_join
from evenkeel.functions.coding import map_lookup
from evenkeel.functions.columns import column
from evenkeel.operators.labels import ClassCounts, count_classes
from evenkeel.operators.order_statistics import find_values_at_ranks

# Any function that adds an integer column ``fold``. Rows with a null fold are never held out.
FoldRule = Callable[[DataFrame], DataFrame]
SplitSizes = Mapping[str, Sequence[int]]

SEED = 42
VALIDATION_FRACTION = 0.2
TRAIN, VALID = "train", "valid"


@dataclass(frozen=True)
class Holdout:
    """Adds a ``split`` column: 'valid' for exactly ``ceil(valid_share * n)`` rows and 'train' for the rest.

    With ``stratify_by``, validation rows are allocated in proportion to class size.
    """

    key: str
    stratify_by: str | None = None
    valid_share: float = VALIDATION_FRACTION
    seed: int = SEED

    def __post_init__(self):
        if not 0 < self.valid_share < 1:
            raise ValueError("valid_share must lie strictly between 0 and 1.")

    def __call__(self, table: DataFrame) -> DataFrame:
        return table.withColumn("split", self.sides(table, [self.seed])[self.seed])

    def sides(self, table: DataFrame, seeds: Sequence[int]) -> dict[int, Column]:
        """Return a 'train'/'valid' column expression per seed. All seeds share the same passes over ``table``."""
        split_indices = _assign_random_splits(
            table, self.key, self.stratify_by, self.sizes, "holdout", seeds
        )
        return {
            seed: F.when(index == 0, VALID).otherwise(TRAIN)
            for seed, index in split_indices.items()
        }

    def sizes(self, counts: ClassCounts) -> SplitSizes:
        """Return each class's 'valid' and 'train' row counts, rounded by the largest remainder method."""
        n_rows = sum(counts.values())
        n_valid = math.ceil(Fraction(self.valid_share).limit_denominator() * n_rows)
        valid_counts = {label: n_valid * n // n_rows for label, n in counts.items()}
        by_remainder = sorted(
            counts, key=lambda label: -(n_valid * counts[label] % n_rows)
        )
        for label in by_remainder[: n_valid - sum(valid_counts.values())]:
            valid_counts[label] += 1
        return {
            label: (valid_counts[label], n - valid_counts[label])
            for label, n in counts.items()
        }


@dataclass(frozen=True)
class KFold:
    """Adds a zero-based ``fold`` column. Fold sizes differ by at most 1, also within each class if stratified."""

    key: str
    stratify_by: str | None = None
    n_folds: int = 5
    seed: int = SEED

    def __post_init__(self):
        if self.n_folds < 2:
            raise ValueError("There must be at least two folds.")

    def __call__(self, table: DataFrame) -> DataFrame:
        fold_indices = _assign_random_splits(
            table, self.key, self.stratify_by, self.sizes, "folds", [self.seed]
        )
        return table.withColumn("fold", fold_indices[self.seed])

    def sizes(self, counts: ClassCounts) -> SplitSizes:
        """Return each class's row count per fold, as if rows were ordered by class and assigned round-robin."""
        offsets = accumulate(counts.values(), initial=0)
        return {
            label: [
                len(range((fold - offset) % self.n_folds, n, self.n_folds))
                for fold in range(self.n_folds)
            ]
            for (label, n), offset in zip(counts.items(), offsets)
        }


@dataclass(frozen=True)
class GroupFolds:
    """Adds a ``fold`` column by joining a lookup table with one row per group.

    A group is never split across folds. Rows whose group is null or unmatched get a null fold.
    """

    groups: DataFrame
    group_column: str
    fold_column: str

    def __call__(self, table: DataFrame) -> DataFrame:
        fold = column(self.fold_column).cast("int").alias("fold")
        fold_lookup = self.groups.select(column(self.group_column), fold)
        return lookup_join(table.drop("fold"), fold_lookup, self.group_column)


def folds_from_column(name: str) -> FoldRule:
    """Return a fold rule that reads predefined folds from an existing column."""
    return lambda table: table.withColumn("fold", column(name).cast("int"))


def is_in_fold(fold: int) -> Column:
    """Return whether a row is held out in ``fold``. Never null, so its negation selects the training rows."""
    return F.col("fold").eqNullSafe(fold)


def mark_held_out_fold(table: DataFrame, rule: FoldRule, fold: int) -> DataFrame:
    """Add ``fold`` and ``side`` ('held_out' or 'train') columns, keeping all existing rows and columns."""
    return rule(table).withColumn(
        "side", F.when(is_in_fold(fold), "held_out").otherwise(TRAIN)
    )


def seeded_hash(key: Column, namespace: str, seed: Column) -> Column:
    """Return a uniform 64-bit hash of the key. Hashes for different namespaces or seeds are independent."""
    return F.xxhash64(
        F.lit(zlib.crc32(namespace.encode())).cast("long"), seed.cast("long"), key
    )


def _assign_random_splits(
    table: DataFrame,
    key: str,
    stratify_by: str | None,
    size_fn: Callable[[ClassCounts], SplitSizes],
    namespace: str,
    seeds: Sequence[int],
) -> dict[int, Column]:
    """Return a column expression per seed for each row's split index, with split sizes given by ``size_fn``."""
    if stratify_by is not None and stratify_by not in table.columns:
        raise ValueError(
            f"Cannot stratify: the table has no target column {stratify_by!r}."
        )
    stratum = F.lit("all") if stratify_by is None else column(stratify_by)
    keys_df = table.select(stratum.alias("stratum"), column(key).alias("key"))
    sizes = size_fn(count_classes(keys_df, "stratum"))
    # Start rank of each split after the first; None if no rows remain for it.
    start_ranks = {
        label: [
            start if start < sum(split_sizes) else None
            for start in accumulate(split_sizes[:-1])
        ]
        for label, split_sizes in sizes.items()
    }
    hashed_df = keys_df.withColumn(
        "seed", F.explode(F.lit(sorted(set(seeds))))
    ).withColumn("value", seeded_hash(F.col("key"), namespace, F.col("seed")))
    ranks = {
        (seed, label): set(start_ranks[label]) - {None}
        for seed in seeds
        for label in start_ranks
    }
    boundary_hashes = find_values_at_ranks(hashed_df, ["seed", "stratum"], ranks)

    def build_split_index(seed: int) -> Column:
        key_hash = seeded_hash(column(key), namespace, F.lit(seed))
        split_index = F.lit(0)
        for boundary_ranks in zip(*start_ranks.values()):
            thresholds = {
                label: boundary_hashes[seed, label].get(rank)
                for label, rank in zip(start_ranks, boundary_ranks)
            }
            split_index += F.when(
                key_hash >= map_lookup(stratum, thresholds), 1
            ).otherwise(0)
        return split_index

    return {seed: build_split_index(seed) for seed in seeds}
