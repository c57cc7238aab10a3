"""User-defined chains of preprocessing stages, each applied to a group of columns.

Each stage is fitted on the training data as transformed by the preceding stages. Imputation, missing indicators,
scaling and encoding are separate stages, so they can be composed in any order that suits the data.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.encoding.encoders import (
    Centred,
    Chained,
    Encoder,
    Filled,
    FilledText,
    GapFlag,
    LevelCode,
    Ranked,
)
from evenkeel.encoding.recipes import Recipe
from evenkeel.encoding.steps import (
    SUBSET_COL,
    OneHotEncoder,
    Passthrough,
    profile_categorical_columns,
    profile_numeric_columns,
)
from evenkeel.execution import collect_bounded, map_concurrently
from evenkeel.functions.columns import number
from evenkeel.operators.long_form import unpivot_non_null_numeric
from evenkeel.operators.order_statistics import compute_quartiles
from evenkeel.roles import ColumnRoles

MAX_CODED_LEVELS = 5_000_000

# The encoders fitted so far in a chain, keyed by the column that holds their output on the training data.
EncodedColumns = Mapping[str, Chained]


class ChainStage(Protocol):
    def extend(self, encoders: EncodedColumns, df: DataFrame) -> list[Chained]:
        """Fit this stage on ``df`` and return the updated encoders."""


class MedianImputeStage:
    """Impute missing numeric values with the median."""

    def extend(self, encoders: EncodedColumns, df: DataFrame) -> list[Chained]:
        stats = profile_numeric_columns(df, list(encoders), 1)[0]
        return [
            encoder.then(Filled, stats[name].median)
            for name, encoder in encoders.items()
        ]


class MissingIndicatorStage:
    """Append a 0/1 indicator for each numeric column with missing values. Later stages also apply to the indicators."""

    def extend(self, encoders: EncodedColumns, df: DataFrame) -> list[Chained]:
        missing_counts = df.agg(
            *(F.count_if(number(name).isNull()) for name in encoders)
        ).first()
        return [
            *encoders.values(),
            *(
                encoder.then(GapFlag)
                for encoder, n_missing in zip(encoders.values(), missing_counts)
                if n_missing
            ),
        ]


class RobustScaleStage:
    """Subtract the median and divide by the interquartile range (1 if the range is 0). Nulls are preserved."""

    def extend(self, encoders: EncodedColumns, df: DataFrame) -> list[Chained]:
        quartiles = compute_quartiles(
            unpivot_non_null_numeric(df, list(encoders)), ["position"]
        ).collect()
        scaling_params = {
            row.position: (row["median"], (row.q3 - row.q1) or 1.0) for row in quartiles
        }
        return [
            encoder.then(Centred, *scaling_params.get(i, (None, 1.0)))
            for i, encoder in enumerate(encoders.values())
        ]


class ModeImputeStage:
    """Impute missing categorical values with the mode, breaking ties by the smallest value."""

    def extend(self, encoders: EncodedColumns, df: DataFrame) -> list[Chained]:
        stats = profile_categorical_columns(df, list(encoders), 1)[0]
        return [
            encoder.then(FilledText, stats[name].top_level)
            for name, encoder in encoders.items()
        ]


@dataclass(frozen=True)
class OrdinalEncodeStage:
    """Encode each category as its index in the feature's declared ``levels``, or -1 if it is missing or unknown."""

    levels: Mapping[str, Sequence[str]]

    def extend(self, encoders: EncodedColumns, df: DataFrame) -> list[Chained]:
        return [
            encoder.then(Ranked, None, list(self.levels[encoder.feature]))
            for encoder in encoders.values()
        ]


class FrequencyEncodeStage:
    """Encode each category as its rank by descending training frequency, or -1 if it is missing or unseen.

    Intended for nominal features whose cardinality is too high for one-hot encoding. Each level gets a unique code.
    The mapping is serialized with the tasks so that later stages can use the codes, whereas
    ``Recipe.by_frequency`` stores it in a lookup table.
    """

    def extend(self, encoders: EncodedColumns, df: DataFrame) -> list[Chained]:
        def collect_levels_by_frequency(name: str) -> list[str]:
            counts_df = df.groupBy(F.col(name).cast("string")).count().dropna()
            level_counts = collect_bounded(counts_df, MAX_CODED_LEVELS, "coded levels")
            return [
                level
                for level, _ in sorted(level_counts, key=lambda row: (-row[1], row[0]))
            ]

        return [
            encoder.then(LevelCode, None, collect_levels_by_frequency(name))
            for name, encoder in encoders.items()
        ]


class OneHotEncodeStage:
    """One-hot encode the training levels, with an extra indicator for nulls if any occur. Must be the last stage."""

    def extend(self, encoders: EncodedColumns, df: DataFrame) -> list[Chained]:
        encoder_pairs = zip(
            encoders.values(), OneHotEncoder(list(encoders)).fit(df, 1)[0]
        )
        return [
            encoder.then(type(one_hot), None, one_hot.levels, one_hot.has_gap_entry)
            for encoder, one_hot in encoder_pairs
        ]


@dataclass(frozen=True)
class ColumnChain:
    """A recipe step that applies the stages in ``links`` to ``columns`` in order."""

    columns: Sequence[str]
    links: Sequence[ChainStage]

    def __post_init__(self):
        if (
            not self.columns
            or not self.links
            or any(isinstance(stage, OneHotEncodeStage) for stage in self.links[:-1])
        ):
            raise ValueError(
                "A chain needs columns and links, and no link can follow the one-hot expansion."
            )

    def fit(self, df: DataFrame, n_subsets: int) -> list[list[Encoder]]:
        subset_dfs = (
            df.filter(F.col(SUBSET_COL) == subset_id) for subset_id in range(n_subsets)
        )
        return map_concurrently(df.sparkSession, self._fit_one, subset_dfs)

    def _fit_one(self, df: DataFrame) -> list[Encoder]:
        encoders = [Chained(name, ()) for name in self.columns]
        for stage in self.links:
            encoders_by_col = {
                f"entry_{i}": encoder for i, encoder in enumerate(encoders)
            }
            encoded_df = df.select(
                F.lit(0).alias(SUBSET_COL),
                *(
                    encoder.value().alias(name)
                    for name, encoder in encoders_by_col.items()
                ),
            )
            encoders = stage.extend(encoders_by_col, encoded_df)
        return encoders


def build_chained_recipe(
    roles: ColumnRoles, chains: Sequence[ColumnChain], keep_others: bool = False
) -> Recipe:
    """Build a recipe that concatenates the chains' outputs.

    Features not in any chain are dropped, or appended unchanged if ``keep_others`` is set.
    """
    chained_cols = {name for chain in chains for name in chain.columns}
    passthrough_cols = [
        name for name in roles.features if keep_others and name not in chained_cols
    ]
    if non_numeric_cols := [
        name for name in passthrough_cols if name not in roles.numeric
    ]:
        raise ValueError(
            f"Text cannot stand unchanged in a list of numbers. Put {', '.join(non_numeric_cols)} in a chain."
        )
    return Recipe([*chains, Passthrough(passthrough_cols)])
