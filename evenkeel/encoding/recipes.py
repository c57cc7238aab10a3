"""Preprocessing recipes, their fitted encodings, and the standard baseline and tree recipes."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import chain, groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.encoding.encoders import Encoder, GapFlag, Unchanged, encoder_from
from evenkeel.encoding.frequency_codes import FrequencyCodes, code_column_name
from evenkeel.encoding.steps import (
    SUBSET_COL,
    OneHotEncoder,
    OrdinalEncoder,
    Passthrough,
    RobustScaler,
    Step,
)
from evenkeel.execution import map_concurrently, create_local_dataframe
from evenkeel.functions.columns import column
from evenkeel.functions.ratios import Ratio, with_ratios
from evenkeel.roles import ColumnRoles
from evenkeel.storage import read_json, write_json


class NotFittedError(RuntimeError):
    """Raised when a recipe is applied without first being fitted on training data."""


@dataclass(frozen=True)
class Encoding:
    """A fitted recipe. Applying it takes one join per lookup table in ``codes``, followed by a projection."""

    encoders: tuple[Encoder, ...]
    ratios: tuple[Ratio, ...] = ()
    codes: tuple[FrequencyCodes, ...] = ()

    def transform(self, df: DataFrame, keep_derived: bool = False) -> DataFrame:
        """Append ``features``, an array of doubles whose layout is described by ``columns``.

        If ``keep_derived`` is set, the derived ratio and frequency code columns are also kept.
        """
        enriched_df = with_ratios(df, self.ratios)
        for lookup in self.codes:
            enriched_df = lookup.append_to(enriched_df)
        derived_cols = [
            *(ratio.name for ratio in self.ratios),
            *(code_column_name(lookup.feature) for lookup in self.codes),
        ]
        cols_to_drop = [
            name for name in derived_cols if not keep_derived and name not in df.columns
        ]
        return enriched_df.withColumn("features", self._features).drop(*cols_to_drop)

    def begins(self, other: "Encoding") -> bool:
        """Return whether this encoding's feature vector is a prefix of ``other``'s."""
        has_compatible_inputs = set(self.ratios) <= set(other.ratios) and not self.codes
        return (
            has_compatible_inputs
            and self.encoders == other.encoders[: len(self.encoders)]
        )

    def transform_in_place(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its encoded value and add the unscaled missing indicators as ``missing_flags``."""
        missing_flags = [
            encoder.is_set()
            for encoder in self.encoders
            if isinstance(encoder, GapFlag)
        ]
        encoded_cols = {
            encoder.feature: encoder.value()
            for encoder in self.encoders
            if not isinstance(encoder, GapFlag)
        }
        flagged_df = with_ratios(df, self.ratios).withColumn(
            "missing_flags", F.array(*missing_flags).cast("array<int>")
        )
        return flagged_df.withColumns(encoded_cols)

    def named_matrix(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` followed by one named double column per element of the feature vector."""
        feature_cols = [
            F.col("features")[position].alias(name)
            for position, name in enumerate(self.unique_names())
        ]
        return self.transform(df).select(*map(column, keep_cols), *feature_cols)

    def inputs(self) -> list[str]:
        """Return the input columns this encoding requires."""
        source_cols = {
            name
            for ratio in self.ratios
            for name in (ratio.numerator, ratio.denominator)
        }
        source_cols |= {lookup.feature for lookup in self.codes}
        derived_cols = {ratio.name for ratio in self.ratios} | {
            code_column_name(lookup.feature) for lookup in self.codes
        }
        return sorted(
            source_cols | {encoder.feature for encoder in self.encoders} - derived_cols
        )

    def names(self) -> list[str]:
        """Return the name of each element of the feature vector. Category levels appear in the names verbatim."""
        return [name for encoder in self.encoders for name in encoder.names()]

    def unique_names(self) -> list[str]:
        """Return ``names``, appending the position to any that collide case-insensitively."""
        name_counts = Counter(name.lower() for name in self.names())
        return [
            name if name_counts[name.lower()] == 1 else f"{name}#{i}"
            for i, name in enumerate(self.names())
        ]

    def columns(self, spark: SparkSession) -> DataFrame:
        """Return the ``position``, source ``feature`` and ``column_name`` of each element of the feature vector."""
        source_features = [
            encoder.feature for encoder in self.encoders for _ in encoder.names()
        ]
        rows = zip(range(len(source_features)), source_features, self.names())
        return create_local_dataframe(
            spark, rows, "position int, feature string, column_name string"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        encoder_states = [encoder.state() for encoder in self.encoders]
        for i, lookup in enumerate(self.codes):
            lookup.save(f"{path}.codes/{i}")
        ratio_states = [asdict(ratio) for ratio in self.ratios]
        coded_features = [lookup.feature for lookup in self.codes]
        write_json(
            spark,
            path,
            {
                "encoders": encoder_states,
                "ratios": ratio_states,
                "coded": coded_features,
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoding":
        state = read_json(spark, path)
        encoders = tuple(map(encoder_from, state["encoders"]))
        coded_features = enumerate(state.get("coded", []))
        codes = tuple(
            FrequencyCodes.load(spark, f"{path}.codes/{i}", feature)
            for i, feature in coded_features
        )
        return cls(
            encoders, tuple(Ratio(**fields) for fields in state["ratios"]), codes
        )

    @cached_property
    def _features(self) -> Column:
        """Build the feature vector expression.

        Adjacent scalar outputs share one array, which is much cheaper than concatenating one array per encoder.
        """
        segments = []
        encoder_outputs = (
            (encoder, encoder.entries()) for encoder in self.encoders if encoder.names()
        )
        for is_array, group in groupby(encoder_outputs, lambda pair: pair[1] is None):
            encoders, exprs = zip(*group)
            segments.append(
                F.concat(*(encoder.value() for encoder in encoders))
                if is_array
                else F.array(*chain(*exprs))
            )
        return (
            segments[0] if len(segments) == 1 else F.concat(*segments or [F.array()])
        ).cast("array<double>")


@dataclass(frozen=True)
class Recipe:
    """Preprocessing steps whose outputs are concatenated, after ``ratios`` are derived. Other columns are excluded.

    The feature vector ends with one code per nominal feature in ``by_frequency``, which may have any cardinality.
    """

    steps: Sequence[Step]
    ratios: Sequence[Ratio] = ()
    by_frequency: Sequence[str] = ()

    def fit(self, df: DataFrame) -> Encoding:
        """Fit the recipe on all rows of ``df``."""
        return self.fit_subsets(df, [F.lit(True)])[0]

    def fit_subsets(
        self, df: DataFrame, subset_filters: Sequence[Column]
    ) -> list[Encoding]:
        """Fit one encoding on the rows matching each filter, sharing passes over the data between subsets."""
        exploded_df = explode_subsets(with_ratios(df, self.ratios), subset_filters)
        encoders_by_step = map_concurrently(
            df.sparkSession,
            lambda step: step.fit(exploded_df, len(subset_filters)),
            self.steps,
        )

        def build_encoding(subset_id: int) -> Encoding:
            codes = tuple(
                FrequencyCodes.fit(df.filter(subset_filters[subset_id]), name)
                for name in self.by_frequency
            )
            code_encoders = (
                Unchanged(code_column_name(name)) for name in self.by_frequency
            )
            return Encoding(
                tuple(
                    chain(
                        *(fitted[subset_id] for fitted in encoders_by_step),
                        code_encoders,
                    )
                ),
                tuple(self.ratios),
                codes,
            )

        return map_concurrently(
            df.sparkSession, build_encoding, range(len(subset_filters))
        )

    def transform(self, df: DataFrame) -> DataFrame:
        raise NotFittedError(
            "Fit the recipe on training rows first, and transform with the encoding it returns."
        )


def build_baseline_recipe(roles: ColumnRoles, approximate: bool = False) -> Recipe:
    """Build a recipe that imputes and scales features, for models that cannot handle nulls or unscaled inputs."""
    return Recipe(
        [
            RobustScaler(roles.numeric, approximate),
            OrdinalEncoder(roles.ordinal, fill_gaps=True),
            OneHotEncoder(roles.nominal, fill_gaps=True),
        ]
    )


def build_tree_recipe(
    roles: ColumnRoles, ratios: Sequence[Ratio] = (), by_frequency: Sequence[str] = ()
) -> Recipe:
    """Build a recipe for tree models: encoded categorical features, then numeric features and any ratios.

    Missing values are not imputed, since the trees handle them natively. The high-cardinality nominal features in
    ``by_frequency`` get a single frequency-rank code instead of being one-hot encoded.
    """
    numeric_cols = [*roles.numeric, *[ratio.name for ratio in ratios]]
    one_hot_cols = [name for name in roles.nominal if name not in by_frequency]
    return Recipe(
        [
            OrdinalEncoder(roles.ordinal),
            OneHotEncoder(one_hot_cols),
            Passthrough(numeric_cols),
        ],
        ratios,
        by_frequency,
    )


def build_standard_recipes(roles: ColumnRoles) -> dict[str, Recipe]:
    """Return the baseline and tree recipes, keyed by name."""
    return {"baseline": build_baseline_recipe(roles), "tree": build_tree_recipe(roles)}


def explode_subsets(df: DataFrame, subset_filters: Sequence[Column]) -> DataFrame:
    """Emit each row once per filter it matches, with that filter's index in ``SUBSET_COL``."""
    if len(subset_filters) == 1:
        return df.filter(subset_filters[0]).withColumn(SUBSET_COL, F.lit(0))
    subset_ids = F.array(
        *[F.when(condition, i) for i, condition in enumerate(subset_filters)]
    ).cast("array<int>")
    return df.withColumn(SUBSET_COL, F.explode(subset_ids)).filter(
        F.col(SUBSET_COL).isNotNull()
    )
