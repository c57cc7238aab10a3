"""Fitted encoders, each holding one feature's learned parameters and building the expression that applies them."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from evenkeel.functions.coding import encode_ordinal
from evenkeel.functions.columns import to_double, column

# One-hot encoding uses one comparison per level up to this limit. Beyond it, the generated code would be too large.
MAX_COMPARED_LEVELS = 16


@dataclass(frozen=True)
class Encoder(ABC):
    feature: str

    @abstractmethod
    def names(self) -> list[str]:
        """Return the names of the outputs this encoder adds to the feature vector. May be empty."""

    @abstractmethod
    def apply(self, col: Column) -> Column:
        """Encode an arbitrary column, returning the result in the encoder's native output type."""

    def value(self) -> Column:
        """Return the encoded expression for this encoder's ``feature`` column."""
        return self.apply(column(self.feature))

    @property
    def gives_list(self) -> bool:
        return False

    def entries(self) -> list[Column] | None:
        """Return one expression per output in ``names``, or None if the outputs are only available as an array."""
        return None if self.gives_list else [self.value()]

    def state(self) -> dict:
        """Serialize this encoder to a dict that ``encoder_from`` can restore."""
        return {"kind": type(self).__name__, **asdict(self)}


@dataclass(frozen=True)
class Unchanged(Encoder):
    """Pass a numeric feature through, preserving missing values."""

    def names(self) -> list[str]:
        return [f"remainder__{self.feature}"]

    def apply(self, col: Column) -> Column:
        return to_double(col)


@dataclass(frozen=True)
class Filled(Encoder):
    """Impute missing numeric values with ``fill``, which is None if the training data had no observed values."""

    fill: float | None

    def names(self) -> list[str]:
        return [] if self.fill is None else [f"num__{self.feature}"]

    def apply(self, col: Column) -> Column:
        return F.coalesce(to_double(col), F.lit(self.fill))


@dataclass(frozen=True)
class Scaled(Filled):
    """Impute a numeric feature, then subtract its median and divide by its interquartile range."""

    q1: float | None
    centre: float | None
    q3: float | None

    @property
    def scale(self) -> float:
        return 1.0 if self.q3 == self.q1 else self.q3 - self.q1

    def apply(self, col: Column) -> Column:
        return (super().apply(col) - self.centre) / self.scale


@dataclass(frozen=True)
class Centred(Encoder):
    """Subtract ``centre`` and divide by ``scale``, preserving nulls. If ``centre`` is None, every output is null."""

    centre: float | None
    scale: float

    def names(self) -> list[str]:
        return [f"num__{self.feature}"]

    def apply(self, col: Column) -> Column:
        return (to_double(col) - F.lit(self.centre)) / self.scale


@dataclass(frozen=True)
class GapFlag(Encoder):
    """Missing indicator for a numeric feature: 1 if missing and 0 otherwise, optionally centred and scaled."""

    centre: float = 0.0
    scale: float = 1.0

    def names(self) -> list[str]:
        return [f"num__missingindicator_{self.feature}"]

    def is_set(self) -> Column:
        return GapFlag(self.feature).value().cast("int")

    def apply(self, col: Column) -> Column:
        return (to_double(col).isNull().cast("int") - self.centre) / self.scale


@dataclass(frozen=True)
class FilledText(Encoder):
    """Impute missing strings with ``fill``, if set. The output is a string, so it is not added to the feature vector."""

    fill: str | None

    def names(self) -> list[str]:
        return []

    def apply(self, col: Column) -> Column:
        return F.coalesce(col.cast("string"), F.lit(self.fill))


@dataclass(frozen=True)
class Ranked(FilledText):
    """Ordinal-encode a value as its index in the declared ``levels``, or -1 if it is missing or unknown."""

    levels: Sequence[str]

    def names(self) -> list[str]:
        return [f"ord__{self.feature}"]

    def apply(self, col: Column) -> Column:
        return encode_ordinal(super().apply(col), self.levels)


@dataclass(frozen=True)
class LevelCode(Ranked):
    """High-cardinality variant of ``Ranked`` that uses a hash lookup in a UDF instead of a list in the query plan."""

    def names(self) -> list[str]:
        return [f"cat__{self.feature}"]

    def apply(self, col: Column) -> Column:
        levels = pa.array(self.levels, pa.string())

        @F.arrow_udf("int")
        def lookup_code(values: pa.Array) -> pa.Array:
            return pc.index_in(values, levels).fill_null(-1)

        return lookup_code(F.coalesce(col.cast("string"), F.lit(self.fill)))


@dataclass(frozen=True)
class Indicators(FilledText):
    """One-hot encode the training levels, optionally followed by a null indicator. Unseen values map to all zeros."""

    levels: Sequence[str]
    has_gap_entry: bool

    def names(self) -> list[str]:
        levels = [*self.levels, "nan"] if self.has_gap_entry else self.levels
        return [f"cat__{self.feature}_{level}" for level in levels]

    def apply(self, col: Column) -> Column:
        # Look up the level's index once, then slice a constant array so that its single 1 is at that index.
        col, width = super().apply(col), len(self.names())
        level_index = encode_ordinal(col, self.levels) if self.levels else F.lit(-1)
        if self.has_gap_entry:
            level_index = F.when(col.isNull(), width - 1).otherwise(level_index)
        zeros = F.array_repeat(F.lit(0), width)
        return F.slice(
            F.concat(zeros, F.lit([1]), zeros), width + 1 - level_index, width
        )

    def entries(self) -> list[Column] | None:
        if len(self.levels) > MAX_COMPARED_LEVELS:
            return None
        col = super().apply(column(self.feature))
        levels = [*self.levels, None] if self.has_gap_entry else self.levels
        return [col.eqNullSafe(level).cast("double") for level in levels]

    @property
    def gives_list(self) -> bool:
        return True


@dataclass(frozen=True)
class Chained(Encoder):
    """Apply encoders in sequence. The output is kept even if one of them had no training values to fit on."""

    links: tuple[Encoder, ...]

    def then(self, encoder_cls: type[Encoder], *params) -> "Chained":
        return Chained(self.feature, (*self.links, encoder_cls(self.feature, *params)))

    def names(self) -> list[str]:
        naming_encoders = [
            encoder
            for encoder in self.links
            if isinstance(encoder, (GapFlag, FilledText))
        ]
        return (
            naming_encoders[-1].names() if naming_encoders else [f"num__{self.feature}"]
        )

    def apply(self, col: Column) -> Column:
        return reduce(lambda acc, encoder: encoder.apply(acc), self.links, col)

    @property
    def gives_list(self) -> bool:
        return self.links[-1].gives_list

    def state(self) -> dict:
        return super().state() | {"links": [encoder.state() for encoder in self.links]}


_ENCODER_CLASSES = (
    Unchanged,
    Filled,
    Scaled,
    Centred,
    GapFlag,
    FilledText,
    Ranked,
    LevelCode,
    Indicators,
    Chained,
)


def encoder_from(state: dict) -> Encoder:
    fields = {
        name: tuple(map(encoder_from, value)) if name == "links" else value
        for name, value in state.items()
    }
    return {encoder_cls.__name__: encoder_cls for encoder_cls in _ENCODER_CLASSES}[
        fields.pop("kind")
    ](**fields)
