"""Class counts and integer label encoding for a target column."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.execution import collect_bounded
from evenkeel.functions.coding import encode_ordinal, element_at_index
from evenkeel.functions.columns import column
from evenkeel.functions.probabilities import first_argmax
from evenkeel.storage import read_json, write_json

ClassCounts = Mapping[str, int]

MAX_CLASSES = 10_000
MAX_FOLD_CLASS_PAIRS = 100_000


def count_classes(df: DataFrame, target_col: str) -> dict[str, int]:
    """Return the row count per class, sorted by label. Raise ``ValueError`` if any label is null."""
    rows = collect_bounded(
        df.groupBy(column(target_col)).count(), MAX_CLASSES, "classes"
    )
    return _sort_by_class(dict(rows), target_col)


@dataclass(frozen=True)
class FoldCounts:
    """Class counts per non-empty fold and overall. The overall counts include rows not assigned to a fold."""

    total: ClassCounts
    held_out: Mapping[int, ClassCounts]

    @classmethod
    def of(cls, df: DataFrame, target_col: str) -> "FoldCounts":
        """Compute the counts in a single scan of a DataFrame with a ``fold`` column."""
        counts_df = df.groupBy("fold", column(target_col)).count()
        total: dict[str, int] = {}
        held_out: dict[int, dict[str, int]] = {}
        for fold, label, n_rows in collect_bounded(
            counts_df, MAX_FOLD_CLASS_PAIRS, "pairs of fold and class"
        ):
            total[label] = total.get(label, 0) + n_rows
            if fold is not None:
                held_out.setdefault(fold, {})[label] = n_rows
        return cls(_sort_by_class(total, target_col), dict(sorted(held_out.items())))

    def training(self, fold: int) -> ClassCounts:
        """Return the non-zero class counts of the training rows when ``fold`` is held out."""
        train_counts = {
            label: n - self.held_out[fold].get(label, 0)
            for label, n in self.total.items()
        }
        return {label: n for label, n in train_counts.items() if n}


@dataclass(frozen=True)
class ClassList:
    """A label encoder that maps each class to its index in the sorted class names."""

    names: tuple[str, ...]

    @classmethod
    def fit(cls, df: DataFrame, target_col: str) -> "ClassList":
        return cls(tuple(count_classes(df, target_col)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClassList":
        return cls(tuple(read_json(spark, path)))

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, path, self.names)

    def encode(self, label: Column) -> Column:
        """Encode a label as its integer code. An unknown label fails the job."""
        code = encode_ordinal(label, self.names)
        return F.when(code >= 0, code).otherwise(
            _raise_error("Unknown class label: ", label)
        )

    def decode(self, code: Column) -> Column:
        """Decode an integer code to its label. An unknown code fails the job."""
        label = (
            element_at_index(self.names, code)
            if self.names
            else F.lit(None).cast("string")
        )
        return F.coalesce(label, _raise_error("Unknown class code: ", code))

    @cached_property
    def most_probable(self) -> Column:
        """The label with the highest value in ``probabilities``. Ties resolve to the first class."""
        return self.decode(first_argmax(F.col("probabilities")))


def _raise_error(message: str, invalid_value: Column) -> Column:
    return F.raise_error(
        F.concat(
            F.lit(message), F.coalesce(invalid_value.cast("string"), F.lit("null"))
        )
    )


def _sort_by_class(counts: ClassCounts, target_col: str) -> dict[str, int]:
    if None in counts:
        raise ValueError(
            f"{counts[None]:,} rows have no value in the target column {target_col!r}."
        )
    return dict(sorted(counts.items()))
