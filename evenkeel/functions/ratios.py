"""Ratio features derived from pairs of numeric columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.columns import number


@dataclass(frozen=True)
class Ratio:
    """The feature ``numerator / (denominator + epsilon)``. Epsilon keeps it finite when the denominator is zero."""

    name: str
    numerator: str
    denominator: str
    epsilon: float = 1e-5

    def value(self) -> Column:
        """Return the ratio, or null if an input is missing or ``denominator + epsilon`` is zero."""
        return F.try_divide(
            number(self.numerator), number(self.denominator) + self.epsilon
        )


def with_ratios(df: DataFrame, ratios: Sequence[Ratio]) -> DataFrame:
    """Append one column per ratio."""
    return (
        df.withColumns({ratio.name: ratio.value() for ratio in ratios})
        if ratios
        else df
    )
