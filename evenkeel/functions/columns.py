"""Helpers for quoting column names and handling missing values.

A value is missing if it is null or NaN. Empty strings and strings such as 'nan' are not missing.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col(quote_identifier(name))


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Return a column of ``df`` with NaN replaced by null."""
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return F.nanvl(column(name), F.lit(None))
    return column(name)


def number(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN with null."""
    return to_double(column(name))


def to_double(value: Column) -> Column:
    return F.nanvl(value.cast("double"), F.lit(None))


def text(name: str) -> Column:
    """Cast a categorical column of any type to string."""
    return column(name).cast("string")


def count_missing(df: DataFrame, columns: Sequence[str]) -> Column:
    """Count the missing values across ``columns`` in each row."""
    missing_flags = (nan_to_null(df, name).isNull().cast("int") for name in columns)
    return reduce(operator.add, missing_flags, F.lit(0))


def entries(name: str) -> Column:
    """Explode a computed, non-empty array column into one (position, value) row per element.

    With plain ``posexplode``, Catalyst adds a non-empty filter that evaluates the array a second time.
    """
    return F.posexplode_outer(name)


def indices(count: int) -> Column:
    """Generate one row for each index from 0 to ``count - 1``."""
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
